"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet there and reading it back. Such a table survives executor
loss and, unlike a checkpointed plan, gives the optimizer accurate size statistics, so Spark
broadcasts it only when it really is small.
"""

import tempfile
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkloom.folders import ManagedTempDir
from linkloom.session import unless_set

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this, shuffle files remain until JVM garbage collection and accumulate in iterative jobs.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, ManagedTempDir] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedTempDir] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _new_folder(spark: SparkSession, label: str) -> ManagedTempDir:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = ManagedTempDir(spark, get_shared_root(spark), "linkloom")
        _application_folders.setdefault(app_id, app_dir)
    return ManagedTempDir(spark, _application_folders[app_id].path, label)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new temporary path under this application's shared directory."""
    return _new_folder(spark, label).path


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result."""
    spark = df.sparkSession
    table_dir = _new_folder(spark, "table")
    # Without dictionary encoding, writes are faster and file sizes stay close to in-memory sizes.
    writer = df.write.option("parquet.enable.dictionary", "false")
    with unless_set(spark, _SHUFFLE_CLEANUP_SETTINGS):
        writer.parquet(table_dir.path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(table_dir.path)
    _table_folders[materialized_df] = table_dir
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column, compression: str | None = None
) -> tuple[Any, ...]:
    """Materialize ``df`` and return it, followed by the aggregates observed in the same pass."""
    observation = Observation()
    agg_exprs = {
        f"total_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    materialized_df = materialize(observed_df, compression)
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in agg_exprs)


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that will not be read again.

    DataFrames that did not come from ``materialize`` or ``materialize_with_metrics`` are ignored.
    """
    for df in dfs:
        if table_dir := _table_folders.pop(df, None):
            table_dir.remove()


def clear(spark: SparkSession) -> None:
    """Delete all of this application's intermediate files. Call it once the results are saved."""
    if app_dir := _application_folders.pop(spark.sparkContext.applicationId, None):
        app_dir.remove()
