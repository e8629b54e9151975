"""Partition sizing helpers that scale the task count, rather than the task size, with the input.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions. A
link takes a few bytes on disk but about a hundred in a sort or a hash table, so stages that hold
all their links in memory are sized by row count instead. Sizing does not affect results.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linkloom.session import unless_set

TASK_ROWS_SETTING = "spark.linkloom.taskRows"
DEFAULT_TASK_ROWS = 500_000


def estimate_task_count(rows: DataFrame, weight: Column | None = None) -> int | None:
    """Estimate the number of tasks needed for ``rows``, or return None if one per core is enough.

    Each row counts ``weight`` times. This triggers a count unless the input files are tiny, so
    ``rows`` should be cheap to compute.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    threshold = rows_per_task * spark.sparkContext.defaultParallelism
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    if (
        sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
        < threshold
    ):
        return None
    (row_count,) = rows.agg(count("*") if weight is None else F.sum(weight)).first()
    return (
        math.ceil(row_count / rows_per_task) if (row_count or 0) > threshold else None
    )


def in_tasks(
    rows: DataFrame, num_tasks: int | None, *partition_cols: Column | str
) -> DataFrame:
    """Repartition by the given keys if ``num_tasks`` (from ``estimate_task_count``) is set."""
    return rows.repartition(num_tasks, *partition_cols) if num_tasks else rows


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily configure scans and shuffles to use at least the task count ``rows`` needs.

    Unlike an explicit repartition, this still allows Spark to split skewed join partitions.
    """
    conf = rows.sparkSession.conf
    num_tasks = estimate_task_count(rows)
    settings = {}
    if num_tasks:
        num_partitions = max(num_tasks, int(conf.get("spark.sql.shuffle.partitions")))
        settings = {
            "spark.sql.files.minPartitionNum": num_tasks,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
            "spark.sql.adaptive.coalescePartitions.minPartitionNum": num_tasks,
        }
    with unless_set(rows.sparkSession, settings):
        yield
