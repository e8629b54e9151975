"""Data skew helpers that distribute a hot key, such as a hub page or a common word, across tasks.

Sums and counts do not need them, because Spark partially aggregates before the shuffle. They are
for joins and row fan-out; ``linkloom.operators.ordered`` handles skew in window functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
)

HOT_ROWS_SETTING = "spark.linkloom.hotKeyRows"
DEFAULT_HOT_ROWS = 1_000_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200
_RANGE_CHUNK_SIZE = 10_000

Expansion = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity ``Expansion``)."""
    return rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], expand: Expansion = unchanged
) -> DataFrame | None:
    """Return each hot key with its number of salt buckets (``parts``), or None if there are none.

    Key sizes are estimated from a random sample. They affect only partitioning, never results.
    The output has at most one row per shuffle partition, which makes it safe to collect and
    broadcast; any key excluded by that limit is smaller than an average partition.

    If the keyed rows are expensive to compute, pass their input and a row-wise ``expand``
    function, which then runs only on the sample.
    """
    threshold = get_hot_key_threshold(rows.sparkSession)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    load = count("*") / (fraction * threshold)
    key_loads = (
        expand(rows.sample(fraction, seed=0)).groupBy(*keys).agg(load.alias("load"))
    )
    top_keys = key_loads.where("load > 1").orderBy(desc("load")).limit(num_partitions)
    num_buckets = least(ceil("load"), lit(num_partitions)).alias("parts")
    hot_keys = top_keys.select(*keys, num_buckets).toArrow()
    return rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that allows Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if each side has its own exchange and
    nothing downstream depends on the join's partitioning. A lookup that was just aggregated by the
    join key has no such exchange, which silently disables the optimization. Null-safe keys hash
    differently from plain ones, so they restore the exchange. A lookup that is small at runtime is
    still broadcast.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Salt:
    """Explicit salting, for a join side that is partitioned once and then joined many times."""

    key: str
    hot: DataFrame | None

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return [self.key] if self.hot is None else [self.key, "_salt"]

    def scatter(self, rows: DataFrame, hash_col: str) -> DataFrame:
        """Assign each row of a hot key to one of the key's salt buckets by hashing ``hash_col``."""
        return self._salted(rows, f"pmod(xxhash64({hash_col}), parts)")

    def replicate(self, rows: DataFrame, skip_condition: str = "false") -> DataFrame:
        """Replicate each row of a hot key to all its salt buckets, unless ``skip_condition`` holds."""
        return self._salted(
            rows, f"explode(sequence(0, IF({skip_condition}, 0, parts - 1)))"
        )

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if self.hot is None:
            return rows
        with_buckets = rows.join(broadcast(self.hot), self.key, "left").fillna(
            {"parts": 1}
        )
        return with_buckets.withColumn("_salt", expr(salt_expr)).drop("parts")


def repartition_for_fan_out(
    rows: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, so a small input with high fan-out would run in a single task.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *partition_cols)


def explode_range(
    rows: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` through ``last``, chunking long ranges."""
    starts = sequence(
        first.cast("long"), last.cast("long"), lit(_RANGE_CHUNK_SIZE).cast("long")
    )
    chunks = rows.where(first <= last).withColumn("_start", explode(starts))
    numbers = sequence("_start", least(col("_start") + (_RANGE_CHUNK_SIZE - 1), last))
    return (
        repartition_for_fan_out(chunks, *chunks.columns)
        .withColumn(output_col, explode(numbers))
        .drop("_start")
    )
