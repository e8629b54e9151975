"""Top-N selection and ranking. Ties on count are broken in favor of the larger key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from linkloom.operators.skew import get_shuffle_partitions, skew_join


def top_n(df: DataFrame, count_col: str, key_col: str, n: int = 10) -> DataFrame:
    """Return the ``n`` rows with the largest (count, key), or no rows if ``n`` is below 1."""
    return df.orderBy(desc(count_col), desc(key_col)).limit(max(n, 0))


def order_results(df: DataFrame, *order_cols: str) -> DataFrame:
    """Sort rows into report order, which is ascending, so the top-ranked row comes last."""
    return df.orderBy(*order_cols)


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_cols: Sequence[str], n: int = 10
) -> DataFrame:
    """Return each group's top ``n`` rows by descending ``order_cols``, numbered in ``place``.

    Spark limits each group to ``n`` rows per task before the shuffle, so a skewed group is never
    sent whole to one task. That optimization applies only to small ``n``; for larger values, a
    salted first pass has the same effect.
    """
    spark = df.sparkSession

    def rank_and_limit(input_df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
        return input_df.withColumn("place", row_number().over(window)).where(
            col("place") <= n
        )

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*order_cols), lit(get_shuffle_partitions(spark)))
        df = rank_and_limit(df.withColumn("_salt", salt), *groups, "_salt").drop(
            "_salt", "place"
        )
    return rank_and_limit(df, *groups).withColumn("place", col("place").cast("long"))


def top_report_per_group(
    df: DataFrame, groups: Sequence[str], order_cols: Sequence[str], n: int = 10
) -> DataFrame:
    """Return each group's top ``n`` rows, with ``pos`` in report order (top-ranked row last)."""
    pos = (
        row_number().over(Window.partitionBy(*groups).orderBy(*order_cols)).cast("long")
    )
    return (
        top_n_per_group(df, groups, order_cols, n).drop("place").withColumn("pos", pos)
    )


def popularity_rank(
    df: DataFrame,
    count_col: str = "in_degree",
    groups: Sequence[str] = (),
    output_col: str = "league_rank",
) -> DataFrame:
    """Add a rank column: the number of rows in the same group with a strictly smaller count.

    The window runs over a histogram of the counts, not over the rows. Counts that sum to T have
    at most about sqrt(2T) distinct values, so the histogram stays small even for a whole graph.
    Rows with a null count get a null rank and do not affect other ranks.
    """
    keys = [*groups, count_col]
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(count_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = df.groupBy(*keys).agg(count(count_col).alias("_ties"))
    rank = when(
        col(count_col).isNotNull(),
        coalesce(F.sum("_ties").over(preceding_window), lit(0)),
    )
    return skew_join(df, histogram.select(*keys, rank.alias(output_col)), keys, "left")
