"""Exact integer statistics of the N largest counts.

The divisor is N even when there are fewer counts: missing values count as zeros in the mean and
the variance, but not in the minimum. The mean is truncated toward zero, and the variance is
computed around that mean and then also truncated, so results differ from ``avg`` and ``var_pop``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number

from linkloom.functions.integers import (
    checked_bigint,
    floor_div,
    trunc_div,
    overflow_safe_sum,
)
from linkloom.operators.ranking import top_n_per_group

# Row labels of a statistics report, in output order.
STATISTICS = ("Mean", "Sum", "Min", "Max", "Var")


def _to_decimal(value: Column) -> Column:
    return value.cast("decimal(20,0)")


def _summarize(
    top_counts: DataFrame, groups: Sequence[str], count_col: str, n: Column
) -> DataFrame:
    """Aggregate each group's top counts in one pass into kept_cnt and a column per statistic.

    The sum of squares can overflow 38 digits even when the variance fits, so it is represented as
    ``n * whole + rest``. With ``Sum = n * Mean + s`` the variance is
    ``whole - Mean**2 + (rest - 2 * Mean * s) // n``.
    """
    count = col(count_col)
    quotient = _to_decimal(trunc_div(count, n))
    remainder = _to_decimal(count % n)
    aggregated = top_counts.groupBy(*groups).agg(
        F.count("*").alias("kept_cnt"),
        overflow_safe_sum(count).alias("Sum"),
        F.min(count).alias("Min"),
        F.max(count).alias("Max"),
        F.sum(quotient * (_to_decimal(count) + remainder)).alias("whole"),
        F.sum(remainder * remainder).alias("rest"),
    )
    mean = trunc_div(col("Sum"), n)
    correction = col("rest") - _to_decimal(mean) * _to_decimal(col("Sum") % n) * 2
    variance = (
        col("whole") - _to_decimal(mean) * _to_decimal(mean) + floor_div(correction, n)
    )
    return aggregated.where("kept_cnt > 0").select(
        *groups,
        "kept_cnt",
        mean.alias("Mean"),
        "Sum",
        "Min",
        "Max",
        variance.alias("Var"),
    )


def _top_n_counts(counts: DataFrame, count_col: str, n: int) -> DataFrame:
    return counts.select(count_col).orderBy(desc(count_col)).limit(max(n, 0))


def top_n_statistics(
    counts: DataFrame, n: int = 10, count_col: str = "cnt"
) -> DataFrame:
    """Return one (Mean, Sum, Min, Max, Var) row, or no rows for empty input or ``n`` below 1.

    ``Var`` is a 38-digit decimal, since it overflows BIGINT once counts are in the billions.
    """
    top_counts = _top_n_counts(counts, count_col, n)
    return _summarize(top_counts, [], count_col, lit(max(n, 1)).cast("long")).select(
        *STATISTICS
    )


def top_statistics_by_size(
    counts: DataFrame, sizes: Sequence[int], count_col: str
) -> DataFrame:
    """Return one (n, Mean, Sum, Min, Max, Var) row per size, all from a single top-N query.

    All columns are BIGINT, and the job fails if a variance overflows.
    """
    rank = row_number().over(Window.orderBy(desc(count_col)))
    size = explode(lit(sorted(set(sizes))).cast("array<long>"))
    ranked = _top_n_counts(counts, count_col, max(sizes)).withColumn("place", rank)
    top_counts = ranked.withColumn("n", size).where("place <= n")
    summary = _summarize(top_counts, ["n"], count_col, col("n")).select(
        "n", *STATISTICS
    )
    return summary.withColumn("Var", checked_bigint(col("Var")))


def top_statistics_per_group(
    counts: DataFrame, groups: Sequence[str], count_col: str, key_col: str, n: int = 10
) -> DataFrame:
    """Summarize every group's ``n`` largest counts; ``top_var`` is a 38-digit decimal."""
    top_counts = top_n_per_group(counts, groups, [count_col, key_col], n)
    summary = _summarize(top_counts, groups, count_col, lit(max(n, 1)).cast("long"))
    return summary.withColumnsRenamed(
        {label: f"top_{label.lower()}" for label in STATISTICS}
    )


def statistics_rows(statistics: DataFrame) -> DataFrame:
    """Unpivot the five statistics columns into (stat, value) rows, keeping any other columns."""
    id_cols = [name for name in statistics.columns if name not in STATISTICS]
    return statistics.unpivot(id_cols, list(STATISTICS), "stat", "value")
