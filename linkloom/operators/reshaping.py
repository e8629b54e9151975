"""DataFrame reshaping helpers shared across analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    grouping_id,
    inline,
    struct,
    when,
)


def unnest(
    df: DataFrame, array_col: Column | str, output_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode ``array_col`` into one row per non-null element, retaining ``keep_cols``.

    Before a plain ``explode``, Spark adds a filter on the array's size, which evaluates the array
    a second time. ``explode_outer`` avoids that cost for arrays parsed from text.
    """
    return df.select(*keep_cols, explode_outer(array_col).alias(output_col)).where(
        col(output_col).isNotNull()
    )


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return each row and a copy with ``left_col`` and ``right_col`` swapped, in a single scan."""
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    return pairs.select(
        inline(array(struct(left_col, right_col), swapped)), *other_cols
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, with nulls for missing columns, in a plan of logarithmic depth."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def cohort_rollup(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by edition and month, by edition, and overall, with the level in ``grain``.

    The grain distinguishes a subtotal from a group whose edition or month is null.
    """
    level = grouping_id()
    grain = when(level == 0, "month").when(level == 1, "edition").otherwise("all")
    totals = df.rollup("edition", "month_start").agg(*aggregates, grain.alias("grain"))
    return totals.select("grain", *totals.columns[:-1])
