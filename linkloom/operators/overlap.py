"""Find the groups, such as leagues or link lists, that contain both pages of a pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from linkloom.operators.skew import skew_join


def join_shared_groups(
    pairs: DataFrame, left_col: str, right_col: str, members: DataFrame
) -> DataFrame:
    """Join each pair to every group that contains both its pages, adding the group column.

    ``members`` must have distinct (group, page_id) rows. Candidates come from whichever page is in
    fewer groups, so a page that is in every group does not cause join fan-out.
    """
    (group_col,) = set(members.columns) - {"page_id"}
    group_counts = members.groupBy("page_id").count()
    with_counts = skew_join(
        pairs, group_counts.toDF(left_col, "_left_groups"), left_col
    )
    with_counts = skew_join(
        with_counts, group_counts.toDF(right_col, "_right_groups"), right_col
    )
    join_left_first = col("_left_groups") <= col("_right_groups")
    oriented_pairs = with_counts.select(
        *pairs.columns,
        when(join_left_first, col(left_col)).otherwise(col(right_col)).alias("_near"),
        when(join_left_first, col(right_col)).otherwise(col(left_col)).alias("_far"),
    )
    candidates = skew_join(
        oriented_pairs, members.withColumnRenamed("page_id", "_near"), "_near"
    )
    other_members = members.withColumnRenamed("page_id", "_far")
    return skew_join(candidates, other_members, [group_col, "_far"], "left_semi").drop(
        "_near", "_far"
    )
