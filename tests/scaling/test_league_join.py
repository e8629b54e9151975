"""Tests for joins with league tables close to the broadcast join threshold."""

import pytest

from linkloom.operators.crawls import compare_degrees
from linkloom.operators.leagues import rank_movement
from linkloom.workspace import materialize
from tests.support import settings, shuffled_bytes, collect_tuples


@pytest.mark.parametrize("limit", ["16k", "24k"])
def test_links_are_aggregated_before_shuffle(spark, limit):
    adjacency = spark.range(0, 300, 1, 1).selectExpr(
        "id AS page_id", "sequence(0L, 1999L) AS links"
    )
    members = spark.range(0, 2_000, 1, 1).selectExpr("'all' AS league", "id AS page_id")
    crawl = materialize(adjacency)
    leagues = materialize(members)
    rows = []

    def collect_rank_movement():
        rows.extend(
            collect_tuples(rank_movement(compare_degrees(crawl, crawl), leagues))
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert shuffled_bytes(spark, collect_rank_movement) < 300 * 2_000
    assert sorted(rows) == [("all", page, 0, 0, 0) for page in range(2_000)]
