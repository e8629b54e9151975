"""Scaling tests for strongly connected components after the giant component is removed."""

from linkloom.graph.components import _unresolved_links
from linkloom.workspace import materialize
from tests.support import settings, shuffled_bytes, collect_tuples


def test_unresolved_links_avoids_shuffling_all_links(spark):
    pairs = spark.range(400_000).selectExpr(
        "id DIV 100 AS src", "(id DIV 100 + id % 100) AS dst"
    )
    links = materialize(pairs)
    pages = materialize(spark.range(4_000).toDF("page_id"))
    labels = spark.range(2, 4_000).selectExpr(
        "id AS page_id", "1 AS upstream", "1 AS downstream"
    )
    reachability, unresolved = materialize(labels), []

    def collect_unresolved():
        unresolved.extend(collect_tuples(_unresolved_links(links, pages, reachability)))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert shuffled_bytes(spark, collect_unresolved) < 400_000
    assert sorted(unresolved) == [(0, 0), (0, 1), (1, 1)]
