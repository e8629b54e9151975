"""Reachability and shortest-path distances in the link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    when,
)

from linkloom.functions.sketches import distinct_estimate
from linkloom.graph.links import to_undirected
from linkloom.graph.messaging import Router, settle
from linkloom.operators.degrees import all_pages, distinct_links, link_edges
from linkloom.operators.leagues import restrict_to_league
from linkloom.operators.reshaping import union_by_name
from linkloom.operators.sizing import tasks_sized_for
from linkloom.operators.skew import skew_join
from linkloom.workspace import discard, materialize, materialize_with_metrics

# Sentinel for an infinite delay. Adding two of them does not overflow BIGINT.
_INFINITE_ROUND = 2**61


def distances_from(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Return (page_id, distance, nearest_member) using multi-source BFS from the league members.

    Ties go to the member with the larger id. Both result columns are null for unreachable pages.
    """
    pages = all_pages(adjacency)
    initial = restrict_to_league(pages, league).selectExpr(
        "page_id", "0L AS distance", "page_id AS nearest_member", "true AS is_active"
    )
    aggs = [
        expr("min(distance + IF(is_own, 0, 1)) AS distance"),
        expr(
            "coalesce(max(IF(is_own, nearest_member, NULL)), max(nearest_member)) AS nearest_member"
        ),
        expr("NOT bool_or(is_own) AS is_active"),
    ]
    links = materialize(distinct_links(adjacency))
    reached = settle(
        links, initial, lambda rows: rows.agg(*aggs), is_final="distance IS NOT NULL"
    )
    return pages.join(reached, "page_id", "left")


def _build_deletion_dependencies(adjacency: DataFrame) -> DataFrame:
    """Return (page_id, linker, delay): a page is deleted at least ``delay`` rounds after ``linker``.

    If ``linker`` is null, the delay counts from the start. When two pages link to each other, one
    also gets a self-dependency, so that both are detected early as never being deleted.
    """
    links = link_edges(adjacency).distinct()
    mutual = to_undirected(links).groupBy("src", "dst").count().where("count = 2")
    deps = links.union(mutual.select("src", "src")).toDF("linker", "page_id")
    return union_by_name([deps, all_pages(adjacency)]).selectExpr(
        "page_id", "linker", "1L AS delay"
    )


def _bypass_pages(deps: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace each dependency on one of ``pages`` with that page's own dependencies."""
    inherited = """inline(CASE
        WHEN round_no IS NULL THEN array((linker AS next, 0L AS extra))
        WHEN onward IS NULL THEN array((NULL AS next, round_no AS extra))
        ELSE array((NULL AS next, round_no AS extra), (onward AS next, onward_delay AS extra))
    END)"""
    joined = skew_join(
        deps, pages.withColumnRenamed("page_id", "linker"), "linker", "left"
    )
    delay = f"least(delay + extra, {_INFINITE_ROUND}) AS delay"
    return joined.selectExpr("*", inherited).selectExpr(
        "page_id", "next AS linker", delay
    )


def _peel(adjacency: DataFrame) -> DataFrame:
    earliest_round = expr(
        f"max(IF(linker IS NULL OR delay = {_INFINITE_ROUND}, delay, 0))"
    )
    round_no = when(
        bool_or(col("linker") == col("page_id")), _INFINITE_ROUND
    ).otherwise(earliest_round)
    aggs = [
        round_no.alias("round_no"),
        when(round_no < _INFINITE_ROUND, F.max("linker")).alias("onward"),
        F.max(when(col("linker").isNotNull(), col("delay"))).alias("onward_delay"),
        count("linker").alias("linkers"),
    ]
    is_deleted = col("onward").isNull() & (col("round_no") < _INFINITE_ROUND)
    deps = materialize(_build_deletion_dependencies(adjacency))
    deleted = []
    while True:
        reducible = (
            deps.groupBy("page_id")
            .agg(*aggs)
            .where(f"linkers < 2 OR round_no = {_INFINITE_ROUND}")
        )
        reducible, deleted_count = materialize_with_metrics(
            reducible, count_if(is_deleted)
        )
        deleted.append(reducible.where(is_deleted).select("page_id", "round_no"))
        if not deleted_count:
            discard(deps)
            return union_by_name(deleted)
        resolved = reducible.where("onward IS NULL")
        pending = skew_join(deps, resolved.select("page_id"), "page_id", "left_anti")
        grouped = _bypass_pages(_bypass_pages(pending, reducible), resolved).groupBy(
            "page_id", "linker"
        )
        previous = deps
        deps = materialize(grouped.agg(F.max("delay").alias("delay")))
        discard(previous)


def peel_orphans(adjacency: DataFrame) -> DataFrame:
    """Iteratively delete all orphans and return the ``round_no`` in which each page was deleted.

    Pages on a cycle, or reachable from one, are never deleted and have no row. Each pass drops the
    pages that are resolved as either deleted or never deleted. A page with a single predecessor
    passes that dependency on to its own targets (pointer jumping), so the number of passes is
    logarithmic in the length of a chain.
    """
    with tasks_sized_for(link_edges(adjacency)):
        return _peel(adjacency)


def estimate_reach(
    adjacency: DataFrame, hops: int = 3, lg_registers: int = 9
) -> DataFrame:
    """Estimate how many pages can reach each page within ``hops`` links, including itself.

    As in HyperANF, each page holds a HyperLogLog sketch of those pages and merges its predecessors'
    sketches once per hop. 2**9 registers give a standard error of 4.6% in 300 bytes per link.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    self_links = all_pages(adjacency).selectExpr("page_id AS src", "page_id AS dst")
    with Router(
        materialize(distinct_links(adjacency).unionByName(self_links))
    ) as router:
        src_sketch = hll_sketch_agg("src", lg_registers).alias("sketch")
        sketches = router.links.groupBy(col("dst").alias("page_id")).agg(src_sketch)
        for _ in range(hops - 1):
            merged_sketch = hll_union_agg("sketch").alias("sketch")
            sketches = router.send(sketches).groupBy("page_id").agg(merged_sketch)
        estimate = distinct_estimate(col("sketch")).alias("est_reach")
        return materialize(sketches.select("page_id", estimate))
