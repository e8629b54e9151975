"""Triangle counts, clustering coefficients and k-core decomposition of the undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from linkloom.graph.components import component_labels
from linkloom.graph.links import neighbour_counts, neighbour_pairs, join_endpoint_values
from linkloom.graph.messaging import settle
from linkloom.operators.degrees import all_pages, degree_distribution
from linkloom.operators.reshaping import symmetrize_pairs, union_by_name
from linkloom.operators.skew import repartition_for_fan_out, skew_join
from linkloom.workspace import discard, materialize, materialize_with_metrics


def triangle_counts(adjacency: DataFrame) -> DataFrame:
    """Return (page_id, neighbour_cnt, triangle_cnt, clustering) for each page.

    Edges are oriented from lower to higher degree, which bounds each adjacency list by
    sqrt(2 * edges) and leaves the lists of hubs nearly empty. Each triangle is then found exactly
    once, by intersecting the lists of its two lower-degree vertices.
    """
    pairs = materialize(neighbour_pairs(adjacency))
    degrees = materialize(neighbour_counts(pairs))
    src_is_lower = expr("src_degree <= dst_degree")
    oriented_lists = materialize(
        join_endpoint_values(pairs, degrees)
        .groupBy(when(src_is_lower, col("src")).otherwise(col("dst")).alias("low"))
        .agg(
            collect_list(when(src_is_lower, col("dst")).otherwise(col("src"))).alias(
                "above"
            )
        )
    )
    oriented_edges = repartition_for_fan_out(oriented_lists, "low").withColumn(
        "middle", explode("above")
    )
    joined = skew_join(
        oriented_edges, oriented_lists.toDF("middle", "above_middle"), "middle"
    )
    triangles = joined.withColumn(
        "high", explode(array_intersect("above", "above_middle"))
    )
    vertices = triangles.select(
        explode(array("low", "middle", "high")).alias("page_id")
    )
    max_triangles = col("neighbour_cnt") * (col("neighbour_cnt") - 1.0) / 2
    return (
        all_pages(adjacency)
        .join(degrees.toDF("page_id", "neighbour_cnt"), "page_id", "left")
        .join(
            vertices.groupBy("page_id").agg(count("*").alias("triangle_cnt")),
            "page_id",
            "left",
        )
        .withColumn("clustering", try_divide("triangle_cnt", max_triangles))
        .fillna(0)
    )


def _raise_floors(links: DataFrame, width: int, radix: int) -> DataFrame:
    """Tighten each page's core number lower bound (``floor``) in increments of ``width``.

    ``links`` must be symmetric and have ``src_floor`` and ``dst_floor`` columns. Each page starts
    at the highest of ``radix`` candidate levels (``rung``) and tracks its support at each level:
    the number of neighbours at that level or above. A page with insufficient support lowers its
    level and notifies neighbours with the same floor. Those with a higher floor always count as
    support.
    """
    levels = range(1, radix)
    delta_template = "-int(rung < {0} AND {0} <= previous)"
    agg_exprs = [
        expr("max(floor) AS floor"),
        expr("max(IF(is_own, rung, 0)) AS previous"),
        *(
            expr(
                f"sum(IF(is_own, support_{i}, {delta_template.format(i)})) AS support_{i}"
            )
            for i in levels
        ),
    ]
    level_sql = " + ".join(f"int(support_{i} >= floor + {i * width})" for i in levels)

    def update_levels(pages: DataFrame) -> DataFrame:
        return pages.selectExpr(
            "*", f"{level_sql} AS rung", "rung < previous AS is_active"
        )

    support_counts = (
        links.where("dst_floor >= src_floor").groupBy("src", "src_floor").count()
    )
    initial_state = support_counts.selectExpr(
        "src AS page_id",
        "src_floor AS floor",
        f"{levels[-1]} AS previous",
        *(f"count AS support_{i}" for i in levels),
    )
    same_floor_links = links.where("src_floor = dst_floor").select("src", "dst")
    final_state = settle(
        same_floor_links,
        update_levels(initial_state),
        lambda grouped: update_levels(grouped.agg(*agg_exprs)),
    )
    return final_state.selectExpr("page_id", f"floor + rung * {width}L AS floor")


def _contract_chains(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract each chain of degree-2 pages into one edge between its first and last page.

    All pages in a chain have the same core number, and its length does not affect other pages.
    Returns the materialized remaining pairs and a (page_id, first) mapping for chain members;
    ``first`` is null for a cycle.
    """
    pairs = materialize(pairs)
    degree_two_pages = materialize(
        neighbour_counts(pairs).where("degree = 2").select("page_id")
    )
    chain_pairs = materialize(join_endpoint_values(pairs, degree_two_pages))
    members = component_labels(chain_pairs).join(
        neighbour_counts(chain_pairs), "page_id"
    )
    endpoint = when(col("degree") == 1, col("page_id"))
    chains = members.groupBy("label").agg(
        F.min(endpoint).alias("first"), F.max(endpoint).alias("last")
    )
    non_chain_pairs = pairs.join(chain_pairs, ["src", "dst"], "left_anti")
    contracted_pairs = materialize(
        non_chain_pairs.union(chains.select("first", "last").dropna())
    )
    discard(pairs, degree_two_pages)
    return contracted_pairs, skew_join(members, chains, "label").select(
        "page_id", "first"
    )


def _dense_core_numbers(
    pairs: DataFrame, dense_pages: DataFrame, radix: int
) -> DataFrame:
    """Compute the core numbers of ``dense_pages``, which depend only on their induced subgraph."""
    subgraph = materialize(join_endpoint_values(pairs, dense_pages.select("page_id")))
    # A k-core has more than k pages with at least k neighbours each.
    distribution = degree_distribution(
        neighbour_counts(subgraph).toDF("page_id", "in_degree")
    )
    (upper_bound,) = distribution.agg(
        expr("max(least(in_degree, pages_at_least - 1))")
    ).first()
    widths = [1]
    while widths[0] * radix + radix - 1 <= upper_bound:
        widths.insert(0, widths[0] * radix)
    for width in widths:
        pairs_with_floors = materialize(join_endpoint_values(subgraph, dense_pages))
        reversed_pairs = pairs_with_floors.selectExpr(
            "dst", "src", "dst_floor", "src_floor"
        )
        dense_pages = _raise_floors(
            pairs_with_floors.union(reversed_pairs), width, radix
        )
        discard(pairs_with_floors)
    discard(subgraph)
    return dense_pages


def core_numbers(adjacency: DataFrame, radix: int = 12) -> DataFrame:
    """Return (page_id, core_number): the largest k such that the page is in the graph's k-core.

    The first pass resolves all core numbers below ``radix`` - 1, which covers most pages. The rest
    are computed one base-``radix`` digit at a time, so the number of passes is logarithmic in the
    largest core number. Per-page state has a fixed size, and only changed pages send messages.
    Chains are contracted first, since peeling them would take one iteration per link.
    """
    pairs, chain_members = _contract_chains(neighbour_pairs(adjacency))
    links = symmetrize_pairs(pairs, "src", "dst")
    floors = _raise_floors(
        links.selectExpr("*", "0L AS src_floor", "0L AS dst_floor"), 1, radix
    )
    dense_pages, dense_count = materialize_with_metrics(
        floors.where(col("floor") == radix - 1), count("*")
    )
    if dense_count:
        dense_pages = _dense_core_numbers(pairs, dense_pages, radix)
    chain_floors = skew_join(
        chain_members, floors.toDF("first", "floor"), "first", "left"
    ).fillna({"floor": 2})
    core_number = coalesce(F.max("floor"), lit(0)).alias("core_number")
    return (
        union_by_name([all_pages(adjacency), floors, dense_pages, chain_floors])
        .groupBy("page_id")
        .agg(core_number)
    )
