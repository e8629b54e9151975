"""Groups of pages that are connected, with or without regard to the direction of links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from linkloom.graph.links import assign_group_ids, to_undirected, join_endpoint_values
from linkloom.graph.messaging import settle
from linkloom.operators.degrees import all_pages, distinct_links, link_edges
from linkloom.operators.ranking import top_n
from linkloom.operators.reshaping import symmetrize_pairs, union_by_name
from linkloom.operators.skew import skew_join
from linkloom.workspace import discard, materialize, materialize_with_metrics


def _choose_leaders(pairs: DataFrame) -> DataFrame:
    """Label each page with whichever of itself and its neighbours has the lowest hash."""
    options = symmetrize_pairs(pairs, "src", "dst").select(
        col("src").alias("page_id"), explode(array("src", "dst")).alias("option")
    )
    leader = min_by("option", xxhash64("option"))
    return options.groupBy("page_id").agg(leader.alias("label"))


def component_labels(links: DataFrame) -> DataFrame:
    """A stored table (page_id, label) for the ends of ``links``; connected pages share a label.

    This is randomised contraction: every page merges into its neighbour with the lowest hash.
    Unlike ids, hashes do not run in order along a chain, so the number of passes is logarithmic
    however long the chains are, and each pass is cheaper than the one before. A label is the id
    of some page of the component.
    """
    pairs, pair_count = materialize_with_metrics(
        to_undirected(links).distinct(), F.count("*")
    )
    contractions = []
    while pair_count or not contractions:
        leaders = materialize(_choose_leaders(pairs))
        contractions.append(leaders)
        between = join_endpoint_values(pairs, leaders).selectExpr(
            "src_label AS src", "dst_label AS dst"
        )
        previous = pairs
        pairs, pair_count = materialize_with_metrics(
            to_undirected(between).distinct(), F.count("*")
        )
        discard(previous)

    labels = contractions[-1]
    for leaders in reversed(contractions[:-1]):
        joined = skew_join(leaders, labels.toDF("label", "final"), "label", "left")
        labels = joined.select("page_id", coalesce("final", "label").alias("label"))
    labels = materialize(labels)
    discard(pairs, *contractions)
    return labels


def weak_components(adjacency: DataFrame) -> DataFrame:
    """(page_id, component_id, component_size), with links taken in both directions."""
    return assign_group_ids(
        all_pages(adjacency), component_labels(link_edges(adjacency)), "component"
    )


def add_shortcut_links(links: DataFrame) -> DataFrame:
    """Store ``links`` with more that skip along chains, yet let no page reach anything new.

    Where a page has a single linker, or a single target, jumps of 2, 4, 8, ... such steps are
    added. Pages that are joined by mutual links all get mutual links with one of their number. A
    search then crosses a chain or a ring in logarithmically many steps.
    """
    steps = symmetrize_pairs(links.withColumn("source", col("src")), "src", "dst")
    by_page = steps.groupBy("src", (col("src") == col("source")).alias("is_forward"))
    only = by_page.agg(when(F.count("*") == 1, F.max("dst")).alias("dst")).dropna()
    jumps, count = materialize_with_metrics(only, F.count("*"))
    levels = [jumps]
    # Chains run out of jumps. A ring never does, but it has no more pages than there are jumps.
    while count > 2 ** len(levels):
        further = jumps.selectExpr("src AS dst", "is_forward", "dst AS end")
        doubled = skew_join(jumps, further, ["dst", "is_forward"])
        jumps, count = materialize_with_metrics(
            doubled.selectExpr("src", "is_forward", "end AS dst"), F.count("*")
        )
        levels.append(jumps)
    skips = union_by_name(levels).selectExpr(
        "IF(is_forward, src, dst)", "IF(is_forward, dst, src)"
    )
    stars = component_labels(
        to_undirected(links).groupBy("src", "dst").count().where("count = 2")
    )
    added = skips.union(symmetrize_pairs(stars, "page_id", "label")).toDF("src", "dst")
    # A shortcut that repeats a link does no harm, which spares the links another shuffle.
    result = materialize(links.union(added.where("src != dst").distinct()))
    discard(stars, *levels)
    return result


def _find_transit_pages(links: DataFrame) -> DataFrame:
    """The pages with links both in and out, and ``routes``: the product of those two counts."""
    ends = links.select(posexplode(array("src", "dst")).alias("is_target", "page_id"))
    routes = F.sum("is_target").cast("double") * F.sum(1 - col("is_target"))
    return ends.groupBy("page_id").agg(routes.alias("routes")).where("routes > 0")


def _propagate_labels(
    links: DataFrame, seeds: DataFrame, is_final: str = "false"
) -> DataFrame:
    """For each page, the lowest label of a seed ``upstream`` of it and of one ``downstream``.

    A seed's label is the hash of its id, which no other BIGINT shares. Both directions travel in
    the same iterations.
    """
    routes = union_by_name(
        [
            links.selectExpr("src", "dst", "true AS is_forward"),
            links.selectExpr("dst AS src", "src AS dst", "false AS is_forward"),
        ]
    )
    upstream = expr("min(IF(is_own OR is_forward, upstream, NULL))")
    downstream = expr("min(IF(is_own OR NOT is_forward, downstream, NULL))")
    keeps_upstream = upstream.eqNullSafe(expr("min(IF(is_own, upstream, NULL))"))
    keeps_downstream = downstream.eqNullSafe(expr("min(IF(is_own, downstream, NULL))"))
    merged = [
        upstream.alias("upstream"),
        downstream.alias("downstream"),
        (~(keeps_upstream & keeps_downstream)).alias("is_active"),
    ]
    start = seeds.selectExpr(
        "page_id",
        "xxhash64(page_id) AS upstream",
        "xxhash64(page_id) AS downstream",
        "true AS is_active",
    )
    return settle(routes, start, lambda rows: rows.agg(*merged), is_final)


def _forward_backward_search(links: DataFrame, seed: DataFrame) -> DataFrame:
    """Spread a single label. No lower one can come, so a page that has it on both sides is done."""
    return _propagate_labels(links, seed, is_final="upstream = downstream")


def _is_settled() -> Column:
    return expr("coalesce(upstream = downstream, false)")


def _unresolved_links(
    links: DataFrame, through: DataFrame, reach: DataFrame
) -> DataFrame:
    """The links that may still lie inside a component that has not been found."""
    pages = (
        through.select("page_id").join(reach, "page_id", "left").where(~_is_settled())
    )
    # Stored, the few pages that are left show their size, and are broadcast to the links.
    pages = materialize(pages)
    alike = "src_upstream <=> dst_upstream AND src_downstream <=> dst_downstream"
    return join_endpoint_values(links, pages).where(alike).select("src", "dst")


def strong_components_and_bow_tie(adjacency: DataFrame) -> DataFrame:
    """(page_id, component_id, component_size, bow_tie) for pages that all reach each other.

    A page with the same seed upstream and downstream is in that seed's component, and pages whose
    labels differ cannot share one. The first pass has a single, well-linked seed, which usually
    takes out the giant component at the price of one search. Later passes seed every page of what
    is left. ``bow_tie`` tells whether a page is in the largest component (core), reaches it (in),
    is reached by it (out) or neither (other).
    """
    plain = materialize(distinct_links(adjacency))
    links = add_shortcut_links(plain)
    through = materialize(_find_transit_pages(plain))
    discard(plain)
    first_reach = reach = _forward_backward_search(
        links, top_n(through, "routes", "page_id", 1)
    )
    remaining, found = links, []
    while True:
        found.append(
            reach.where(_is_settled()).select("page_id", col("upstream").alias("label"))
        )
        previous = remaining
        remaining, link_count = materialize_with_metrics(
            _unresolved_links(remaining, through, reach), F.count("*")
        )
        if previous is not links:
            discard(previous)
        if not link_count:
            break
        through = _find_transit_pages(remaining)
        reach = _propagate_labels(remaining, through)

    components, core_id = materialize_with_metrics(
        assign_group_ids(all_pages(adjacency), union_by_name(found), "component"),
        max_by("component_id", struct("component_size", "component_id")),
    )
    is_core_page = col("page_id") == lit(core_id)
    if found[0].where(is_core_page).isEmpty():
        first_reach = _forward_backward_search(links, components.where(is_core_page))
    bow_tie = (
        when(_is_settled(), "core")
        .when(col("downstream").isNotNull(), "in")
        .when(col("upstream").isNotNull(), "out")
        .otherwise("other")
    )
    placed = components.join(first_reach, "page_id", "left")
    return placed.select(*components.columns, bow_tie.alias("bow_tie"))
