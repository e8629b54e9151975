"""Link counts per page, from adjacency rows (page_id, links).

Every id that occurs as a source or a target is a page. Links form a multiset: duplicate targets,
duplicate rows and self-links all count, unless a column is described as distinct.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    greatest,
    least,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from linkloom.functions.arrays import or_empty
from linkloom.functions.integers import sum_where
from linkloom.operators.ordered import OrderedGroups
from linkloom.operators.reshaping import unnest


def link_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into one (src, dst) row per link occurrence."""
    return unnest(adjacency, "links", "dst", col("page_id").alias("src"))


def distinct_links(adjacency: DataFrame) -> DataFrame:
    """Return the distinct (src, dst) pairs, excluding self-links."""
    return link_edges(adjacency).where("src != dst").distinct()


def link_weights(adjacency: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one (page_id, w) row per page occurrence, weighted 0 as a source and 1 as a target.

    Zero weights keep pages without in-links in every aggregate, avoiding a second scan or a join.
    """
    occurrences = posexplode(concat(array("page_id"), or_empty("links")))
    return (
        adjacency.select(*passthrough_cols, occurrences.alias("_slot", "page_id"))
        .where("page_id IS NOT NULL")
        .select(
            *passthrough_cols, "page_id", (col("_slot") > 0).cast("long").alias("w")
        )
    )


def in_degree(weights: DataFrame) -> DataFrame:
    """Sum link weights into (page_id, in_degree)."""
    return weights.groupBy("page_id").agg(F.sum("w").alias("in_degree"))


def zero_in_degree(weights: DataFrame) -> DataFrame:
    """Return the ``page_id`` of every page with no in-links. Self-links count as in-links."""
    return in_degree(weights).where("in_degree = 0").select("page_id")


def count_in_links(adjacency: DataFrame) -> DataFrame:
    """Return (page_id, in_degree) for every page in the graph."""
    return in_degree(link_weights(adjacency))


def all_pages(adjacency: DataFrame) -> DataFrame:
    """Return the ``page_id`` of every page in the graph."""
    return link_weights(adjacency).select("page_id").distinct()


def _count_links_per_page(adjacency: DataFrame) -> DataFrame:
    """Compute all per-page counts in one scan. Spark prunes those the caller does not select."""
    edge_counts = (
        adjacency.select(
            col("page_id").alias("src"), explode_outer("links").alias("dst")
        )
        .groupBy("src", "dst")
        .agg(count("dst").alias("copies"))
    )
    endpoints = edge_counts.select(
        "*", posexplode(array("src", "dst")).alias("end", "page_id")
    )
    is_outgoing = col("end") == 0
    is_incoming = col("end") == 1
    endpoints_differ = col("src") != col("dst")
    return (
        endpoints.where("page_id IS NOT NULL")
        .groupBy("page_id")
        .agg(
            sum_where(is_incoming, "copies").alias("in_degree"),
            sum_where(is_outgoing, "copies").alias("out_degree"),
            sum_where(is_outgoing & ~endpoints_differ, "copies").alias("self_links"),
            count_if(is_incoming & endpoints_differ).alias("linker_cnt"),
            count_if(is_outgoing & endpoints_differ).alias("target_cnt"),
            bool_or(is_outgoing).alias("is_crawled"),
        )
    )


def link_profile(adjacency: DataFrame) -> DataFrame:
    """Return each page's link counts and distinct neighbour counts (excluding the page itself)."""
    return _count_links_per_page(adjacency).drop("is_crawled")


def summarize_graph(adjacency: DataFrame) -> DataFrame:
    """Return exactly one row of size and health metrics; all zeros for an empty crawl."""
    is_orphan = col("in_degree") == 0
    totals = _count_links_per_page(adjacency).agg(
        count("*").alias("page_cnt"),
        F.sum("in_degree").alias("link_cnt"),
        F.sum(col("target_cnt") + least("self_links", lit(1))).alias("distinct_links"),
        F.sum("self_links").alias("self_links"),
        count_if(is_orphan).alias("orphan_cnt"),
        count_if(~col("is_crawled")).alias("target_only_cnt"),
        count_if(is_orphan & (col("out_degree") == 0)).alias("isolated_cnt"),
        F.max("in_degree").alias("max_in_degree"),
        F.max("out_degree").alias("max_out_degree"),
    )
    return totals.fillna(0)


def _with_source_total(
    adjacency: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Return each page's in_degree and the sum of ``value`` over its source rows (null if none)."""
    weights = link_weights(adjacency.withColumn(output_col, value), output_col)
    source_total = F.sum(when(col("w") == 0, col(output_col)))
    return weights.groupBy("page_id").agg(
        F.sum("w").alias("in_degree"), source_total.alias(output_col)
    )


def in_and_out_degrees(adjacency: DataFrame) -> DataFrame:
    """Return (page_id, in_degree, out_degree), shuffling only partial counts per page."""
    link_count = size(array_compact(or_empty("links")))
    return _with_source_total(adjacency, "out_degree", link_count).fillna(
        {"out_degree": 0}
    )


def dead_ends(adjacency: DataFrame) -> DataFrame:
    """Return (page_id, in_degree) for crawled pages that link to no other page."""
    out_link_count = size(
        F.filter(or_empty("links"), lambda target: target != col("page_id"))
    )
    return (
        _with_source_total(adjacency, "exits", out_link_count)
        .where("exits = 0")
        .drop("exits")
    )


def uncrawled_targets(adjacency: DataFrame, titles: DataFrame) -> DataFrame:
    """Return (page_id, in_degree, linker_cnt, is_listed) for pages seen only as targets."""
    uncrawled = _count_links_per_page(adjacency).where("NOT is_crawled")
    listed_pages = titles.select("page_id", lit(True).alias("is_listed"))
    in_link_counts = uncrawled.select("page_id", "in_degree", "linker_cnt")
    return in_link_counts.join(listed_pages, "page_id", "left").fillna(
        {"is_listed": False}
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Return the in-degree histogram, plus the page count and link share at or above each degree.

    The window processes one row per distinct degree: at most about sqrt(2E) rows for E links.
    """
    histogram = degrees.groupBy("in_degree").agg(count("*").alias("page_cnt"))
    cumulative_window = Window.orderBy(desc("in_degree"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    link_count = F.sum(col("in_degree") * col("page_cnt"))
    return histogram.select(
        "*",
        F.sum("page_cnt").over(cumulative_window).alias("pages_at_least"),
        try_divide(
            link_count.over(cumulative_window), link_count.over(full_window)
        ).alias("link_share"),
    )


def reciprocal_pairs(adjacency: DataFrame) -> DataFrame:
    """Return the pairs of pages that link to each other, with the link count in each direction."""
    is_a_to_b = col("src") < col("dst")
    return (
        link_edges(adjacency)
        .where("src != dst")
        .groupBy(
            least("src", "dst").alias("page_a"), greatest("src", "dst").alias("page_b")
        )
        .agg(count_if(is_a_to_b).alias("a_to_b"), count_if(~is_a_to_b).alias("b_to_a"))
        .where("a_to_b > 0 AND b_to_a > 0")
    )


def backlink_blocks(adjacency: DataFrame, block_size: int = 1_000) -> DataFrame:
    """Return each page's backlinks in ascending order, as (page_id, block_no, sources).

    Blocks bound the row size for hub pages. A page without in-links has one empty block.
    """
    blocks = OrderedGroups.of(link_edges(adjacency), ["dst"], ["src"]).blocks(
        "sources", block_size
    )
    empty_blocks = zero_in_degree(link_weights(adjacency)).withColumns(
        {"block_no": lit(1).cast("long"), "sources": array().cast("array<long>")}
    )
    return blocks.withColumnRenamed("dst", "page_id").unionByName(empty_blocks)
