"""Comparisons between two crawls, each given as adjacency rows (page_id, links)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    bool_and,
    bool_or,
    col,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from linkloom.functions.arrays import or_empty
from linkloom.operators.degrees import link_weights
from linkloom.operators.skew import skew_join
from linkloom.workspace import materialize


def latest_adjacency_lists(crawl: DataFrame) -> DataFrame:
    """Return each page's adjacency list from its latest fetch.

    Null timestamps sort as oldest, and ties are broken by the highest ``line_id``.
    """
    latest_links = max_by("links", struct("fetched_at", "line_id"))
    return crawl.groupBy("page_id").agg(latest_links.alias("links"))


def _union_crawls(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union both crawls with an ``is_new`` flag, so a single aggregation can compare them."""
    return old.select("page_id", "links", lit(False).alias("is_new")).unionByName(
        new.select("page_id", "links", lit(True).alias("is_new"))
    )


def link_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the links ``added`` or ``removed`` on pages fetched by the new crawl."""
    # A null sentinel target marks a page as fetched, so each crawl is scanned only once.
    targets = array_compact(or_empty("links"))
    with_sentinel = when(col("is_new"), array_append(targets, lit(None).cast("long")))
    links = _union_crawls(old, new).select(
        col("page_id").alias("src"),
        explode(with_sentinel.otherwise(targets)).alias("dst"),
        "is_new",
    )
    change_kind = when(bool_and("is_new"), "added").when(~bool_or("is_new"), "removed")
    compared = links.groupBy("src", "dst").agg(change_kind.alias("change_kind"))
    changes = materialize(compared.dropna(subset="change_kind"))
    fetched_pages = changes.where("dst IS NULL").select("src")
    return skew_join(changes.dropna(), fetched_pages, "src", "left_semi")


def compare_degrees(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (page_id, old_degree, new_degree); a degree is null if that crawl lacks the page."""
    weights = link_weights(_union_crawls(old, new), "is_new")
    return weights.groupBy("page_id").agg(
        F.sum(when(~col("is_new"), col("w"))).alias("old_degree"),
        F.sum(when(col("is_new"), col("w"))).alias("new_degree"),
    )


def _page_status(degree_col: str) -> Column:
    degree = col(degree_col)
    return when(degree > 0, "linked").when(degree == 0, "orphan").otherwise("absent")


def orphan_status_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pages that are orphans in exactly one crawl, with their status in each."""
    statuses = compare_degrees(old, new).select(
        "page_id",
        _page_status("old_degree").alias("old_status"),
        _page_status("new_degree").alias("new_status"),
    )
    return statuses.where("(old_status = 'orphan') != (new_status = 'orphan')")
