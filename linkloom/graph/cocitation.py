"""Exact top-N co-citation per page, avoiding pairwise expansion of long adjacency lists.

Only short lists are exploded into pairs, which has a bounded cost per link. Long lists are added
to those pair counts by lookup. Pairs that share only long lists are found through *equivalence
classes*: groups of pages that appear in exactly the same long lists. All pages in a class have
the same long-list overlap with any other page, so only its highest few ids can rank in the top N.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from linkloom.functions.arrays import slice_after
from linkloom.operators.degrees import distinct_links
from linkloom.operators.ordered import add_row_numbers
from linkloom.operators.overlap import join_shared_groups
from linkloom.operators.ranking import top_n_per_group
from linkloom.operators.reshaping import symmetrize_pairs, union_by_name
from linkloom.operators.skew import repartition_for_fan_out, skew_join
from linkloom.workspace import materialize

_PAIR_KEYS = ["page_id", "related_id"]
_ORDER_COLS = ["shared_cnt", "related_id"]
_TILE_ROWS = 1_000


def _count_short_list_pairs(links: DataFrame) -> DataFrame:
    """Count the short lists shared by each pair of pages, with page_id < related_id."""
    targets = sort_array(collect_list("page_id")).alias("targets")
    adjacency_lists = repartition_for_fan_out(links, "src").groupBy("src").agg(targets)
    exploded = adjacency_lists.select(
        "targets", posexplode("targets").alias("pos", "page_id")
    )
    pairs = exploded.withColumn(
        "related_id", explode(slice_after("targets", col("pos")))
    )
    return pairs.groupBy(*_PAIR_KEYS).agg(count("*").alias("shared_cnt"))


def _add_long_list_counts(pairs: DataFrame, long_links: DataFrame) -> DataFrame:
    """Keep the pairs that share a long list and add the number of such lists to ``shared_cnt``."""
    grouped = join_shared_groups(pairs, *_PAIR_KEYS, long_links).groupBy(*_PAIR_KEYS)
    return grouped.agg((F.max("shared_cnt") + count("*")).alias("shared_cnt"))


def _equivalence_classes(long_links: DataFrame) -> DataFrame:
    """Return (page_id, class) for pages that appear in at least two long lists.

    The class key is a 128-bit fingerprint of its lists. It is a sum of hashes, so high-degree
    pages benefit from partial aggregation.
    """
    hash_sums = (
        F.sum(xxhash64(lit(seed), "src").cast("decimal(20,0)")) for seed in (0, 1)
    )
    fingerprint = struct(
        *(hash_sum.alias(f"half_{i}") for i, hash_sum in enumerate(hash_sums))
    )
    pages = long_links.groupBy("page_id").agg(
        fingerprint.alias("class"), count("*").alias("n")
    )
    return pages.where("n > 1").drop("n")


def _add_overlap_bounds(representative_links: DataFrame) -> DataFrame:
    """Add columns to each link (src, page_id) that bound the page's overlap with other pages.

    ``depth`` is this list's position among the page's lists, largest first, and ``lists`` is the
    page's list count. ``mask`` is a 64-bit mask of those lists, indexed by size rank modulo 64.
    ``sure_mask`` covers only the 64 largest lists overall, so each bit identifies exactly one list.
    """
    list_sizes = materialize(
        representative_links.groupBy("src").agg(count("*").alias("crowd"))
    )
    list_ranks = add_row_numbers(
        list_sizes, [], ["crowd", "src"], "rank", descending=True
    )
    ranked_links = materialize(skew_join(representative_links, list_ranks, "src"))
    bit_sql = "shiftleft(1L, int(rank % 64))"
    page_masks = ranked_links.groupBy("page_id").agg(
        count("*").alias("lists"),
        expr(f"bit_or({bit_sql}) AS mask"),
        expr(f"bit_or(IF(rank <= 64, {bit_sql}, 0)) AS sure_mask"),
    )
    with_depth = add_row_numbers(ranked_links, ["page_id"], ["rank"], "depth")
    return materialize(skew_join(with_depth, page_masks, "page_id"))


def _top_n_thresholds(overlap_bounds: DataFrame, n: int) -> DataFrame:
    """Return (page_id, bar, bar_id): a lower bound on the (count, id) of each page's nth match.

    The bound is computed from a small candidate set: the pages in each list that appear in the
    most lists.
    """
    top_pages = top_n_per_group(overlap_bounds, ["src"], ["lists", "page_id"], 4 * n)
    candidates = top_pages.selectExpr(
        "src", "page_id AS related_id", "sure_mask AS related_mask"
    )
    pairs = skew_join(overlap_bounds, candidates, "src").selectExpr(
        *_PAIR_KEYS, "bit_count(sure_mask & related_mask) AS bar"
    )
    matches = pairs.where("bar > 1").distinct()
    ranked = top_n_per_group(matches, ["page_id"], ["bar", "related_id"], n)
    return ranked.where(col("place") == n).selectExpr(
        "page_id", "bar", "related_id AS bar_id"
    )


def find_candidate_pairs(representative_links: DataFrame, n: int) -> DataFrame:
    """Return a superset of each page's top ``n`` pairs by shared lists, including self-pairs.

    Uses prefix filtering: two pages that share ``bar`` lists must share one at depth >= ``bar``
    for both, so lists at a lower depth are pruned. The rest are joined in tiles, keeping only the
    pairs whose bitmask upper bound meets the threshold. The bound is exact for up to 64 lists.
    """
    overlap_bounds = _add_overlap_bounds(representative_links)
    tiled = overlap_bounds.withColumn("tiles", ceil(col("crowd") / _TILE_ROWS))
    with_thresholds = skew_join(
        tiled, _top_n_thresholds(overlap_bounds, n), "page_id", "left"
    ).fillna({"bar": 2})
    left = with_thresholds.where("depth >= bar").withColumn(
        "tile", expr("pmod(xxhash64(page_id), tiles)")
    )
    right = tiled.where("depth > 1").selectExpr(
        "src",
        "explode(sequence(0, tiles - 1)) AS tile",
        "page_id AS related_id",
        *(f"{name} AS related_{name}" for name in ("depth", "lists", "mask")),
    )
    max_overlap = least(
        expr("lists - bit_count(mask & ~related_mask)"),
        expr("related_lists - bit_count(related_mask & ~mask)"),
        "depth",
        "related_depth",
    )
    required_overlap = expr("IF(related_id < bar_id, bar + 1, bar)")
    joined = repartition_for_fan_out(left, "src", "tile").join(right, ["src", "tile"])
    return joined.where(max_overlap >= required_overlap).select(*_PAIR_KEYS).distinct()


def _top_long_list_partners(long_links: DataFrame, n: int) -> DataFrame:
    """Return at least the top ``n`` co-cited pages for each page, counting only long lists."""
    classes = materialize(_equivalence_classes(long_links))
    top_members = materialize(
        top_n_per_group(classes, ["class"], ["page_id"], n + 1)
        .groupBy("class")
        .agg(
            F.max("page_id").alias("page_id"),
            collect_list("page_id").alias("finalists"),
        )
    )
    representative_links = skew_join(
        long_links, top_members.select("page_id"), "page_id", "left_semi"
    )
    class_pairs = find_candidate_pairs(representative_links, n + 1).withColumn(
        "shared_cnt", lit(0)
    )
    overlaps = _add_long_list_counts(class_pairs, long_links)
    matches = skew_join(
        overlaps.where("shared_cnt > 1"),
        top_members.selectExpr("page_id AS related_id", "finalists"),
        "related_id",
    ).select("page_id", explode("finalists").alias("related_id"), "shared_cnt")
    top_matches = top_n_per_group(matches, ["page_id"], _ORDER_COLS, n + 1).join(
        top_members, "page_id"
    )
    page_matches = skew_join(
        classes, top_matches.select("class", *_ORDER_COLS), "class"
    )
    return page_matches.where("page_id != related_id").drop("class")


def most_co_cited(adjacency: DataFrame, n: int = 10, long_list: int = 128) -> DataFrame:
    """Return (page_id, related_id, shared_cnt, place) for each page's top ``n`` co-cited pages.

    ``shared_cnt`` is the number of sources that link to both pages, and is at least 2. Adjacency
    lists longer than ``long_list`` use the long-list strategy; this does not affect the result.
    """
    links = materialize(distinct_links(adjacency).withColumnRenamed("dst", "page_id"))
    long_sources = materialize(
        links.groupBy("src").count().where(col("count") > long_list).select("src")
    )
    long_links = materialize(skew_join(links, long_sources, "src", "left_semi"))
    short_pairs = _count_short_list_pairs(
        skew_join(links, long_sources, "src", "left_anti")
    )
    pair_counts = union_by_name(
        [short_pairs, _add_long_list_counts(short_pairs, long_links)]
    )
    candidates = union_by_name(
        [
            symmetrize_pairs(pair_counts.where("shared_cnt > 1"), *_PAIR_KEYS),
            _top_long_list_partners(long_links, n),
        ]
    )
    # A pair can appear more than once, sometimes with a partial count, so keep the maximum.
    deduplicated = candidates.groupBy(*_PAIR_KEYS).agg(
        F.max("shared_cnt").alias("shared_cnt")
    )
    return top_n_per_group(deduplicated, ["page_id"], _ORDER_COLS, n)
