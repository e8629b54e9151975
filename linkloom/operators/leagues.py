"""Leagues: named sets of pages that are ranked against each other.

An entry identifies a page only if it is the id's canonical decimal form, and it is a member only if
that page occurs in the graph. Links from outside the league count like any other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from linkloom.functions.dates import utc_day
from linkloom.functions.integers import parse_canonical_integer
from linkloom.operators.degrees import (
    all_pages,
    in_and_out_degrees,
    in_degree,
    link_edges,
    link_weights,
)
from linkloom.operators.overlap import join_shared_groups
from linkloom.operators.ranking import popularity_rank
from linkloom.operators.skew import skew_join
from linkloom.workspace import materialize


def parse_page_ids(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Replace raw entries with their parsed ``page_id``, dropping those that fail to parse."""
    parsed = entries.withColumn("page_id", parse_canonical_integer(col(entry_col)))
    return parsed.where("page_id IS NOT NULL").drop(entry_col)


def restrict_to_league(
    df: DataFrame, league: DataFrame, page_col: str = "page_id"
) -> DataFrame:
    """Filter ``df`` to the pages listed in ``league``.

    Apply this after aggregating by page. If the league is small enough to broadcast, Spark pushes
    the join down to the scan; otherwise it joins after each hub page is aggregated to one row.
    """
    league_pages = league.select(col("page_id").alias("_listed")).distinct()
    return df.join(league_pages, col(page_col) == col("_listed"), "left_semi")


def member_degrees(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Return (page_id, in_degree) for the league's pages that occur in the graph."""
    return restrict_to_league(in_degree(link_weights(adjacency)), league)


def _restrict_to_leagues(pages: DataFrame, leagues: DataFrame) -> DataFrame:
    """Filter ``pages`` to those listed in any league.

    The distinct ids are materialized first. With only a size estimate, Spark may push the join
    below the per-page aggregation and then not broadcast it, which sorts every link.
    """
    league_pages = materialize(leagues.select("page_id").distinct())
    return pages.join(league_pages, "page_id", "left_semi")


def _join_league_members(leagues: DataFrame, pages: DataFrame) -> DataFrame:
    """Materialize one row per league and member, with the member's columns from ``pages``."""
    memberships = leagues.select("league", "page_id").distinct()
    return materialize(
        skew_join(memberships, _restrict_to_leagues(pages, leagues), "page_id")
    )


def rank_leagues(adjacency: DataFrame, leagues: DataFrame) -> DataFrame:
    """Rank the members of all leagues (league, page_id) at once."""
    members = _join_league_members(leagues, in_degree(link_weights(adjacency)))
    return popularity_rank(members, groups=["league"])


def rank_movement(degrees: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compare league ranks by ``old_degree`` and ``new_degree``; null means the page is absent."""
    ranked = _join_league_members(leagues, degrees)
    ranked = popularity_rank(ranked, "old_degree", ["league"], "old_rank")
    ranked = popularity_rank(ranked, "new_degree", ["league"], "new_rank")
    rank_change = (col("new_rank") - col("old_rank")).alias("rank_change")
    return ranked.select("league", "page_id", "old_rank", "new_rank", rank_change)


def audit_entries(league_lines: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Mark each distinct (league, entry) as ``member``, ``absent`` or ``not_canonical``."""
    entries = (
        league_lines.groupBy("league", coalesce("entry", lit("")).alias("entry"))
        .agg(count("*").alias("copies"))
        .withColumn("page_id", parse_canonical_integer(col("entry")))
    )
    members = _restrict_to_leagues(all_pages(adjacency), parse_page_ids(league_lines))
    joined = skew_join(
        entries, members.withColumn("status", lit("member")), "page_id", "left"
    )
    unmatched_status = when(col("page_id").isNull(), "not_canonical").otherwise(
        "absent"
    )
    return joined.withColumn("status", coalesce("status", unmatched_status))


def link_balance(adjacency: DataFrame, leagues: DataFrame) -> DataFrame:
    """Count each league's members and its internal, inbound and outbound links."""
    members = _join_league_members(leagues, in_and_out_degrees(adjacency))
    totals = members.groupBy("league").agg(
        count("*").alias("member_cnt"),
        F.sum("in_degree").alias("received"),
        F.sum("out_degree").alias("sent"),
    )
    links = join_shared_groups(
        link_edges(adjacency), "src", "dst", members.select("league", "page_id")
    )
    internal_counts = links.groupBy("league").agg(count("*").alias("inside_links"))
    return (
        totals.join(internal_counts, "league", "left")
        .fillna({"inside_links": 0})
        .select(
            "league",
            "member_cnt",
            "inside_links",
            (col("received") - col("inside_links")).alias("inbound_links"),
            (col("sent") - col("inside_links")).alias("outbound_links"),
        )
    )


def daily_ranks(events: DataFrame, league: DataFrame) -> DataFrame:
    """Rank a league at the end of each active day by cumulative adds minus removes.

    ``events`` must be valid link events but may contain duplicates, which are removed only after
    filtering to the league. The size of the collected day list is bounded by the date range.
    """
    events = events.withColumn("event_day", utc_day("event_at"))
    delta = when(col("op") == "add", 1).otherwise(-1)
    as_target = struct(col("dst").alias("page_id"), "event_id", delta.alias("gain"))
    as_source = struct(col("src").alias("page_id"), "event_id", lit(0).alias("gain"))
    endpoints = events.select("event_day", inline(array(as_target, as_source)))
    deltas = (
        skew_join(
            endpoints, league.select("page_id").distinct(), "page_id", "left_semi"
        )
        .distinct()
        .groupBy("page_id", "event_day")
        .agg(F.sum("gain").alias("gain"))
    )
    days = events.agg(collect_set("event_day")).scalar()
    history = map_from_entries(collect_list(struct("event_day", "gain")))
    members = (
        deltas.groupBy("page_id").agg(history.alias("history")).withColumn("days", days)
    )
    member_days = members.select(
        explode("days").alias("event_day"), "page_id", "history"
    )
    daily_delta = coalesce(try_element_at("history", "event_day"), lit(0))
    net_links = F.sum(daily_delta).over(
        Window.partitionBy("page_id").orderBy("event_day")
    )
    totals = materialize(
        member_days.select("event_day", "page_id", net_links.alias("net_links"))
    )
    return popularity_rank(totals, "net_links", ["event_day"])
