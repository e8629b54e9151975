"""Analyses of leagues (named sets of pages)."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import leagues
from linkloom.operators.crawls import compare_degrees
from linkloom.operators.events import valid_events
from linkloom.plans.sql import CRAWL, EVENTS, GRAPH, LEAGUES, build_query
from linkloom.sources.collection import Collection

LEAGUE_ENTRY_AUDIT_SQL = build_query(
    GRAPH,
    """
    SELECT *, CASE WHEN page_id IS NULL THEN 'not_canonical'
                   WHEN page_id IN (FROM nodes) THEN 'member' ELSE 'absent' END AS status
    FROM (SELECT league, coalesce(entry, '') AS entry, count(*) AS copies,
                 CASE WHEN try_cast(entry AS BIGINT)::VARCHAR = entry
                      THEN try_cast(entry AS BIGINT) END AS page_id
          FROM league_lines GROUP BY ALL)""",
)


def league_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate league entries, flagging those that would be silently excluded from a ranking."""
    collection = Collection(spark, data_dir)
    return leagues.audit_entries(
        collection.table("league_lines"), collection.stored_crawl()
    )


def _ranks_sql(degrees_table: str) -> str:
    return f"""
    SELECT league, page_id, in_degree,
           rank() OVER (PARTITION BY league ORDER BY in_degree) - 1 AS league_rank
    FROM listed JOIN {degrees_table} USING (page_id)"""


ALL_LEAGUE_RANKS_SQL = build_query(GRAPH, LEAGUES, _ranks_sql("degrees"))


def all_league_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members of every league by in-degree in a single run."""
    collection = Collection(spark, data_dir)
    return leagues.rank_leagues(collection.stored_crawl(), collection.leagues())


LEAGUE_RANK_MOVEMENT_SQL = build_query(
    GRAPH,
    CRAWL,
    LEAGUES,
    f"""
    SELECT league, page_id, was.league_rank AS old_rank, now.league_rank AS new_rank,
           new_rank - old_rank AS rank_change
    FROM ({_ranks_sql("degrees")}) AS was
    FULL JOIN ({_ranks_sql("crawl_degrees")}) AS now USING (league, page_id)""",
)


def league_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league member's rank change between the stored crawl and the new crawl."""
    collection = Collection(spark, data_dir)
    degrees_df = compare_degrees(collection.stored_crawl(), collection.new_crawl())
    return leagues.rank_movement(degrees_df, collection.leagues())


LEAGUE_DAILY_RANKS_SQL = build_query(
    EVENTS,
    LEAGUES,
    """
    dated AS (SELECT *, timezone('UTC', event_at)::DATE AS edit_day FROM edits),
    standings AS (
        SELECT event_day, page_id,
               (SELECT count(*) FILTER (op = 'add') - count(*) FILTER (op = 'remove')
                FROM dated WHERE dst = page_id AND edit_day <= event_day) AS net_links
        FROM (SELECT DISTINCT edit_day AS event_day FROM dated), main_league
        WHERE page_id IN (SELECT src FROM edits UNION SELECT dst FROM edits))""",
    """
    SELECT *, rank() OVER (PARTITION BY event_day ORDER BY net_links) - 1 AS league_rank
    FROM standings""",
)


def league_daily_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main league's pages by cumulative net in-links gained at the end of each day."""
    collection = Collection(spark, data_dir)
    return leagues.daily_ranks(
        valid_events(collection.table("link_events")), collection.league()
    )


LEAGUE_LINK_BALANCE_SQL = build_query(
    GRAPH,
    LEAGUES,
    """
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS link_no FROM edges),
    touching AS (
        SELECT league AS of_league, sent.src IS NOT NULL AS from_member,
               received.dst IS NOT NULL AS to_member
        FROM (FROM numbered JOIN listed ON page_id = src) AS sent
        FULL JOIN (FROM numbered JOIN listed ON page_id = dst) AS received
        USING (league, link_no))""",
    """
    SELECT league, member_cnt, count(*) FILTER (from_member AND to_member) AS inside_links,
           count(*) FILTER (NOT from_member) AS inbound_links,
           count(*) FILTER (NOT to_member) AS outbound_links
    FROM (SELECT league, count(*) AS member_cnt FROM listed JOIN nodes USING (page_id) GROUP BY ALL)
    LEFT JOIN touching ON of_league = league GROUP BY ALL""",
)


def league_link_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the internal, inbound and outbound links of each league."""
    collection = Collection(spark, data_dir)
    return leagues.link_balance(collection.stored_crawl(), collection.leagues())
