"""Streaming jobs, backfilled from a collection's tables in multiple batches."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.sql import (
    CRAWL,
    CURRENT_LINKS,
    EVENTS,
    GRAPH,
    LEAGUES,
    WORDS,
    build_query,
)
from linkloom.sources.collection import Collection
from linkloom.streaming.backfill import Backlog, backfill
from linkloom.streaming.base import crawl_stream, event_stream, title_stream
from linkloom.streaming.crawl import LinkCountStream, OrphanStream
from linkloom.streaming.feed import (
    AdoptionStream,
    BurstStream,
    FeedIngestStream,
    LeagueStream,
    TrendingStream,
)
from linkloom.streaming.titles import DailyTopWordsStream, WordCountStream
from linkloom.workspace import scratch_path


def _title_backlog(collection: Collection) -> Backlog:
    return Backlog(collection.table("titles"), title_stream)


def _crawl_backlog(collection: Collection) -> Backlog:
    return Backlog(collection.table("link_lines").select("line"), crawl_stream, "text")


def _event_backlog(collection: Collection) -> Backlog:
    return Backlog(collection.table("link_events"), event_stream)


STREAM_TITLE_COUNT_SQL = build_query(WORDS, "SELECT * FROM word_counts")


def stream_title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the word count table as title files arrive."""
    collection = Collection(spark, data_dir)
    job = WordCountStream(
        spark, scratch_path(spark, "word_counts"), collection.tokenizer()
    )
    return backfill(job, _title_backlog(collection))


STREAM_DAILY_TOP_WORDS_SQL = build_query(
    WORDS,
    """
    SELECT created_day, word, count(*) AS cnt
    FROM words WHERE created_day IS NOT NULL GROUP BY created_day, word
    QUALIFY row_number() OVER (PARTITION BY created_day ORDER BY cnt DESC, word DESC) <= 10""",
)


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten title words per creation day, with no cutoff for late data."""
    collection = Collection(spark, data_dir)
    job = DailyTopWordsStream(
        spark, scratch_path(spark, "daily_words"), collection.tokenizer()
    )
    return backfill(job, _title_backlog(collection))


STREAM_LINK_COUNT_SQL = build_query(
    CRAWL,
    """
    SELECT *, row_number() OVER (ORDER BY in_degree DESC, page_id DESC) <= 10 AS is_top
    FROM crawl_degrees""",
)


def stream_link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the in-degrees and the ten most linked pages during a crawl."""
    job = LinkCountStream(spark, scratch_path(spark, "link_counts"))
    return backfill(job, _crawl_backlog(Collection(spark, data_dir)))


STREAM_ORPHAN_PAGES_SQL = build_query(
    CRAWL, "SELECT page_id FROM crawl_degrees WHERE in_degree = 0"
)


def stream_orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the orphan list during a crawl, removing a page on its first in-link."""
    job = OrphanStream(spark, scratch_path(spark, "orphans"))
    return backfill(job, _crawl_backlog(Collection(spark, data_dir)))


STREAM_POPULARITY_LEAGUE_SQL = build_query(
    GRAPH,
    EVENTS,
    CURRENT_LINKS,
    LEAGUES,
    """
    SELECT page_id, count(dst) AS in_degree, rank() OVER (ORDER BY count(dst)) - 1 AS league_rank
    FROM main_league LEFT JOIN current_links ON dst = page_id
    WHERE page_id IN (FROM nodes UNION SELECT src FROM edits UNION SELECT dst FROM edits)
    GROUP BY page_id""",
)


def stream_popularity_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the main league's ranking from the stored crawl and update it from link events."""
    collection = Collection(spark, data_dir)
    job = LeagueStream(spark, scratch_path(spark, "league"), collection.league())
    job.load_crawl(collection.stored_crawl())
    return backfill(job, _event_backlog(collection))


STREAM_LINK_FEED_INGEST_SQL = build_query(
    EVENTS,
    """
    SELECT timezone('UTC', sent.arrived_at)::DATE AS arrival_day, count(*) AS row_cnt,
           count(DISTINCT edits.event_id) AS landed_cnt,
           count(DISTINCT sent.event_id) - landed_cnt AS rejected_cnt,
           count(*) - count(DISTINCT sent.event_id) AS copy_cnt,
           count(DISTINCT edits.event_id)
               FILTER (edits.arrived_at > edits.event_at + INTERVAL 1 HOUR) AS late_cnt
    FROM link_events AS sent LEFT JOIN edits ON sent.event_id = edits.event_id
    GROUP BY arrival_day""",
)


def stream_link_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the link feed exactly once, by day, and report daily data quality metrics."""
    job = FeedIngestStream(spark, scratch_path(spark, "feed"))
    return backfill(job, _event_backlog(Collection(spark, data_dir)))


STREAM_TRENDING_PAGES_SQL = build_query(
    EVENTS,
    """
    SELECT to_timestamp((floor(epoch(event_at) / 21600) - back) * 21600) AS window_start,
           dst AS page_id, count(*) AS add_cnt
    FROM edits, range(4) AS slides(back) WHERE op = 'add' GROUP BY window_start, dst
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY add_cnt DESC, dst DESC) <= 10""",
)


def stream_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten pages by added in-links over a 24-hour window with a six-hour slide."""
    job = TrendingStream(spark, scratch_path(spark, "trending"))
    return backfill(job, _event_backlog(Collection(spark, data_dir)))


STREAM_LINK_BURSTS_SQL = build_query(
    EVENTS,
    """
    marked AS (
        SELECT *, event_at > lag(event_at) OVER (PARTITION BY src ORDER BY event_at)
                             + INTERVAL 30 MINUTE AS after_pause
        FROM edits),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY src ORDER BY event_at) AS burst
        FROM marked)""",
    """
    SELECT src, min(event_at) AS first_at, max(event_at) AS last_at,
           count(*) FILTER (op = 'add') AS add_cnt, count(*) FILTER (op = 'remove') AS remove_cnt
    FROM numbered GROUP BY src, burst""",
)


def stream_link_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize link events by source page to detect bursts of mass linking."""
    job = BurstStream(spark, scratch_path(spark, "bursts"))
    return backfill(job, _event_backlog(Collection(spark, data_dir)))


STREAM_NEW_PAGE_ADOPTION_SQL = build_query(
    EVENTS,
    """
    SELECT page_id, created_at, min(event_at) AS first_link_at, count(DISTINCT src) AS linker_cnt
    FROM titles JOIN edits ON dst = page_id
    WHERE op = 'add' AND src <> dst
      AND event_at BETWEEN created_at AND created_at + INTERVAL 24 HOUR
    GROUP BY ALL""",
)


def stream_new_page_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new pages with link events to find those linked within 24 hours of creation."""
    collection = Collection(spark, data_dir)
    job = AdoptionStream(spark, scratch_path(spark, "adoption"))
    return backfill(job, _title_backlog(collection), _event_backlog(collection))
