"""Loading, validating and profiling a crawl."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.merges import ingest_adjacency
from linkloom.operators import degrees
from linkloom.operators.parsing import parse_adjacency
from linkloom.operators.ranking import popularity_rank
from linkloom.operators.statistics import statistics_rows, top_statistics_by_size
from linkloom.plans.sql import CRAWL, GRAPH, build_query, top_statistics_sql
from linkloom.sources.collection import Collection
from linkloom.sources.writers import write_adjacency
from linkloom.workspace import materialize, scratch_path

TOP_LIST_SIZES = (10, 100, 1_000, 10_000)

ADJACENCY_LOAD_SQL = build_query(CRAWL, "SELECT line_id, page_id, links FROM crawl")


def adjacency_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw crawl into a typed adjacency table, quarantining malformed lines."""
    raw_df = Collection(spark, data_dir).table("link_lines")
    return ingest_adjacency(
        raw_df, scratch_path(spark, "graph"), scratch_path(spark, "quarantine")
    )


LINK_LINE_REJECTS_SQL = build_query(
    CRAWL, "SELECT line_id, line, reason FROM checked_lines WHERE reason IS NOT NULL"
)


def link_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed lines that would fail the graph jobs, with their rejection reasons."""
    raw_df = Collection(spark, data_dir).table("link_lines")
    return parse_adjacency(raw_df.select("line_id", "line")).rejects()


LINK_EDGES_SQL = build_query(GRAPH, "SELECT * FROM edges")


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored crawl into an edge list with one row per link occurrence."""
    return degrees.link_edges(Collection(spark, data_dir).stored_crawl())


PAGE_POPULARITY_RANK_SQL = build_query(
    GRAPH, "SELECT *, rank() OVER (ORDER BY in_degree) - 1 AS league_rank FROM degrees"
)


def page_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages globally by in-degree."""
    return popularity_rank(
        degrees.count_in_links(Collection(spark, data_dir).stored_crawl())
    )


_PROFILES = """
    profiles AS (
        SELECT page_id, in_degree,
               (SELECT count(*) FROM edges WHERE src = page_id) AS out_degree,
               (SELECT count(*) FROM edges WHERE src = page_id AND dst = src) AS self_links,
               (SELECT count(*) FROM arcs WHERE dst = page_id) AS linker_cnt,
               (SELECT count(*) FROM arcs WHERE src = page_id) AS target_cnt
        FROM degrees)"""
PAGE_LINK_PROFILE_SQL = build_query(GRAPH, _PROFILES, "SELECT * FROM profiles")


def page_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in-degree and out-degree, with and without duplicate links."""
    return degrees.link_profile(Collection(spark, data_dir).stored_crawl())


GRAPH_SUMMARY_SQL = build_query(
    GRAPH,
    _PROFILES,
    """
    SELECT count(*) AS page_cnt, (SELECT count(*) FROM edges) AS link_cnt,
           (SELECT count(DISTINCT (src, dst)) FROM edges) AS distinct_links,
           (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
           count(*) FILTER (in_degree = 0) AS orphan_cnt,
           count(*) - (SELECT count(DISTINCT page_id) FROM page_links) AS target_only_cnt,
           count(*) FILTER (in_degree + out_degree = 0) AS isolated_cnt,
           coalesce(max(in_degree), 0) AS max_in_degree,
           coalesce(max(out_degree), 0) AS max_out_degree
    FROM profiles""",
)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of size and data quality metrics for the stored crawl."""
    return degrees.summarize_graph(Collection(spark, data_dir).stored_crawl())


IN_DEGREE_DISTRIBUTION_SQL = build_query(
    GRAPH,
    """
    SELECT level AS in_degree, count(*) FILTER (in_degree = level) AS page_cnt,
           count(*) AS pages_at_least,
           sum(in_degree) / (SELECT nullif(count(*), 0) FROM edges) AS link_share
    FROM (SELECT DISTINCT in_degree AS level FROM degrees) JOIN degrees ON in_degree >= level
    GROUP BY level""",
)


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree distribution and the link share of pages at or above each degree."""
    adjacency_df = Collection(spark, data_dir).stored_crawl()
    return degrees.degree_distribution(degrees.count_in_links(adjacency_df))


TOP_LINK_STATISTICS_SQL = build_query(
    GRAPH,
    " UNION ALL ".join(
        f"SELECT {n}::BIGINT AS n, stat, value FROM ({top_statistics_sql('degrees', 'in_degree', n)})"
        for n in TOP_LIST_SIZES
    ),
)


def top_link_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute integer statistics of the top N in-degrees for each N in ``TOP_LIST_SIZES``."""
    in_degrees_df = degrees.count_in_links(Collection(spark, data_dir).stored_crawl())
    return statistics_rows(
        top_statistics_by_size(in_degrees_df, TOP_LIST_SIZES, "in_degree")
    )


WANTED_PAGES_SQL = build_query(
    GRAPH,
    """
    SELECT dst AS page_id, count(*) AS in_degree, count(DISTINCT src) AS linker_cnt,
           dst IN (SELECT page_id FROM titles) AS is_listed
    FROM edges ANTI JOIN page_links ON page_links.page_id = dst GROUP BY dst""",
)


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uncrawled link targets with their in-degree and distinct source count."""
    collection = Collection(spark, data_dir)
    return degrees.uncrawled_targets(
        collection.stored_crawl(), collection.table("titles")
    )


DEAD_END_PAGES_SQL = build_query(
    GRAPH,
    "SELECT * FROM degrees SEMI JOIN page_links USING (page_id) ANTI JOIN arcs ON src = page_id",
)


def dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List crawled pages that have no links to other pages, with their in-degree."""
    return degrees.dead_ends(Collection(spark, data_dir).stored_crawl())


BACKLINK_LISTS_SQL = build_query(
    GRAPH,
    """
    SELECT page_id, (place + 999) // 1000 AS block_no,
           coalesce(list(src ORDER BY src) FILTER (src IS NOT NULL), []) AS sources
    FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY src) AS place
          FROM nodes LEFT JOIN edges ON dst = page_id)
    GROUP BY page_id, block_no""",
)


def backlink_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's backlinks in blocks and also write them as adjacency list text."""
    blocks_df = materialize(
        degrees.backlink_blocks(Collection(spark, data_dir).stored_crawl())
    )
    write_adjacency(
        blocks_df.select("page_id", "sources"), scratch_path(spark, "backlinks")
    )
    return blocks_df


MUTUAL_LINKS_SQL = build_query(
    GRAPH,
    "pairs AS (SELECT src, dst, count(*) AS copies FROM edges GROUP BY ALL)",
    """
    SELECT up.src AS page_a, up.dst AS page_b, up.copies AS a_to_b, down.copies AS b_to_a
    FROM pairs AS up JOIN pairs AS down ON up.src = down.dst AND up.dst = down.src
    WHERE up.src < up.dst""",
)


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of pages that link to each other."""
    return degrees.reciprocal_pairs(Collection(spark, data_dir).stored_crawl())
