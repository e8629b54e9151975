"""Run the report jobs on text exports of a collection and read back their output."""

import posixpath
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.jobs.runner import JobRequest, run_job, run_series
from linkloom.operators.parsing import KeyType, parse_counts
from linkloom.operators.reshaping import union_by_name
from linkloom.plans.sql import CRAWL, LEAGUES, WORDS, build_query, top_statistics_sql
from linkloom.sources.collection import Collection
from linkloom.sources.readers import read_counts, read_lines, read_numbered_lines
from linkloom.workspace import scratch_path

_TITLE_REPORTS = ("title_count", "top_titles", "top_title_statistics")
_LINK_REPORTS = ("orphan_pages", "top_popular_links", "popularity_league")


def _run_job(
    spark: SparkSession, name: str, source: str, options: dict[str, str]
) -> str:
    output_path = scratch_path(spark, name)
    run_job(spark, JobRequest(name, source, output_path, options)).raise_on_failure()
    return output_path


def _run_on_titles(collection: Collection, name: str) -> str:
    return _run_job(
        collection.spark,
        name,
        collection.export_titles(),
        collection.export_word_rules(),
    )


def _run_on_crawl(collection: Collection, name: str, **options: str) -> str:
    options["quarantine"] = scratch_path(collection.spark, "quarantine")
    return _run_job(collection.spark, name, collection.export_crawl(), options)


def _read_report(
    spark: SparkSession, path: str, key_type: KeyType, *names: str
) -> DataFrame:
    parsed_df = parse_counts(read_numbered_lines(spark, path), key_type).strict()
    return parsed_df.select("key", "cnt", "pos").toDF(*names, "pos")


TITLE_COUNT_SQL = build_query(WORDS, "SELECT * FROM word_counts")


def title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences across all titles, excluding stop words."""
    output_path = _run_on_titles(Collection(spark, data_dir), "title_count")
    return read_counts(spark, output_path).toDF("word", "cnt")


def _top_sql(table: str, count_col: str, key: str, n: int) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY {count_col}, {key}) AS pos
    FROM (SELECT * FROM {table} ORDER BY {count_col} DESC, {key} DESC LIMIT {n})"""


TOP_TITLES_SQL = build_query(WORDS, _top_sql("word_counts", "cnt", "word", 10))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 title words by frequency, with their line numbers in the report."""
    output_path = _run_on_titles(Collection(spark, data_dir), "top_titles")
    return _read_report(spark, output_path, "string", "word", "cnt")


TOP_TITLE_STATISTICS_SQL = build_query(
    WORDS, top_statistics_sql("word_counts", "cnt", 10)
)


def top_title_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute integer statistics of the top 10 word counts."""
    output_path = _run_on_titles(Collection(spark, data_dir), "top_title_statistics")
    return _read_report(spark, output_path, "string", "stat", "value")


ORPHAN_PAGES_SQL = build_query(
    CRAWL, "SELECT page_id FROM crawl EXCEPT SELECT dst FROM crawl_edges"
)


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages with no inbound links in the latest crawl."""
    output_path = _run_on_crawl(Collection(spark, data_dir), "orphan_pages")
    return read_lines(spark, output_path).select(
        col("text").cast("long").alias("page_id")
    )


TOP_POPULAR_LINKS_SQL = build_query(
    CRAWL, _top_sql("crawl_degrees", "in_degree", "page_id", 10)
)


def top_popular_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by in-degree in the latest crawl."""
    output_path = _run_on_crawl(Collection(spark, data_dir), "top_popular_links")
    return _read_report(spark, output_path, "long", "page_id", "in_degree")


_LEAGUE_REPORT = """
    SELECT page_id, rank() OVER (ORDER BY in_degree) - 1 AS league_rank,
           row_number() OVER (ORDER BY in_degree, page_id) AS pos
    FROM crawl_degrees JOIN main_league USING (page_id)"""
POPULARITY_LEAGUE_SQL = build_query(CRAWL, LEAGUES, _LEAGUE_REPORT)


def popularity_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main league's pages by in-degree in the latest crawl."""
    collection = Collection(spark, data_dir)
    output_path = _run_on_crawl(
        collection, "popularity_league", league=collection.export_league()
    )
    return _read_report(spark, output_path, "long", "page_id", "league_rank")


LINK_COUNT_SQL = build_query(CRAWL, "SELECT * FROM crawl_degrees")


def link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page's in-degree to a directory that downstream jobs can read."""
    output_path = _run_on_crawl(Collection(spark, data_dir), "link_count")
    return read_counts(spark, output_path, "long").toDF("page_id", "in_degree")


ALL_REPORTS_RUN_SQL = build_query(
    WORDS,
    CRAWL,
    LEAGUES,
    f"""
    SELECT 'title_count' AS job, row_number() OVER (ORDER BY word) AS pos,
           word || chr(9) || cnt AS line
    FROM word_counts
    UNION ALL SELECT 'top_titles', pos, word || chr(9) || cnt
    FROM ({_top_sql("word_counts", "cnt", "word", 100)})
    UNION ALL SELECT 'top_title_statistics', pos, stat || chr(9) || value
    FROM ({top_statistics_sql("word_counts", "cnt", 100)})
    UNION ALL SELECT 'orphan_pages', row_number() OVER (ORDER BY page_id), page_id::VARCHAR
    FROM crawl_degrees WHERE in_degree = 0
    UNION ALL SELECT 'top_popular_links', pos, page_id || chr(9) || in_degree
    FROM ({_top_sql("crawl_degrees", "in_degree", "page_id", 100)})
    UNION ALL SELECT 'popularity_league', pos, page_id || chr(9) || league_rank
    FROM ({_LEAGUE_REPORT})""",
)


def all_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six reports with N = 100 in two passes and return their exact output lines.

    The first pass stops after the title reports; the second resumes, skipping completed jobs.
    """
    collection = Collection(spark, data_dir)
    output_root = scratch_path(spark, "reports")
    sources = {
        **dict.fromkeys(_TITLE_REPORTS, collection.export_titles()),
        **dict.fromkeys(_LINK_REPORTS, collection.export_crawl()),
    }
    options = {
        "N": "100",
        "league": collection.export_league(),
        "quarantine": scratch_path(spark, "quarantine"),
        **collection.export_word_rules(),
    }
    jobs = [
        JobRequest(name, source, posixpath.join(output_root, name), options)
        for name, source in sources.items()
    ]
    for results in (
        islice(run_series(spark, jobs), len(_TITLE_REPORTS)),
        run_series(spark, jobs),
    ):
        for result in results:
            result.raise_on_failure()
    report_dfs = [
        read_numbered_lines(spark, job.output).select(lit(job.name).alias("job"), "*")
        for job in jobs
    ]
    return union_by_name(report_dfs)
