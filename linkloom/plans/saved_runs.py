"""Analyses that reuse the counts saved by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import reports
from linkloom.jobs.merges import WordCountStore
from linkloom.operators.parsing import KeyType, parse_counts
from linkloom.operators.ranking import top_report_per_group
from linkloom.operators.statistics import top_statistics_per_group
from linkloom.plans.sql import SAVED_LINKS, SAVED_WORDS, WORDS, build_query
from linkloom.sources.collection import Collection
from linkloom.sources.readers import read_count_runs, read_counts
from linkloom.workspace import scratch_path


def _top_entries_per_run(
    collection: Collection, table: str, key_type: KeyType
) -> DataFrame:
    quarantine_path = scratch_path(collection.spark, "quarantine")
    counts_df = read_count_runs(
        collection.spark, collection.export_runs(table), key_type, quarantine_path
    )
    return top_report_per_group(counts_df, ["run_name"], ["cnt", "key"])


_KEPT = """
    kept AS (
        SELECT * FROM saved_words
        QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY cnt DESC, word DESC) <= 10)"""
SAVED_TOP_WORDS_SQL = build_query(
    SAVED_WORDS,
    _KEPT,
    "SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY cnt, word) AS pos FROM kept",
)


def saved_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per saved run without reprocessing the titles."""
    top_df = _top_entries_per_run(
        Collection(spark, data_dir), "saved_word_lines", "string"
    )
    return top_df.selectExpr("run_name", "pos", "key AS word", "cnt")


SAVED_RUN_STATISTICS_SQL = build_query(
    SAVED_WORDS,
    _KEPT,
    """
    SELECT run_name, count(*) AS kept_cnt, mean::BIGINT AS top_mean, sum(cnt)::BIGINT AS top_sum,
           min(cnt) AS top_min, max(cnt) AS top_max,
           ((sum((cnt - mean) * (cnt - mean)) + (10 - count(*)) * mean * mean) // 10)
               ::DECIMAL(38, 0) AS top_var
    FROM (SELECT *, sum(cnt) OVER (PARTITION BY run_name) // 10 AS mean FROM kept)
    GROUP BY run_name, mean""",
)


def saved_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of each saved run's top 10 counts, exact even for very large values."""
    counts_df = parse_counts(
        Collection(spark, data_dir).table("saved_word_lines")
    ).valid()
    return top_statistics_per_group(counts_df.distinct(), ["run_name"], "cnt", "key")


WORD_COUNTS_MERGE_SQL = build_query(
    WORDS,
    SAVED_WORDS,
    """
    SELECT word, coalesce(saved, 0)::BIGINT AS saved_cnt, coalesce(added.cnt, 0) AS added_cnt,
           saved_cnt + added_cnt AS cnt
    FROM (SELECT word, sum(cnt) AS saved FROM saved_words GROUP BY word)
    FULL JOIN word_counts AS added USING (word)""",
)


def word_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge title word counts into a stored count table initialized from the saved runs."""
    collection = Collection(spark, data_dir)
    store = WordCountStore(spark, scratch_path(spark, "word_counts"))
    store.load_saved(collection.table("saved_word_lines"))
    store.add_titles(collection.titles(), collection.tokenizer(), delivery="titles")
    return store.counts.read()


SAVED_TOP_LINKS_SQL = build_query(
    SAVED_LINKS,
    """
    SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY cnt, page_id) AS pos,
           page_id, cnt AS in_degree
    FROM (SELECT * FROM saved_links
          QUALIFY row_number() OVER (
              PARTITION BY run_name ORDER BY cnt DESC, page_id DESC) <= 10)""",
)


def saved_top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by in-degree per saved run without reprocessing the crawls."""
    top_df = _top_entries_per_run(
        Collection(spark, data_dir), "saved_link_lines", "long"
    )
    return top_df.selectExpr("run_name", "pos", "key AS page_id", "cnt AS in_degree")


LINK_COUNTS_MERGE_SQL = build_query(
    SAVED_LINKS,
    "SELECT page_id, sum(cnt)::BIGINT AS in_degree FROM saved_links GROUP BY page_id",
)


def link_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each page's in-degree across all saved runs into a single output directory."""
    runs_path = Collection(spark, data_dir).export_runs("saved_link_lines")
    output_path = scratch_path(spark, "link_counts")
    reports.link_counts_merge(
        spark, runs_path, output_path, quarantine=scratch_path(spark, "quarantine")
    )
    return read_counts(spark, output_path, "long").toDF("page_id", "in_degree")
