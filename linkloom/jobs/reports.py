"""Report jobs that read text files and write a folder of report lines in ascending order.

A job raises if its output folder already exists or any stage fails, and creates the folder only on
success. ``stopwords``, ``delimiters`` and ``league`` are paths to lookup files. A malformed line
fails the job unless a ``quarantine`` folder is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.folders import require_absent
from linkloom.functions.integers import overflow_safe_sum
from linkloom.operators import reports
from linkloom.operators.degrees import count_in_links
from linkloom.operators.ranking import order_results
from linkloom.sources.readers import (
    read_adjacency,
    read_count_runs,
    read_delimiters,
    read_lines,
    read_lookup,
    repartition_small_input,
)
from linkloom.sources.writers import write_key_values, write_keys


def _read_title_inputs(
    spark: SparkSession, source: str, stopwords: str, delimiters: str
) -> tuple[DataFrame, str, DataFrame, str]:
    return (
        repartition_small_input(read_lines(spark, source)),
        "text",
        read_lookup(spark, stopwords, "stopwords"),
        read_delimiters(spark, delimiters),
    )


def title_count(
    spark: SparkSession, source: str, output: str, *, stopwords: str, delimiters: str
) -> None:
    """Write ``word<TAB>count`` for every title word, sorted by word."""
    counts = reports.title_count(
        *_read_title_inputs(spark, source, stopwords, delimiters)
    )
    write_key_values(order_results(counts, "word"), output)


def top_titles(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    stopwords: str,
    delimiters: str,
    n: int = 10
) -> None:
    """Write ``word<TAB>count`` for the N most frequent words, sorted by ascending count."""
    top_words = reports.top_titles(
        *_read_title_inputs(spark, source, stopwords, delimiters), n
    )
    write_key_values(top_words, output)


def top_title_statistics(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    stopwords: str,
    delimiters: str,
    n: int = 10
) -> None:
    """Write the Mean, Sum, Min, Max and Var of the N largest word counts, in that order."""
    stats = reports.top_title_statistics(
        *_read_title_inputs(spark, source, stopwords, delimiters), n
    )
    write_key_values(stats, output)


def orphan_pages(
    spark: SparkSession, source: str, output: str, *, quarantine: str | None = None
) -> None:
    """Write the id of every page with no in-links, sorted by id."""
    require_absent(spark, output)
    orphans = reports.orphan_pages(read_adjacency(spark, source, quarantine))
    write_keys(order_results(orphans, "page_id"), output)


def top_popular_links(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    n: int = 10,
    quarantine: str | None = None
) -> None:
    """Write ``id<TAB>count`` for the N most linked pages, sorted by ascending count."""
    require_absent(spark, output)
    top_pages = reports.top_popular_links(read_adjacency(spark, source, quarantine), n)
    write_key_values(top_pages, output)


def popularity_league(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    league: str,
    quarantine: str | None = None
) -> None:
    """Write ``id<TAB>rank`` for the members of a league, sorted by ascending in-link count."""
    require_absent(spark, output)
    adjacency = read_adjacency(spark, source, quarantine)
    ranks = reports.popularity_league(adjacency, read_lookup(spark, league, "league"))
    write_key_values(ranks, output)


def link_count(
    spark: SparkSession, source: str, output: str, *, quarantine: str | None = None
) -> None:
    """Write ``id<TAB>count`` with the in-link count of every page, sorted by id."""
    require_absent(spark, output)
    degrees = count_in_links(read_adjacency(spark, source, quarantine))
    write_key_values(order_results(degrees, "page_id"), output)


def link_counts_merge(
    spark: SparkSession, source: str, output: str, *, quarantine: str | None = None
) -> None:
    """Sum the in-link counts in the subfolders of ``source`` and write the totals, sorted by id."""
    require_absent(spark, output)
    entries = read_count_runs(spark, source, "long", quarantine)
    totals = entries.groupBy("key").agg(overflow_safe_sum(col("cnt")).alias("cnt"))
    write_key_values(order_results(totals, "key"), output)
