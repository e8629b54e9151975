"""Individual steps of the standard reports, for inspecting intermediate results on a collection."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import degrees, leagues, ranking, statistics, words
from linkloom.plans.sql import (
    CRAWL,
    GRAPH,
    LEAGUES,
    WORDS,
    build_query,
    top_statistics_sql,
)
from linkloom.sources import readers, writers
from linkloom.sources.collection import Collection
from linkloom.workspace import scratch_path


def _word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    collection = Collection(spark, data_dir)
    return words.count_words(collection.tokenizer().occurrences(collection.titles()))


READ_LINES_SQL = "SELECT coalesce(line, '') AS text FROM link_lines"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a text export of the latest crawl as one row per line."""
    return readers.read_lines(spark, Collection(spark, data_dir).export_crawl())


READ_ADJACENCY_SQL = build_query(CRAWL, "SELECT page_id, links FROM crawl")


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a text export of the latest crawl into adjacency lists."""
    export_path = Collection(spark, data_dir).export_crawl()
    return readers.read_adjacency(spark, export_path, scratch_path(spark, "quarantine"))


READ_COUNTS_SQL = r"""
    SELECT regexp_replace(line, '\t[^\t]*$', '') AS key,
           try_cast(regexp_extract(line, '\t([+-]?[0-9]+)$', 1) AS BIGINT) AS cnt
    FROM saved_word_lines WHERE cnt IS NOT NULL"""


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved word count directories into keys and counts."""
    export_path = Collection(spark, data_dir).export_runs("saved_word_lines")
    return readers.read_counts(
        spark, export_path, "string", scratch_path(spark, "quarantine")
    )


READ_LOOKUP_SQL = """
    SELECT try_cast(entry AS BIGINT) AS page_id FROM league_lines WHERE page_id::VARCHAR = entry"""


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the entries of all leagues and read them back as a single league."""
    path = scratch_path(spark, "league")
    writers.write_keys(
        Collection(spark, data_dir).table("league_lines").select("entry"), path
    )
    return readers.read_lookup(spark, path, "league")


WRITE_KEY_VALUES_SQL = build_query(
    GRAPH, "SELECT page_id || chr(9) || in_degree AS text FROM degrees"
)


def write_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored crawl's in-degrees as text and return the output lines."""
    path = scratch_path(spark, "counts")
    writers.write_key_values(in_degree(spark, data_dir), path)
    return readers.read_lines(spark, path)


WRITE_KEYS_SQL = build_query(
    GRAPH, "SELECT page_id::VARCHAR AS text FROM degrees WHERE in_degree = 0"
)


def write_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored crawl's orphan page IDs as text and return the output lines."""
    path = scratch_path(spark, "orphans")
    writers.write_keys(zero_in_degree(spark, data_dir), path)
    return readers.read_lines(spark, path)


TOKENIZE_SQL = build_query(WORDS, "SELECT page_id, pos, token FROM pieces")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each title using the collection's delimiters."""
    collection = Collection(spark, data_dir)
    return words.tokenize(
        collection.titles().select("page_id", "title"), "title", collection.delimiters()
    )


NORMALIZE_TOKENS_SQL = build_query(
    WORDS, "SELECT page_id, pos, token, word FROM pieces"
)


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each title token."""
    return words.normalize_tokens(tokenize(spark, data_dir))


REMOVE_STOPWORDS_SQL = build_query(WORDS, "SELECT page_id, pos, token, word FROM words")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from the title tokens."""
    stop_words = Collection(spark, data_dir).table("stop_words")
    return words.remove_stopwords(normalize_tokens(spark, data_dir), stop_words)


COUNT_WORDS_SQL = build_query(
    WORDS, "SELECT word, count(*) AS cnt FROM pieces GROUP BY word"
)


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the title words, including stop words."""
    return words.count_words(normalize_tokens(spark, data_dir))


TOP_N_STATISTICS_SQL = build_query(
    WORDS,
    f"""
    SELECT max(value) FILTER (pos = 1) AS "Mean", max(value) FILTER (pos = 2) AS "Sum",
           max(value) FILTER (pos = 3) AS "Min", max(value) FILTER (pos = 4) AS "Max",
           max(value) FILTER (pos = 5) AS "Var"
    FROM ({top_statistics_sql("word_counts", "cnt", 10)}) HAVING count(*) > 0""",
)


def top_n_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the top ten word counts as a single row."""
    return statistics.top_n_statistics(_word_counts(spark, data_dir))


STATISTICS_ROWS_SQL = build_query(
    WORDS, f"SELECT stat, value FROM ({top_statistics_sql('word_counts', 'cnt', 10)})"
)


def statistics_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the top ten word counts, one row per statistic."""
    return statistics.statistics_rows(top_n_statistics(spark, data_dir))


ORDER_RESULTS_SQL = build_query(WORDS, "SELECT * FROM word_counts ORDER BY cnt, word")


def order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full vocabulary in report order: ascending by count, then by word."""
    return ranking.order_results(_word_counts(spark, data_dir), "cnt", "word")


LINK_WEIGHTS_SQL = build_query(
    GRAPH,
    "SELECT page_id, 0::BIGINT AS w FROM page_links UNION ALL SELECT dst, 1 FROM edges",
)


def link_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a weight per page occurrence in the stored crawl: 0 for a source, 1 for a target."""
    return degrees.link_weights(Collection(spark, data_dir).stored_crawl())


IN_DEGREE_SQL = build_query(GRAPH, "SELECT * FROM degrees")


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree of each page in the stored crawl."""
    return degrees.in_degree(link_weights(spark, data_dir))


ZERO_IN_DEGREE_SQL = build_query(
    GRAPH, "SELECT page_id FROM page_links EXCEPT SELECT dst FROM edges"
)


def zero_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan pages (in-degree 0) in the stored crawl."""
    return degrees.zero_in_degree(link_weights(spark, data_dir))


TOP_N_SQL = build_query(
    GRAPH, "SELECT * FROM degrees ORDER BY in_degree DESC, page_id DESC LIMIT 10"
)


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by in-degree in the stored crawl."""
    return ranking.top_n(in_degree(spark, data_dir), "in_degree", "page_id")


RESTRICT_TO_LEAGUE_SQL = build_query(
    GRAPH, LEAGUES, "SELECT * FROM degrees SEMI JOIN listed USING (page_id)"
)


def restrict_to_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the in-degrees to pages that belong to any league."""
    league_members = Collection(spark, data_dir).leagues()
    return leagues.restrict_to_league(in_degree(spark, data_dir), league_members)


POPULARITY_RANK_SQL = build_query(
    GRAPH,
    LEAGUES,
    """
    SELECT page_id, rank() OVER (ORDER BY in_degree) - 1 AS league_rank
    FROM degrees SEMI JOIN listed USING (page_id)""",
)


def popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members of all leagues by in-degree, as a single league."""
    return ranking.popularity_rank(restrict_to_league(spark, data_dir)).drop(
        "in_degree"
    )
