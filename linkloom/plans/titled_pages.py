"""Analyses that join page titles with the stored crawl."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import title_forms, titled_pages
from linkloom.operators.degrees import count_in_links
from linkloom.plans.sql import GRAPH, LEAGUES, WORDS, build_query
from linkloom.sources.collection import Collection
from linkloom.sources.writers import write_table
from linkloom.workspace import scratch_path

TOP_PAGES_PER_EDITION_SQL = build_query(
    GRAPH,
    """
    SELECT *, row_number() OVER (PARTITION BY edition ORDER BY in_degree, page_id) AS pos
    FROM (SELECT page_id, edition, title, in_degree FROM titles JOIN degrees USING (page_id)
          QUALIFY row_number() OVER (
              PARTITION BY edition ORDER BY in_degree DESC, page_id DESC) <= 10)""",
)


def top_pages_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by in-degree in each edition, with their titles."""
    collection = Collection(spark, data_dir)
    in_degrees = count_in_links(collection.stored_crawl())
    return titled_pages.most_linked_per_edition(collection.table("titles"), in_degrees)


ORPHAN_RATE_BY_COHORT_SQL = build_query(
    GRAPH,
    """
    SELECT ['month', 'edition', NULL, 'all'][grouping(edition, month_start) + 1] AS grain,
           edition, month_start, count(*) AS page_cnt,
           count(*) FILTER (in_degree = 0) AS orphan_cnt, orphan_cnt / page_cnt AS orphan_rate
    FROM (SELECT *, date_trunc('month', timezone('UTC', created_at))::DATE AS month_start
          FROM titles JOIN degrees USING (page_id))
    GROUP BY ROLLUP (edition, month_start) HAVING count(*) > 0""",
)


def orphan_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the orphan rate by edition and creation month, with rollup subtotals."""
    collection = Collection(spark, data_dir)
    return titled_pages.compute_orphan_rates(
        collection.table("titles"), count_in_links(collection.stored_crawl())
    )


LINK_WEIGHTED_WORDS_SQL = build_query(
    WORDS,
    GRAPH,
    """
    SELECT word, count(*) AS page_cnt, sum(in_degree)::BIGINT AS link_total,
           count(*) FILTER (in_degree = 0) AS orphan_cnt,
           last(page_id ORDER BY in_degree, page_id) AS top_page_id
    FROM postings JOIN degrees USING (page_id) GROUP BY word""",
)


def link_weighted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each word's popularity by the in-degrees of the pages whose titles contain it."""
    collection = Collection(spark, data_dir)
    in_degrees = count_in_links(collection.stored_crawl())
    return titled_pages.compute_word_popularity(
        collection.titles(), collection.tokenizer(), in_degrees
    )


INLINK_CONTEXT_WORDS_SQL = build_query(
    WORDS,
    GRAPH,
    """
    SELECT dst AS page_id, word, count(*) AS linker_cnt,
           row_number() OVER (PARTITION BY dst ORDER BY linker_cnt DESC, word DESC) AS place
    FROM arcs JOIN postings ON postings.page_id = src GROUP BY dst, word QUALIFY place <= 5""",
)


def inlink_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each linked page, return the most frequent title words of the pages linking to it."""
    collection = Collection(spark, data_dir)
    return titled_pages.top_context_words(
        collection.titles(), collection.tokenizer(), collection.stored_crawl()
    )


LEAGUE_SIMILAR_TITLES_SQL = build_query(
    WORDS,
    GRAPH,
    LEAGUES,
    """
    probes AS (SELECT page_id AS member_id, word FROM postings JOIN main_league USING (page_id)),
    matches AS (
        SELECT member_id, page_id, count(*) AS shared_words, coalesce(in_degree, 0) AS in_degree
        FROM probes JOIN postings USING (word) LEFT JOIN degrees USING (page_id)
        WHERE member_id <> page_id GROUP BY ALL)""",
    """
    SELECT *, row_number() OVER (
        PARTITION BY member_id ORDER BY shared_words DESC, in_degree DESC, page_id DESC) AS place
    FROM matches QUALIFY place <= 10""",
)


def league_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate pages for the main league by title similarity to each member."""
    collection = Collection(spark, data_dir)
    in_degrees = count_in_links(collection.stored_crawl())
    return titled_pages.find_similar_titles(
        collection.titles(), collection.tokenizer(), in_degrees, collection.league()
    )


ORPHAN_LINK_SUGGESTIONS_SQL = build_query(
    WORDS,
    GRAPH,
    """
    hosts AS (
        SELECT page_id AS host_id, word, in_degree
        FROM postings JOIN degrees USING (page_id) WHERE in_degree > 0),
    chosen AS (
        SELECT page_id AS orphan_id, first(word ORDER BY host_cnt, word DESC) AS word
        FROM postings JOIN degrees USING (page_id)
        JOIN (SELECT word, count(*) AS host_cnt FROM hosts GROUP BY word) USING (word)
        WHERE in_degree = 0 GROUP BY page_id)""",
    """
    SELECT orphan_id, host_id, word, in_degree FROM chosen JOIN hosts USING (word)
    QUALIFY row_number() OVER (
        PARTITION BY orphan_id ORDER BY in_degree DESC, host_id DESC) <= 3""",
)


def orphan_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest high in-degree pages with related titles as link sources for each orphan."""
    collection = Collection(spark, data_dir)
    in_degrees = count_in_links(collection.stored_crawl())
    return titled_pages.suggest_link_sources(
        collection.titles(), collection.tokenizer(), in_degrees
    )


def _normalized_titles(collection: Collection) -> DataFrame:
    in_degrees = count_in_links(collection.stored_crawl())
    return title_forms.normalize_titles(
        collection.titles(), collection.delimiters(), in_degrees
    )


def same_title_page_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pages with the same edition and normalized title to consolidate their links."""
    collection = Collection(spark, data_dir)
    redirects = write_table(
        title_forms.build_redirects(_normalized_titles(collection)),
        scratch_path(spark, "redirects"),
    )
    merged_graph = title_forms.redirect_links(collection.stored_crawl(), redirects)
    return write_table(merged_graph, scratch_path(spark, "merged_graph"))


def title_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an autocomplete table of the top ten pages by in-degree for each title prefix."""
    completions = title_forms.build_prefix_completions(
        _normalized_titles(Collection(spark, data_dir))
    )
    return write_table(completions, scratch_path(spark, "completions"))
