"""Analyses that join titles with the link graph.

``degrees`` is always (page_id, in_degree) for all pages in the graph, as returned by
``count_in_links``. Both it and the titles have one row per page, so their join has no hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from linkloom.functions.arrays import slice_after
from linkloom.functions.dates import utc_month
from linkloom.operators.degrees import distinct_links
from linkloom.operators.leagues import restrict_to_league
from linkloom.operators.ranking import top_n_per_group, top_report_per_group
from linkloom.operators.reshaping import cohort_rollup, unnest
from linkloom.operators.skew import skew_join
from linkloom.operators.words import Tokenizer, count_words
from linkloom.workspace import materialize


def most_linked_per_edition(
    titles: DataFrame, degrees: DataFrame, n: int = 10
) -> DataFrame:
    """Return each edition's top ``n`` pages by in-degree with their titles, the highest last."""
    pages = titles.select("page_id", "edition", "title").join(degrees, "page_id")
    return top_report_per_group(pages, ["edition"], ["in_degree", "page_id"], n)


def compute_orphan_rates(titles: DataFrame, degrees: DataFrame) -> DataFrame:
    """Compute the fraction of orphan pages by edition and creation month, with subtotals."""
    pages = titles.join(degrees, "page_id").withColumn(
        "month_start", utc_month("created_at")
    )
    cohorts = cohort_rollup(
        pages,
        count("*").alias("page_cnt"),
        count_if(col("in_degree") == 0).alias("orphan_cnt"),
    )
    return cohorts.withColumn("orphan_rate", col("orphan_cnt") / col("page_cnt"))


def compute_word_popularity(
    titles: DataFrame, tokenizer: Tokenizer, degrees: DataFrame
) -> DataFrame:
    """Compute each word's page count, total in-degree, orphan count and most linked page."""
    words = tokenizer.distinct_words(
        titles.join(degrees, "page_id"), "page_id", "in_degree"
    )
    return words.groupBy("word").agg(
        count("*").alias("page_cnt"),
        F.sum("in_degree").alias("link_total"),
        count_if(col("in_degree") == 0).alias("orphan_cnt"),
        F.max(struct("in_degree", "page_id"))["page_id"].alias("top_page_id"),
    )


def top_context_words(
    titles: DataFrame, tokenizer: Tokenizer, adjacency: DataFrame, n: int = 5
) -> DataFrame:
    """Return each page's top ``n`` words by the number of linking pages with them in the title."""
    source_words = tokenizer.with_words(titles).select(
        col("page_id").alias("src"), array_distinct("words").alias("words")
    )
    links = skew_join(distinct_links(adjacency), source_words, "src")
    counts = count_words(
        unnest(links, "words", "word", col("dst").alias("page_id")), "page_id"
    )
    top_words = top_n_per_group(counts, ["page_id"], ["cnt", "word"], n)
    return top_words.withColumnRenamed("cnt", "linker_cnt")


def suggest_link_sources(
    titles: DataFrame, tokenizer: Tokenizer, degrees: DataFrame, n: int = 3
) -> DataFrame:
    """For each orphan, suggest the ``n`` most linked pages containing its rarest shared title word.

    Source pages are ranked once per word, so the join produces only the pairs in the result.
    """
    pages = titles.join(degrees, "page_id")
    postings = materialize(tokenizer.distinct_words(pages, "page_id", "in_degree"))
    sources = postings.where("in_degree > 0").withColumnRenamed("page_id", "host_id")
    orphans = postings.where("in_degree = 0").select(
        col("page_id").alias("orphan_id"), "word"
    )
    rarest_word = max_by("word", struct(-col("cnt"), "word")).alias("word")
    orphan_words = (
        skew_join(orphans, count_words(sources), "word")
        .groupBy("orphan_id")
        .agg(rarest_word)
    )
    top_sources = top_n_per_group(sources, ["word"], ["in_degree", "host_id"], n)
    return skew_join(orphan_words, top_sources, "word").select(
        "orphan_id", "host_id", "word", "in_degree"
    )


def _select_candidate_pages(
    postings: DataFrame, members: DataFrame, degrees: DataFrame, n: int
) -> DataFrame:
    """Return (page_id, held, in_degree) for the pages that could be in any member's top ``n``.

    ``held`` lists the page's words that also occur in a member's title. Pages with the same list
    tie on shared words for every member, so only their top ``n`` are needed, plus one in case the
    member itself is among them.
    """
    candidates = (
        skew_join(
            postings, unnest(members, "words", "word").distinct(), "word", "left_semi"
        )
        .groupBy("page_id")
        .agg(sort_array(collect_list("word")).alias("held"))
        .join(degrees, "page_id", "left")
        .fillna({"in_degree": 0})
    )
    return top_n_per_group(candidates, ["held"], ["in_degree", "page_id"], n + 1).drop(
        "place"
    )


def _explode_suffixes(titles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Sort each title's words rarest first and emit each ``word`` with the suffix starting at it."""
    keys = [name for name in titles.columns if name != "words"]
    with_counts = skew_join(unnest(titles, "words", "word", *keys), frequencies, "word")
    rarest_first = sort_array(collect_list(struct("cnt", "word")))["word"]
    word_lists = with_counts.groupBy(*keys).agg(rarest_first.alias("words"))
    exploded = word_lists.select("*", posexplode("words").alias("pos", "word"))
    return exploded.select(
        *keys, "word", slice_after("words", col("pos") - 1).alias("tail")
    )


def match_suffixes(queries: DataFrame, pages: DataFrame, n: int) -> DataFrame:
    """Join distinct query suffixes to the top ``n`` pages of each suffix with the same first word.

    At most 2**k distinct suffixes start with the k-th most frequent word, so the most frequent
    words produce the fewest pairs.
    """
    top_pages = top_n_per_group(pages, ["tail"], ["in_degree", "page_id"], n)
    candidates = top_pages.selectExpr("word", "page_id", "in_degree", "tail AS offered")
    overlap = (
        size(array_intersect("tail", "offered")).cast("long").alias("shared_words")
    )
    pairs = skew_join(candidates, queries.select("word", "tail").distinct(), "word")
    return pairs.select("tail", "page_id", "in_degree", overlap)


def find_similar_titles(
    titles: DataFrame,
    tokenizer: Tokenizer,
    degrees: DataFrame,
    league: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Return each league member's top ``n`` pages by shared title words, then by in-degree.

    The result is exact, but avoids joining members to every page containing a common word. With
    words sorted rarest first, the overlap of two titles lies entirely in the suffixes starting at
    their rarest shared word. Each distinct suffix (``tail``) is therefore searched once, however
    many members have it, and each member gets the top matches across its suffixes.
    """
    members = materialize(
        tokenizer.with_words(restrict_to_league(titles, league)).select(
            col("page_id").alias("member_id"), array_distinct("words").alias("words")
        )
    )
    candidates = _select_candidate_pages(
        tokenizer.distinct_words(titles, "page_id"), members, degrees, n
    )
    pages = materialize(candidates.withColumnRenamed("held", "words"))
    frequencies = count_words(unnest(pages, "words", "word"))
    queries = _explode_suffixes(members, frequencies)
    order_cols = ["shared_words", "in_degree", "page_id"]
    suffix_matches = match_suffixes(
        queries, _explode_suffixes(pages, frequencies), n + 1
    )
    member_matches = skew_join(
        queries, top_n_per_group(suffix_matches, ["tail"], order_cols, n + 1), "tail"
    )
    pairs = member_matches.where("member_id != page_id").groupBy("member_id", "page_id")
    scored = pairs.agg(*(F.max(name).alias(name) for name in order_cols[:2]))
    return top_n_per_group(scored, ["member_id"], order_cols, n)
