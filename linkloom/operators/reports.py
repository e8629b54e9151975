"""The six standard reports as DataFrame transformations.

``linkloom.jobs.reports`` runs the same reports with text files as input and output.
"""

from pyspark.sql import DataFrame

from linkloom.operators.degrees import count_in_links, link_weights, zero_in_degree
from linkloom.operators.leagues import member_degrees
from linkloom.operators.ranking import order_results, popularity_rank, top_n
from linkloom.operators.statistics import statistics_rows, top_n_statistics
from linkloom.operators.words import StopWords, Tokenizer, count_words


def title_count(
    titles: DataFrame, text_col: str, stopwords: StopWords, delimiters: str
) -> DataFrame:
    """Count the occurrences of each word, excluding stop words, as (word, cnt)."""
    return count_words(Tokenizer(delimiters, stopwords, text_col).occurrences(titles))


def top_titles(
    titles: DataFrame, text_col: str, stopwords: StopWords, delimiters: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` most frequent words as (word, cnt), with the most frequent last."""
    counts = title_count(titles, text_col, stopwords, delimiters)
    return order_results(top_n(counts, "cnt", "word", n), "cnt", "word")


def top_title_statistics(
    titles: DataFrame, text_col: str, stopwords: StopWords, delimiters: str, n: int = 10
) -> DataFrame:
    """Return Mean, Sum, Min, Max and Var of the ``n`` largest word counts as (stat, value) rows."""
    counts = title_count(titles, text_col, stopwords, delimiters)
    return statistics_rows(top_n_statistics(counts, n))


def orphan_pages(adjacency: DataFrame) -> DataFrame:
    """Return the ``page_id`` of every page with no incoming links."""
    return zero_in_degree(link_weights(adjacency))


def top_popular_links(adjacency: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` pages by in-degree as (page_id, in_degree), with the highest last."""
    top_pages = top_n(count_in_links(adjacency), "in_degree", "page_id", n)
    return order_results(top_pages, "in_degree", "page_id")


def popularity_league(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Rank each member by how many have a lower in-degree: (page_id, league_rank), ascending."""
    ranks = popularity_rank(member_degrees(adjacency, league)).select(
        "page_id", "league_rank"
    )
    return order_results(ranks, "league_rank", "page_id")
