"""Word co-occurrence in titles: collocations and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
)

from linkloom.functions.arrays import slice_after
from linkloom.operators.reshaping import union_by_name
from linkloom.operators.skew import repartition_for_fan_out, skew_join
from linkloom.operators.words import Tokenizer, count_words
from linkloom.workspace import materialize, materialize_with_metrics


def word_pairs_in_window(
    titles: DataFrame, tokenizer: Tokenizer, reach: int
) -> DataFrame:
    """Pair each word with each of the next ``reach`` words, as (first_word, second_word)."""
    words = tokenizer.with_words(titles).select(
        "words", posexplode_outer("words").alias("pos", "first_word")
    )
    following_word = explode(slice_after("words", col("pos"), reach))
    return words.select("first_word", following_word.alias("second_word"))


def find_collocations(
    titles: DataFrame, tokenizer: Tokenizer, min_count: int = 3
) -> DataFrame:
    """Count bigrams and compute their ``lift``, the ratio of observed to expected frequency."""
    bigrams = word_pairs_in_window(titles, tokenizer, reach=1).groupBy(
        "first_word", "second_word"
    )
    counts, total = materialize_with_metrics(
        bigrams.agg(count("*").alias("cnt")), F.sum("cnt")
    )
    frequent_bigrams = counts.where(col("cnt") >= min_count)
    for side in ("first", "second"):
        marginal_counts = counts.groupBy(f"{side}_word").agg(
            F.sum("cnt").alias(f"{side}_total")
        )
        frequent_bigrams = skew_join(frequent_bigrams, marginal_counts, f"{side}_word")
    marginal_product = col("first_total").cast("double") * col("second_total")
    lift = col("cnt").cast("double") * lit(total) / marginal_product
    return frequent_bigrams.select(
        "first_word", "second_word", "cnt", lift.alias("lift")
    )


def _build_baskets(
    titles: DataFrame, tokenizer: Tokenizer, min_support: int
) -> DataFrame:
    """Group titles by their set of two or more frequent words, as (words, basket_id, titles)."""
    postings = tokenizer.distinct_words(titles, "page_id")
    frequent = materialize(
        count_words(postings).where(col("cnt") >= min_support).select("word")
    )
    return materialize(
        skew_join(postings, frequent, "word", "left_semi")
        .groupBy("page_id")
        .agg(sort_array(collect_list("word")).alias("words"))
        .where(size("words") > 1)
        .groupBy("words")
        .agg(F.min("page_id").alias("basket_id"), count("*").alias("titles"))
    )


def _explode_word_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Explode the sorted ``words`` array into one row per two-word combination."""
    exploded = df.select("*", posexplode("words").alias("pos", first_col))
    return exploded.withColumn(
        second_col, explode(slice_after("words", col("pos")))
    ).drop("words", "pos")


def find_frequent_itemsets(
    titles: DataFrame,
    tokenizer: Tokenizer,
    min_titles: int = 3,
    min_fraction: Fraction = Fraction(5, 10_000),
) -> DataFrame:
    """Find the two- and three-word itemsets that meet minimum support, as (word_1..3, title_cnt).

    Uses Apriori: an itemset is counted only if all its subsets are frequent. Words are combined
    within a single title, never across titles. The number of frequent words is bounded by
    (mean title length / ``min_fraction``) at any scale, and duplicate titles are expanded once.
    """
    min_support = max(min_titles, math.ceil(titles.count() * min_fraction))

    def count_frequent_itemsets(candidates: DataFrame, *word_cols: str) -> DataFrame:
        counts = candidates.groupBy(*word_cols).agg(F.sum("titles").alias("title_cnt"))
        return counts.where(col("title_cnt") >= min_support)

    baskets = repartition_for_fan_out(
        _build_baskets(titles, tokenizer, min_support), "basket_id"
    )
    candidate_pairs = _explode_word_pairs(baskets, "word_1", "word_2")
    pairs = materialize(count_frequent_itemsets(candidate_pairs, "word_1", "word_2"))

    def prune_candidates(candidates: DataFrame, *word_cols: str) -> DataFrame:
        return skew_join(
            candidates, pairs.drop("title_cnt").toDF(*word_cols), word_cols, "left_semi"
        )

    extensions = (
        prune_candidates(candidate_pairs, "word_1", "word_2")
        .groupBy("basket_id", "titles", "word_1")
        .agg(sort_array(collect_list("word_2")).alias("words"))
    )
    candidate_triples = prune_candidates(
        _explode_word_pairs(extensions, "word_2", "word_3"), "word_2", "word_3"
    )
    return union_by_name(
        [
            count_frequent_itemsets(candidate_triples, "word_1", "word_2", "word_3"),
            pairs,
        ]
    )
