"""Discover themes in page titles by clustering word vectors.

Titles are too short for a document-level topic model such as LDA. Word vectors first aggregate
each word's co-occurrences across all titles, which gives much cleaner themes.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from linkloom.learning.similarity import word_vectors
from linkloom.operators.ranking import top_n_per_group
from linkloom.operators.skew import skew_join
from linkloom.operators.words import Tokenizer, count_words
from linkloom.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Themes:
    """Discovered themes: ``words`` (theme, leading_words) and ``mixes`` (page_id, theme, share)."""

    words: DataFrame
    mixes: DataFrame

    def described_mixes(self) -> DataFrame:
        """Return each page's theme shares joined with the top words of each theme."""
        joined = self.mixes.join(broadcast(self.words), "theme")
        return joined.select("page_id", "theme", "share", "leading_words")


def _cluster_words(titles: DataFrame, tokenizer: Tokenizer, themes: int) -> DataFrame:
    """Cluster words with frequency-weighted k-means and return (word, cnt, theme)."""
    counts = count_words(tokenizer.occurrences(titles))
    vectors = word_vectors(titles, tokenizer).toDF("word", "vector")
    words, vector_count = materialize_with_metrics(
        counts.join(vectors, "word", "left"), count("vector")
    )
    isolated_words = words.where("vector IS NULL").selectExpr(
        "word", "cnt", "0L AS theme"
    )
    if not vector_count:
        return isolated_words
    points = words.where("vector IS NOT NULL").withColumn(
        "features", array_to_vector("vector")
    )
    k_means = KMeans(k=themes, weightCol="cnt", maxIter=15, seed=0)
    clustered = (
        k_means.fit(points)
        .transform(points)
        .withColumn("theme", expr("prediction + 1L"))
    )
    return materialize(
        clustered.select(*isolated_words.columns).unionByName(isolated_words)
    )


def discover_themes(
    titles: DataFrame, tokenizer: Tokenizer, themes: int = 32, leading_words: int = 8
) -> Themes:
    """Find at most ``themes`` themes, each described by its most frequent words.

    A page's theme distribution is the share of its words in each theme, and sums to 1. Themes are
    numbered from 1. Words with no co-occurrences cannot be clustered and are assigned to theme 0.
    """
    clustered = _cluster_words(titles, tokenizer, themes)
    words_by_rank = sort_array(collect_list(struct("place", "word")))["word"]
    top_words = top_n_per_group(clustered, ["theme"], ["cnt", "word"], leading_words)
    occurrences = skew_join(tokenizer.occurrences(titles, "page_id"), clustered, "word")
    share = col("count") / F.sum("count").over(Window.partitionBy("page_id"))
    # Repartition by page so the aggregation and the window share a single shuffle.
    theme_counts = (
        occurrences.repartition("page_id").groupBy("page_id", "theme").count()
    )
    return Themes(
        words=top_words.groupBy("theme").agg(words_by_rank.alias("leading_words")),
        mixes=theme_counts.select("page_id", "theme", share.alias("share")),
    )
