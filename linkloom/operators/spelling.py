"""Misspelling detection: rare words at edit distance 1 from a much more frequent word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, struct

from linkloom.operators.skew import repartition_for_fan_out, skew_join
from linkloom.workspace import materialize

_MIN_LENGTH = 4


def _filter_candidate_words(words: DataFrame, min_ratio: int) -> DataFrame:
    """Keep words for which a word of similar length is ``min_ratio`` times more or less frequent.

    This skips very long words, whose patterns are expensive to generate, unless they could match.
    """
    with_length = words.withColumn("length", length("word"))
    expanded = with_length.withColumn(
        "length", expr("explode(sequence(length - 1, length + 1))")
    )
    count_bounds = expanded.groupBy("edition", "length").agg(
        F.min("cnt").alias("rarest"), F.max("cnt").alias("commonest")
    )
    is_candidate = expr(
        f"commonest >= {min_ratio} * cnt OR cnt >= {min_ratio} * rarest"
    )
    return skew_join(with_length, count_bounds, ["edition", "length"]).where(
        is_candidate
    )


def suggest_spellings(counts: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Match (edition, word, cnt) rows to the most frequent ``suggestion`` at edit distance 1.

    A suggestion must be at least ``min_ratio`` times as frequent, and ties go to the word that
    sorts last. Short words and words containing digits are excluded.

    Each word yields one pattern per wildcard position, either replacing a character or inserted
    next to one. Two words are one edit apart if and only if they share a pattern, so only the most
    frequent word per pattern is needed, which avoids pairwise comparison.
    """
    is_eligible = (length("word") >= _MIN_LENGTH) & ~col("word").rlike("[0-9]")
    words = materialize(counts.where(is_eligible))
    patterns = (
        repartition_for_fan_out(_filter_candidate_words(words, min_ratio), "word")
        .selectExpr("*", "explode(sequence(0, 2 * length)) AS gap")
        .selectExpr(
            *words.columns,
            "left(word, int(gap DIV 2)) AS before",
            "substr(word, int((gap + 3) DIV 2)) AS behind",
        )
    )
    pattern_keys = ["edition", "before", "behind"]
    most_frequent = F.max(struct("cnt", "word")).alias("best")
    top_words = (
        patterns.where(col("cnt") >= min_ratio)
        .groupBy(*pattern_keys)
        .agg(most_frequent)
    )
    matches = skew_join(patterns, top_words, pattern_keys).where(
        col("best.cnt") >= min_ratio * col("cnt")
    )
    suggestions = matches.groupBy(*words.columns).agg(F.max("best").alias("best"))
    return suggestions.selectExpr(
        *words.columns, "best.word suggestion", "best.cnt suggestion_cnt"
    )
