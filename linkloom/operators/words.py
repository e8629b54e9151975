"""Text tokenization: split on delimiters, trim, lowercase, remove stop words and count words.

Stop words are matched exactly against the normalized word, so entries with uppercase letters or
leading or trailing spaces never match. Whitespace-only tokens normalize to the empty string,
which is still counted as a word.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
)

from linkloom.functions.arrays import or_empty
from linkloom.functions.text import normalized, tokens
from linkloom.operators.reshaping import unnest
from linkloom.operators.skew import skew_join

# Stop word DataFrames up to this size are inlined as literals; larger ones use an anti join.
MAX_INLINE_STOP_WORDS = 2_000

StopWords = DataFrame | Iterable[str]


def tokenize(df: DataFrame, text_col: str, delimiters: str) -> DataFrame:
    """Explode ``text_col`` into one row per ``token``, with its 1-based position ``pos``."""
    other_cols = [name for name in df.columns if name != text_col]
    tokens_df = df.select(
        *other_cols, posexplode(tokens(text_col, delimiters)).alias("pos", "token")
    )
    return tokens_df.withColumn("pos", col("pos").cast("long") + 1)


def normalize_tokens(df: DataFrame) -> DataFrame:
    """Add a ``word`` column containing the trimmed, lowercased ``token``."""
    return df.withColumn("word", normalized(col("token")))


def remove_stopwords(df: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` is in ``stopwords``. Supports stop word lists of any size."""
    return skew_join(df, stopwords.select("word").distinct(), "word", "left_anti")


def flag_stopwords(df: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add an ``is_stop`` column indicating whether ``word`` is in ``stopwords``."""
    flags_df = stopwords.select("word", lit(True).alias("is_stop")).distinct()
    return skew_join(df, flags_df, "word", "left").fillna({"is_stop": False})


def count_words(words: DataFrame, *groups: str) -> DataFrame:
    """Count occurrences of each ``word`` per group, returning (groups, word, cnt)."""
    return words.groupBy(*groups, "word").agg(count("*").alias("cnt"))


def collect_delimiters(df: DataFrame, column: str) -> str:
    """Collect the distinct characters of a column into a sorted string.

    Collecting to the driver is safe because the result is bounded by the Unicode character set.
    """
    characters = df.select(explode(split(column, ""))).distinct().collect()
    return "".join(sorted(character for (character,) in characters))


class Tokenizer:
    """Tokenize a text column using the given delimiters and stop words.

    Each document's words are kept in an array, so per-document operations, such as extracting
    distinct words or phrases, need no shuffle.
    """

    def __init__(
        self, delimiters: str, stopwords: StopWords = (), text_col: str = "title"
    ):
        self.delimiters = delimiters
        self.text_col = text_col
        self._long_stop_list = None
        if isinstance(stopwords, DataFrame):
            head_rows = (
                stopwords.select("word").dropna().take(MAX_INLINE_STOP_WORDS + 1)
            )
            if len(head_rows) > MAX_INLINE_STOP_WORDS:
                self._long_stop_list, head_rows = stopwords, []
            stopwords = [row.word for row in head_rows]
        self._inline_stop_words = [lit(word) for word in sorted(set(stopwords))]

    def pieces(self) -> Column:
        """Return an ordered array of normalized tokens, stop words included; empty if null."""
        return transform(or_empty(tokens(self.text_col, self.delimiters)), normalized)

    def with_words(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``words`` array of normalized tokens in order, excluding stop words."""
        if self._long_stop_list is not None:
            return self._with_words_by_join(df)
        filtered_words = F.filter(
            self.pieces(), lambda word: ~word.isin(self._inline_stop_words)
        )
        return df.withColumn("words", filtered_words)

    def occurrences(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return one row per ``word`` occurrence, retaining ``keep_cols``."""
        return self._without_stop_words(unnest(df, self.pieces(), "word", *keep_cols))

    def distinct_words(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return one row per distinct ``word`` in each document, retaining ``keep_cols``."""
        unique_words = array_distinct(self.pieces())
        return self._without_stop_words(unnest(df, unique_words, "word", *keep_cols))

    def counted_words(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the rows of ``distinct_words`` with each word's term frequency as ``cnt``.

        Counts are computed by run-length encoding each document's sorted word array.
        """
        run_ends_expr = (
            "transform(sorted, (word, at) -> IF(word <=> get(sorted, at + 1), -1, at))"
        )
        runs_df = (
            df.select(*keep_cols, sort_array(self.pieces()).alias("sorted"))
            .selectExpr("*", f"array_remove({run_ends_expr}, -1) AS ends")
            .selectExpr("*", "posexplode_outer(ends) AS (run, end)")
            .where("end IS NOT NULL")
        )
        count_expr = "bigint(end - coalesce(get(ends, run - 1), -1)) AS cnt"
        return self._without_stop_words(
            runs_df.selectExpr(*keep_cols, "sorted[end] AS word", count_expr)
        )

    def _without_stop_words(self, words: DataFrame) -> DataFrame:
        if self._long_stop_list is not None:
            return remove_stopwords(words, self._long_stop_list)
        return words.where(~col("word").isin(self._inline_stop_words))

    def _with_words_by_join(self, df: DataFrame) -> DataFrame:
        texts_df = df.select(self.text_col).distinct()
        tokens_df = texts_df.select("*", posexplode(self.pieces()).alias("pos", "word"))
        ordered_words = sort_array(collect_list(struct("pos", "word")))["word"]
        filtered_df = self._without_stop_words(tokens_df)
        words = filtered_df.groupBy(self.text_col).agg(ordered_words.alias("words"))
        return skew_join(df, words, self.text_col, "left").withColumn(
            "words", or_empty("words")
        )


def document_word_counts(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each word's total count and document frequency as (word, cnt, doc_cnt)."""
    by_word = tokenizer.counted_words(documents).groupBy("word")
    return by_word.agg(F.sum("cnt").alias("cnt"), count("*").alias("doc_cnt"))


def audit_stop_list(
    titles: DataFrame, stopwords: DataFrame, delimiters: str
) -> DataFrame:
    """Return match counts for each stop word as (word, copies, hit_cnt, title_cnt)."""
    entries_df = (
        stopwords.dropna(subset="word").groupBy("word").agg(count("*").alias("copies"))
    )
    counts_df = document_word_counts(titles, Tokenizer(delimiters))
    hits_df = counts_df.join(stopwords, "word", "left_semi").toDF(
        "word", "hit_cnt", "title_cnt"
    )
    return entries_df.join(hits_df, "word", "left").fillna(0)
