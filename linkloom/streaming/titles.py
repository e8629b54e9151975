"""Streaming jobs that update word counts as title files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.ranking import top_n_per_group
from linkloom.operators.vocabulary import daily_word_counts
from linkloom.operators.words import Tokenizer, count_words
from linkloom.sources.tables import KeyedTable
from linkloom.streaming.base import MonthlyTable, StreamJob, upsert_totals


class WordCountStream(StreamJob):
    """Maintains a running count of each title word. Each batch writes only the changed counts."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        super().__init__(spark, path)
        self.tokenizer = tokenizer
        self.counts = KeyedTable(
            spark, self.folder("counts"), "word string, cnt long", ["word"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_words(self.tokenizer.occurrences(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        upsert_totals(self.counts, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class DailyTopWordsStream(StreamJob):
    """Maintains the top ``n`` words per creation day. Late titles update their day's ranking."""

    def __init__(
        self, spark: SparkSession, path: str, tokenizer: Tokenizer, n: int = 10
    ):
        super().__init__(spark, path)
        self.tokenizer = tokenizer
        self.n = n
        schema = "created_day date, word string, cnt long"
        self.partial_counts = MonthlyTable(spark, self.folder("partial_counts"), schema)
        self.leaders = KeyedTable(
            spark,
            self.folder("leaders"),
            f"{schema}, place long",
            ["created_day", "place"],
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        days = self.partial_counts.land(
            daily_word_counts(batch_df, self.tokenizer), batch_id
        )
        by_word = self.partial_counts.on(days).groupBy("created_day", "word")
        counts_df = by_word.agg(F.sum("cnt").alias("cnt"))
        # A day's ranking never shrinks, so the upsert overwrites every previously stored rank.
        top_df = top_n_per_group(counts_df, ["created_day"], ["cnt", "word"], self.n)
        self.leaders.upsert(top_df, batch_id)

    def result(self) -> DataFrame:
        return self.leaders.read().drop("place")
