"""Streaming jobs that maintain in-link counts and orphan pages from a crawl's adjacency files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from linkloom.operators.degrees import count_in_links
from linkloom.operators.parsing import parse_adjacency
from linkloom.operators.ranking import top_n
from linkloom.sources.tables import DELETED, KeyedTable, SnapshotTable
from linkloom.streaming.base import StreamJob, upsert_totals


class _CrawlStream(StreamJob):
    """Maintains running in-link counts and writes malformed lines to ``quarantine``."""

    output_mode = "update"

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        rejects_writer = (
            parse_adjacency(stream_df).rejects().writeStream.format("parquet")
        )
        quarantine_writer = rejects_writer.option("path", self.folder("quarantine"))
        return {**super().writers(stream_df), "quarantine": quarantine_writer}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_in_links(parse_adjacency(stream_df).valid())


class LinkCountStream(_CrawlStream):
    """Maintains each page's in-link count and the top ``n`` pages by that count."""

    def __init__(self, spark: SparkSession, path: str, n: int = 10):
        super().__init__(spark, path)
        self.n = n
        schema = "page_id long, in_degree long"
        self.counts = KeyedTable(spark, self.folder("counts"), schema, ["page_id"])
        self.leaders = SnapshotTable(spark, self.folder("leaders"), schema)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        upsert_totals(self.counts, batch_df, batch_id)
        # Counts only increase, so a page can enter the top N only in a batch that updates it.
        updated_df = self.counts.delivered(batch_id).drop(DELETED)
        candidates_by_page = (
            self.leaders.read().unionByName(updated_df).groupBy("page_id")
        )
        latest_df = candidates_by_page.agg(F.max("in_degree").alias("in_degree"))
        self.leaders.replace(top_n(latest_df, "in_degree", "page_id", self.n), batch_id)

    def result(self) -> DataFrame:
        top_df = self.leaders.read().select("page_id", lit(True).alias("is_top"))
        return (
            self.counts.read().join(top_df, "page_id", "left").fillna({"is_top": False})
        )


class OrphanStream(_CrawlStream):
    """Tracks pages with no in-links. A page is deleted by the batch that adds its first in-link."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.orphans = KeyedTable(
            spark, self.folder("orphans"), "page_id long", ["page_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        # Deleting a missing key is harmless, so there is no need to read the table first.
        upsert_totals(
            self.orphans, batch_df.withColumn(DELETED, col("in_degree") > 0), batch_id
        )

    def result(self) -> DataFrame:
        return self.orphans.read()
