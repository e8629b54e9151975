"""Shared sources, job lifecycle and date-partitioned tables for the streaming jobs.

Late rows must always be processed, so no job uses a watermark, which would drop them. Aggregates
bounded by the result size are kept in Spark's state store. State that would grow with the input is
kept in date-partitioned tables instead, and a batch reads only the partitions that it affects.

Each table commits a micro-batch under its batch ID. After a restart, Spark replays the unfinished
batch and the tables that already committed it skip it, which gives exactly-once semantics.
"""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, trunc, unix_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkloom.functions.dates import is_in_days, is_in_months, utc_day
from linkloom.operators.events import collect_distinct_days
from linkloom.sources.collection import SCHEMAS
from linkloom.sources.readers import with_file_names
from linkloom.sources.tables import AppendTable, KeyedTable
from linkloom.workspace import discard, materialize

_MAX_BROADCAST_KEYS = 5_000_000


def title_stream(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream the Parquet title files that arrive in ``inbox``, a directory or a glob."""
    return spark.readStream.schema(SCHEMAS["titles"]).options(**options).parquet(inbox)


def event_stream(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream the Parquet link-event files that arrive in ``inbox``."""
    return (
        spark.readStream.schema(SCHEMAS["link_events"])
        .options(**options)
        .parquet(inbox)
    )


def crawl_stream(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream the adjacency text files that arrive in ``inbox`` as (file, line) rows."""
    return with_file_names(spark.readStream.options(**options).text(inbox))


class StreamJob(ABC):
    """A job that stores its checkpoints and tables under ``path``. Reuse the path to resume it."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Trigger a batch every ``interval``, e.g. "5 minutes"; if unset, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.option("checkpointLocation", self.folder(f"checkpoints/{name}"))
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(*streams).items()
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def folder(self, name: str) -> str:
        """Return the path of a table or checkpoint under the job's directory."""
        return posixpath.join(self.path, name)

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        return {
            "main": writer.foreachBatch(
                lambda df, epoch: self.apply(df, f"batch_{epoch}")
            )
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations that run before ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""


def upsert_totals(table: KeyedTable, updates_df: DataFrame, batch_id: str) -> None:
    """Upsert the output of a stateful aggregation.

    A replayed batch is still evaluated even though the table skips it, because Spark only commits
    a batch's state when the batch is computed.
    """
    if not table.upsert(updates_df, batch_id):
        updates_df.write.format("noop").mode("append").save()


@contextmanager
def touched_rows(table: KeyedTable, keys: DataFrame) -> Iterator[DataFrame]:
    """Yield the table rows that match a batch's ``keys``, valid only inside the ``with`` block.

    The keys are counted and broadcast if there are few, to avoid shuffling the rest of the table.
    """
    distinct_df = materialize(keys.distinct())
    try:
        can_broadcast = distinct_df.count() <= _MAX_BROADCAST_KEYS
        yield table.read_among(broadcast(distinct_df) if can_broadcast else distinct_df)
    finally:
        discard(distinct_df)


def shift_days(days: Iterable[int], *offsets: int) -> list[int]:
    """Shift each day by each offset and return the distinct results, sorted."""
    return sorted({day + offset for day in days for offset in offsets})


class MonthlyTable(AppendTable):
    """A table partitioned by month of ``created_day``; daily title files would be too small."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, month date", partition_by=["month"])

    def land(self, df: DataFrame, batch_id: str) -> list[int]:
        """Append the rows and return their distinct ``created_day`` values as epoch days."""
        self.append(df.withColumn("month", trunc("created_day", "month")), batch_id)
        days = (
            self.delivered(batch_id)
            .select(unix_date("created_day"))
            .distinct()
            .collect()
        )
        return sorted(day for (day,) in days)

    def on(self, days: list[int]) -> DataFrame:
        """Read the rows for the given days."""
        date_filter = is_in_months("month", days) & is_in_days("created_day", days)
        return self.read().where(date_filter).drop("month")


class EventLog(AppendTable):
    """Deduplicated link events, partitioned by the UTC day of ``time_col``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_col: str = "event_at",
        day_col: str = "event_day",
    ):
        schema = f"{SCHEMAS['link_events']}, {day_col} date"
        super().__init__(spark, path, schema, partition_by=[day_col])
        self._time_col = time_col
        self._day_col = day_col

    def land(self, events_df: DataFrame, batch_id: str) -> list[int]:
        """Append the events that are not yet stored and return the distinct days in the input.

        Duplicates have the same timestamp as the original, so only those days are checked.
        """
        days = collect_distinct_days(events_df, self._time_col)
        existing_df = self.on(days).select("event_id")
        new_df = events_df.dropDuplicates(["event_id"]).join(
            existing_df, "event_id", "left_anti"
        )
        if days:
            self.append(
                new_df.withColumn(self._day_col, utc_day(self._time_col)), batch_id
            )
        return days

    def on(self, days: list[int]) -> DataFrame:
        """Read the events for the given days."""
        return self.read().where(is_in_days(self._day_col, days))
