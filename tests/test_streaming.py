"""Tests for crash recovery and late-arriving data in streaming jobs."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_seconds

from linkloom.sources.tables import StoredTable
from linkloom.streaming.base import StreamJob, crawl_stream, event_stream, title_stream
from linkloom.streaming.crawl import OrphanStream
from linkloom.streaming.feed import (
    AdoptionStream,
    BurstStream,
    FeedIngestStream,
    LeagueStream,
    TrendingStream,
)
from tests.made_up import timestamp_at
from tests.support import (
    ANALYSES,
    STATEMENTS,
    to_arrow_table,
    assert_same_table,
    frame,
    query_duckdb,
    shuffled_bytes,
    collect_tuples,
)


@pytest.mark.parametrize(
    "name", [name for name in ANALYSES if name.startswith("stream_")]
)
def test_batch_replay_is_idempotent_after_crash_on_each_write(
    spark, awkward_dir, monkeypatch, name
):
    original_write = StoredTable._write
    original_catch_up = StreamJob.catch_up
    crashed_paths = []

    def write_and_crash(table, df, first, last, batch_id=""):
        original_write(table, df, first, last, batch_id)
        if batch_id == "batch_1":
            crashed_paths.append(table.path)
            raise RuntimeError("simulated crash")

    def restart_until_done(job, *streams):
        while True:
            try:
                return original_catch_up(job, *streams)
            except StreamingQueryException as error:
                assert "simulated crash" in str(error)

    monkeypatch.setattr(StoredTable, "_write", write_and_crash)
    monkeypatch.setattr(StreamJob, "catch_up", restart_until_done)
    result = ANALYSES[name](spark, awkward_dir).toArrow()
    assert crashed_paths
    assert_same_table(result, query_duckdb(awkward_dir, STATEMENTS[name]))


class Inbox:
    def __init__(self, base_dir, table):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()

    def deliver(self, rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(rows, self.table), self.folder / filename)


def test_orphan_is_retracted_when_inbound_link_arrives(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = OrphanStream(spark, str(tmp_path / "job"))
    queries = job.start(
        crawl_stream(spark, str(input_dir)), interval="100 milliseconds"
    )
    # The malformed line is synthetic test data.
    batches = [("1: 2\n3:\n", [1, 3]), ("2: 1\noops\n4:\n", [3, 4])]
    try:
        for i, (text, expected_orphans) in enumerate(batches):
            (tmp_path / "arriving").write_text(text)
            (tmp_path / "arriving").rename(input_dir / f"{i}.txt")
            for query in queries:
                query.processAllAvailable()
            assert (
                sorted(page for (page,) in collect_tuples(job.result()))
                == expected_orphans
            )
    finally:
        for query in queries:
            query.stop()
    assert collect_tuples(
        spark.read.parquet(job.folder("quarantine")).select("line")
    ) == [("oops",)]


def test_late_event_merges_two_bursts(spark, tmp_path):
    event_source = Inbox(tmp_path, "link_events")
    job = BurstStream(spark, str(tmp_path / "job"))
    first, late, last = (
        (i, 1, 2, "add", timestamp_at(minutes=30 * i), timestamp_at()) for i in range(3)
    )
    event_source.deliver([first, last])
    job.catch_up(event_stream(spark, str(event_source.folder)))
    assert job.result().count() == 2
    event_source.deliver([late, last])
    job.catch_up(event_stream(spark, str(event_source.folder)))
    assert collect_tuples(job.result()) == [
        (1, timestamp_at(), timestamp_at(hours=1), 3, 0)
    ]


def test_events_are_deduplicated_and_partitioned_by_event_day(spark, tmp_path):
    event_source = Inbox(tmp_path, "link_events")
    job = FeedIngestStream(spark, str(tmp_path / "job"))
    valid = (1, 1, 2, "add", timestamp_at(), timestamp_at(days=1))
    invalid = (2, 1, 2, "add", None, timestamp_at(days=1))
    event_source.deliver([valid, valid, invalid])
    event_source.deliver([invalid, valid])
    job.catch_up(event_stream(spark, str(event_source.folder), maxFilesPerTrigger="1"))
    assert collect_tuples(job.result()) == [
        (timestamp_at(days=1).date(), 5, 1, 1, 3, 1)
    ]
    assert collect_tuples(job.quarantine.read().select("event_id")) == [(2,)]
    (file_path,) = job.events.read().inputFiles()
    assert f"/event_day={timestamp_at().date()}/" in file_path


def test_page_is_matched_when_link_events_arrive_before_title(spark, tmp_path):
    title_source = Inbox(tmp_path, "titles")
    event_source = Inbox(tmp_path, "link_events")
    streams = title_stream(spark, str(title_source.folder)), event_stream(
        spark, str(event_source.folder)
    )
    job = AdoptionStream(spark, str(tmp_path / "job"))
    hour_by_src = {10: 11, 11: 12, 12: 36, 13: 36.1, 5: 13}
    event_source.deliver(
        [
            (src, src, 5, "add", timestamp_at(hours=hour), timestamp_at())
            for src, hour in hour_by_src.items()
        ]
    )
    job.catch_up(*streams)
    assert collect_tuples(job.result()) == []
    title_source.deliver([(5, "New", "aa", timestamp_at(hours=12), None)])
    job.catch_up(*streams)
    assert collect_tuples(job.result()) == [
        (5, timestamp_at(hours=12), timestamp_at(hours=12), 2)
    ]


def test_events_on_min_and_max_dates_are_counted(spark, tmp_path):
    title_source = Inbox(tmp_path, "titles")
    event_source = Inbox(tmp_path, "link_events")
    boundary_timestamps = {
        1: datetime(1, 1, 1, tzinfo=UTC),
        2: datetime(9999, 12, 31, 23, tzinfo=UTC),
    }
    title_source.deliver(
        [(page, "Odd", "aa", ts, None) for page, ts in boundary_timestamps.items()]
    )
    event_source.deliver(
        [(page, 9, page, "add", ts, ts) for page, ts in boundary_timestamps.items()]
    )
    streams = title_stream(spark, str(title_source.folder)), event_stream(
        spark, str(event_source.folder)
    )

    trending_job = TrendingStream(spark, str(tmp_path / "trending"))
    trending_job.catch_up(streams[1])
    window_starts_df = trending_job.result().select(
        "page_id", unix_seconds("window_start") / 21_600, "add_cnt"
    )
    assert sorted(collect_tuples(window_starts_df)) == [
        (page, ts.timestamp() // 21_600 - offset, 1)
        for page, ts in boundary_timestamps.items()
        for offset in (3, 2, 1, 0)
    ]
    adoption_job = AdoptionStream(spark, str(tmp_path / "adoption"))
    adoption_job.catch_up(*streams)
    assert sorted(collect_tuples(adoption_job.result())) == [
        (page, ts, ts, 1) for page, ts in boundary_timestamps.items()
    ]


@pytest.mark.parametrize("kind", [OrphanStream, BurstStream, LeagueStream])
def test_single_row_batch_does_not_shuffle_stored_table(spark, tmp_path, kind):
    extra_args = [frame(spark, [(1,)], "page_id long")] if kind is LeagueStream else []
    job = kind(spark, str(tmp_path), *extra_args)

    def apply_batch(batch_id, pages):
        events_df = frame(
            spark,
            [(page, page, 1, "add", timestamp_at(), timestamp_at()) for page in pages],
            "link_events",
        )
        job.apply(
            job.prepare(events_df.withColumn("line", expr("src || ':'"))), batch_id
        )

    apply_batch("first", range(2_000))
    apply_batch("second", range(2_000, 4_000))
    assert 0 < shuffled_bytes(spark, lambda: apply_batch("third", [4_000])) < 4_000
    total_expr = F.sum("in_degree") if kind is LeagueStream else count("*")
    assert collect_tuples(job.result().agg(total_expr)) == [(4_001,)]
