"""Test persistent tables and incremental merges."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkloom import Tokenizer, workspace
from linkloom.jobs.merges import GraphStore, LinkStore, WordCountStore, ingest_adjacency
from linkloom.operators.events import link_periods, links_as_of
from linkloom.sources import tables
from linkloom.sources.tables import AppendTable, KeyedTable
from tests.made_up import timestamp_at
from tests.support import collect_by_key, frame, collect_tuples


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), "key long, value long", ["key"]
    )
    append_table = AppendTable(
        spark, str(tmp_path / "log"), "key long, value long", partition_by=["key"]
    )
    rng, latest, appended = random.Random(0), {}, []
    for day in range(7):
        changes = [
            (key, day or None, rng.random() < 0.3) for key in rng.sample(range(6), 3)
        ]
        df = frame(spark, changes, "key long, value long, is_deleted boolean")
        assert keyed_table.upsert(df, f"day-{day}") and append_table.append(
            df, f"day-{day}"
        )
        assert not keyed_table.upsert(df, "day-0") and not append_table.append(
            df, "day-0"
        )
        latest.update({key: (value, deleted) for key, value, deleted in changes})
        appended += [change[:2] for change in changes]
        assert collect_by_key(keyed_table.read()) == {
            key: row[0] for key, row in latest.items() if not row[1]
        }
    assert sorted(collect_tuples(append_table.read()), key=str) == sorted(
        appended, key=str
    )
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 3


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.upsert(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(99).where("id < 90 OR raise_error('stop') IS NULL"), "second"
        )
    assert sorted(collect_tuples(table.read())) == [(0,), (1,)]
    assert table.upsert(spark.range(3), "second") and table.read().count() == 3


def test_add_titles_is_idempotent_per_batch(spark, tmp_path):
    saved = [
        ("a", "web\t2"),
        ("a", "web\t02"),
        ("b", "web\t2"),
        ("b", "The\t1"),
        ("b", "no tab"),
    ]
    titles = frame(spark, [("Web the new",)], "title string")
    tokenizer = Tokenizer(" ", ["the"])
    for batch_id in ("monday", "monday", "tuesday"):
        store = WordCountStore(spark, str(tmp_path))
        store.load_saved(frame(spark, saved, "saved_word_lines"))
        store.add_titles(titles, tokenizer, batch_id)
    assert collect_by_key(store.counts.read()) == {
        "web": (4, 2, 6),
        "The": (1, 0, 1),
        "new": (0, 2, 2),
    }
    assert collect_tuples(store.quarantine.read()) == [("b", "no tab", "no_tab")]


def test_replayed_crawl_leaves_adjacency_lists_unchanged(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    store.load(
        frame(spark, [(1, [5]), (2, [9, None]), (2, [3, 9]), (3, [1])], "page_links")
    )
    lines = [
        (1, "1: 8 7", timestamp_at(days=1)),
        (2, "1: 6", None),
        (3, "3:", timestamp_at()),
        (4, "4: 1", timestamp_at()),
    ]
    crawl = frame(spark, [*lines, (5, "2: x", timestamp_at())], "link_lines")
    for batch_id in ("crawl", "crawl", "same_crawl"):
        store.merge_crawl(crawl, batch_id)
        assert collect_by_key(store.lists()) == {
            1: ((7, 8), "replaced"),
            2: ((3, 9, 9), "kept"),
            3: ((), "replaced"),
            4: ((1,), "inserted" if batch_id == "crawl" else "replaced"),
        }
    assert collect_tuples(store.quarantine.delivered("crawl").select("line_id")) == [
        (5,)
    ]


def test_ingest_adjacency_quarantines_malformed_lines_or_fails(spark, tmp_path):
    crawl = frame(spark, [(1, "1: 2", None), (2, None, None)], "link_lines")
    output = str(tmp_path / "graph")
    quarantine = str(tmp_path / "rejects")
    with pytest.raises(PySparkException, match='"line_id":2'):
        ingest_adjacency(crawl, output)
    assert collect_tuples(ingest_adjacency(crawl, output, quarantine)) == [(1, 1, (2,))]
    assert collect_tuples(spark.read.parquet(quarantine).drop("attempt")) == [
        (2, None, "blank")
    ]


def test_out_of_order_add_does_not_restore_removed_link(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path))
    store.load(frame(spark, [(1, [2, 3, 3])], "page_links"))
    first_batch = [
        (7, 1, 2, "remove", timestamp_at(hours=5), timestamp_at()),
        (8, 1, 4, "add", timestamp_at(hours=5), timestamp_at()),
    ]
    late_batch = [
        (9, 1, 2, "add", timestamp_at(hours=4), timestamp_at(days=2)),
        (10, 1, 3, "touch", timestamp_at(), timestamp_at(days=2)),
    ]
    for batch_id, events in [
        ("first", first_batch),
        ("late", late_batch),
        ("late", late_batch),
        ("resent", first_batch),
    ]:
        store.apply(frame(spark, events, "link_events"), batch_id)
    assert sorted(collect_tuples(store.links())) == [
        (1, 3, None),
        (1, 4, timestamp_at(hours=5)),
    ]
    assert collect_tuples(store.quarantine.read().select("event_id")) == [(10,)]


def test_links_as_of_returns_point_in_time_snapshot(spark):
    events = [
        (1, 1, 2, "remove", timestamp_at(hours=1), timestamp_at()),
        (2, 1, 3, "add", timestamp_at(hours=2), timestamp_at()),
    ]
    crawl = frame(spark, [(1, [2])], "page_links")
    periods = link_periods(crawl, frame(spark, events, "link_events"))
    snapshots = [
        collect_tuples(links_as_of(periods, timestamp_at(hours=hour)))
        for hour in range(3)
    ]
    assert snapshots == [[(1, 2)], [], [(1, 3)]]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_uses_shared_root_and_discard_preserves_external_tables(
    spark, tmp_path
):
    materialized_df, total = workspace.materialize_with_metrics(
        spark.range(5), F.sum("id")
    )
    files = [Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()]
    root = workspace.get_shared_root(spark).removeprefix("file:")
    assert total == 10 and all(file.is_relative_to(root) for file in files)

    spark.range(5).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    workspace.discard(materialized_df, external_df)
    assert external_df.count() == 5 and not any(file.exists() for file in files)


def test_catch_up_distinguishes_backlogs_with_same_date_range(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path))
    add_events = [
        (i, 1, i, "add", timestamp_at(), timestamp_at(days=day))
        for i, day in enumerate([1, 3, 2, 2])
    ]
    for count in (2, 3, 4, 4):
        backlog = [
            *add_events[:count],
            (9, None, 1, "add", timestamp_at(), timestamp_at(days=1)),
        ]
        store.catch_up(frame(spark, backlog, "link_events"), merges=1)
        assert sorted(collect_tuples(store.links().select("dst"))) == [
            (i,) for i in range(count)
        ]
    assert (
        len(list(tmp_path.glob("links/commit=*"))) == 3
        and store.quarantine.read().count() == 1
    )
