"""Tests for point-in-time link snapshots when the input requires more than one task per core."""

from linkloom.plans.changes import links_as_of
from tests.support import collect_tuples


def test_snapshot_task_sizes_are_bounded(spark, pages, feed_dir, largest_task):
    rows = collect_tuples(links_as_of(spark, feed_dir).select("src", "dst", "valid_to"))
    assert sorted(rows) == [(page, page + pages, None) for page in range(pages)]
    assert 0 < largest_task() <= 150
