"""Tests for merging link events when the input requires more than one task per core."""

from linkloom.plans.changes import link_events_apply
from tests.support import collect_tuples


def test_merge_and_read_task_sizes_are_bounded(spark, pages, feed_dir, largest_task):
    rows = collect_tuples(link_events_apply(spark, feed_dir).select("src", "dst"))
    assert sorted(rows) == [(page, page + pages) for page in range(pages)]
    assert 0 < largest_task() <= 150
