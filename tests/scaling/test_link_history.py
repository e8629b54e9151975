"""Tests for link history when the input requires more than one task per core."""

from linkloom.plans.changes import link_history
from tests.support import collect_tuples


def test_task_count_scales_with_event_count(spark, pages, feed_dir, largest_task):
    rows = collect_tuples(link_history(spark, feed_dir).select("src", "period_no"))
    assert sorted(rows) == [
        (page, period) for page in range(pages) for period in (1, 2)
    ]
    assert 0 < largest_task() <= 150
