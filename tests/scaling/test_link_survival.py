"""Tests for the link survival curve when the input requires more than one task per core."""

from linkloom.plans.changes import link_survival
from tests.support import collect_tuples


def test_survival_curve_task_sizes_are_bounded(spark, pages, feed_dir, largest_task):
    rows = collect_tuples(link_survival(spark, feed_dir))
    assert sorted(rows) == [(0, pages, 0, pages, 1.0)]
    assert 0 < largest_task() <= 150
