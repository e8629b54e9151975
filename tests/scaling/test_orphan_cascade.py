"""Tests for the orphan cascade when the input requires more than one task per core."""

from linkloom.plans.graph import orphan_cascade
from tests.support import collect_by_key, settings


def test_task_count_scales_with_link_count(spark, pages, feed_dir, largest_task):
    single_partition_conf = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with settings(spark, single_partition_conf):
        rounds = collect_by_key(orphan_cascade(spark, feed_dir))
    assert rounds == {page: 1 + page // pages for page in range(2 * pages)}
    assert 0 < largest_task() <= 500
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
