import pytest

from tests.support import settings


@pytest.fixture
def pages(spark):
    """Yield a page count that requires two tasks per core at one link per page."""
    with settings(spark, {"spark.linkloom.taskRows": 50}):
        yield 100 * spark.sparkContext.defaultParallelism


@pytest.fixture
def feed_dir(spark, pages, tmp_path):
    """Write a collection where each page's link is removed at hour 1 and re-added at hour 2."""
    crawl = spark.range(pages).selectExpr(
        "id AS page_id", f"array(id + {pages}) AS links"
    )
    events = spark.range(2 * pages).selectExpr(
        "id AS event_id",
        "id DIV 2 AS src",
        f"id DIV 2 + {pages} AS dst",
        "IF(id % 2 = 0, 'remove', 'add') AS op",
        "timestamp_seconds(3600 + id % 2 * 3600) AS event_at",
        "timestamp_seconds(id % 3 * 86400) AS arrived_at",
    )
    crawl.write.parquet(str(tmp_path / "page_links.parquet"))
    events.write.parquet(str(tmp_path / "link_events.parquet"))
    return str(tmp_path)


@pytest.fixture
def largest_task(spark, request):
    """Yield a function returning the maximum shuffle records read by any task in this test."""
    sc = spark.sparkContext

    def get_max_shuffle_records() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        max_records = 0
        for job_id in tracker.getJobIdsForGroup(request.node.nodeid):
            for stage_id in tracker.getJobInfo(job_id).stageIds:
                tasks = store.taskList(stage_id, 0, 10_000)
                for i in range(tasks.size()):
                    metrics = tasks.apply(i).taskMetrics()
                    if metrics.isDefined():
                        max_records = max(
                            max_records,
                            metrics.get().shuffleReadMetrics().recordsRead(),
                        )
        return max_records

    sc.setLocalProperty("spark.jobGroup.id", request.node.nodeid)
    yield get_max_shuffle_records
    sc.setLocalProperty("spark.jobGroup.id", None)
