"""Test approximate results against exact values."""

import pytest

from linkloom.operators.estimates import InLinkSketch
from linkloom.plans.links import PAGE_LINK_PROFILE_SQL
from linkloom.plans.sql import GRAPH, build_query
from linkloom.sources.collection import Collection
from tests.support import collect_by_key, query_duckdb


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def assert_within_five_percent(estimated, exact):
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - value) <= max(0.05 * value, 2)
        for key, value in exact.items()
    )


def test_undersized_sketch_stays_bounded_and_never_underestimates(spark, data_dir):
    adjacency = Collection(spark, data_dir).stored_crawl()
    sketch = InLinkSketch(depth=2, width=8)
    cells = sketch.build(adjacency)
    degrees = collect_by_key(query_duckdb(data_dir, build_query(GRAPH, "FROM degrees")))
    estimated = collect_by_key(
        sketch.estimate(cells, adjacency.select("page_id").distinct())
    )
    assert cells.count() <= 16
    assert all(estimate >= degrees[page] for page, estimate in estimated.items())
