"""Tests for the number of passes k-core decomposition makes over a dense subgraph."""

from itertools import combinations
from unittest.mock import patch

from linkloom.graph import cohesion
from tests.support import collect_by_key, frame


def test_low_degree_pages_add_no_passes_over_dense_subgraph(spark):
    clique = [(a, [b]) for a, b in combinations(range(14), 2)]
    adjacency = frame(spark, [*clique, (0, list(range(14, 15_000)))], "page_links")
    with patch.object(
        cohesion, "_raise_floors", wraps=cohesion._raise_floors
    ) as raise_floors_spy:
        cores = collect_by_key(cohesion.core_numbers(adjacency))
    assert cores == {page: 13 if page < 14 else 1 for page in range(15_000)}
    assert raise_floors_spy.call_count == 2
