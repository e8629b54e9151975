"""Tests for the correctness and shuffle volume of community detection across multiple blocks."""

import random
from itertools import combinations

import numpy as np

from linkloom.graph import moves
from linkloom.graph.communities import find_communities
from tests.support import collect_by_key, frame, settings, shuffled_bytes


def test_sweeps_do_not_reshuffle_links(spark):
    cliques = [range(base, base + 200) for base in (0, 1_000)]
    rows = [(a, [b]) for clique in cliques for a, b in combinations(clique, 2)]
    communities = {}
    adjacency = frame(spark, rows, "page_links")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_size = shuffled_bytes(
            spark,
            lambda: communities.update(collect_by_key(find_communities(adjacency))),
        )
    assert communities == {page: clique[0] for clique in cliques for page in clique}
    assert shuffle_size < 30 * len(rows)


def test_communities_with_hubs_are_independent_of_block_size(spark, monkeypatch):
    rng = random.Random(0)
    hubs = [-(2**63), 2**63 - 1]
    rows = [(page, [hubs[page % 2], rng.randrange(-30, 30)]) for page in range(-30, 30)]
    adjacency = frame(spark, [*rows, (hubs[0], hubs)], "page_links")
    single_block_result = collect_by_key(find_communities(adjacency))
    monkeypatch.setattr(moves, "_LINKS_PER_BLOCK", 50)
    assert collect_by_key(find_communities(adjacency)) == single_block_result


def test_numpy_tie_break_hash_matches_spark_xxhash64(spark):
    ids = [-(2**63), -1, 0, 7, 2**63 - 1]
    hashed = frame(spark, [(page_id,) for page_id in ids], "id long").selectExpr(
        "id", "xxhash64(id)"
    )
    assert collect_by_key(hashed) == dict(
        zip(ids, moves.xxhash64(np.array(ids)).tolist(), strict=True)
    )
