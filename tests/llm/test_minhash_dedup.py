"""Tests for MinHash deduplication against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from linkloom.llm.shingles import TensoredBands
from tests.llm.brute_force import ascii_lower, min_component_ids, split_words
from tests.llm.made_up import documents, edge_case_documents, words
from tests.support import collect_multiset


def shingles(text):
    tokens = split_words(ascii_lower(text or ""))
    return {
        " ".join(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_dedup(rows, threshold_pct):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]

    def is_near_duplicate(left, right):
        passes_size_filter = left and 100 * min(
            len(left), len(right)
        ) >= threshold_pct * max(len(left), len(right))
        overlap = len(left & right) if passes_size_filter else 0
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    return Counter(
        (doc_id, len(shingle_set), group_id, doc_id is not None and doc_id == group_id)
        for doc_id, shingle_set, group_id in zip(
            ids, shingle_sets, min_component_ids(ids, edges), strict=True
        )
    )


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        edited[position] = f"new{rng.randrange(10**9)}"
    return edited


@pytest.fixture(scope="module")
def rows():
    """A near-duplicate cluster, variants of its members, a chain, a shared passage, and edge cases."""
    rng = random.Random(0)
    base = words(rng, 200)
    passage = words(rng, 60)
    chain = [words(rng, 150)]
    cluster = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(120)]
    variants = [apply_random_edits(rng, tokens, 2) for tokens in cluster[:40]]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    overlapping = [passage + words(rng, rng.randrange(30)) for _ in range(40)]
    # A subset of 17 or 16 out of 20 shingles has a Jaccard similarity of exactly 85% or 80%.
    lengths = [("a", 24), ("a", 21), ("b", 24), ("b", 20)]
    boundary_cases = [
        [f"{prefix}{i}" for i in range(length)] for prefix, length in lengths
    ]
    texts = [
        " ".join(tokens)
        for tokens in [
            *cluster,
            *variants,
            *chain,
            *overlapping,
            *boundary_cases,
            *[base] * 30,
        ]
    ]
    texts += ["One two", "one\t\nTWO ", "two one", "É", "é", "a\xa0b", "a b"]
    texts += ["x " * 4, "x " * 5, "x " * 50]
    edge_cases = edge_case_documents()
    texts += [edge_cases[3][1] + " and a new end", edge_cases[8][1]]
    return [
        (doc_id, text, "") for doc_id, text in enumerate(rng.sample(texts, len(texts)))
    ] + edge_cases


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_shingles", [1 << 20, 12_000])
def test_duplicate_groups_match_brute_force(spark, rows, block_shingles):
    settings = MinHashSettings(threshold=0.85, block_shingles=block_shingles)
    assert collect_multiset(
        find_near_duplicate_groups(documents(spark, rows), settings)
    ) == reference_dedup(rows, 85)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    expected = Counter(
        (doc_id,)
        for doc_id, size, _, keep in reference_dedup(rows, 80)
        if keep or not size
    )
    assert (
        deduplicated.dtypes == docs.dtypes
        and collect_multiset(deduplicated.select("doc_id")) == expected
    )


def test_sample_documents_match_brute_force(spark, sample_dir, sample_rows):
    expected = reference_dedup(sample_rows("documents", "doc_id", "text"), 85)
    assert collect_multiset(queries.text_duplicates(spark, sample_dir)) == expected


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("union, pairs", [(20, 3_000), (10_000, 300)])
def test_lsh_band_miss_rate_matches_calibration(union, pairs):
    bands = TensoredBands.calibrated(0.8, miss_rate=0.1)
    shingle_hashes = np.random.default_rng(0).integers(
        2**64, size=(pairs, union), dtype=np.uint64
    )
    left = list(shingle_hashes[:, union // 10 :])
    right = list(shingle_hashes[:, : -union // 10])
    collision_counts = (bands.half_keys(left) == bands.half_keys(right)).sum(axis=1)
    assert (collision_counts < 2).mean() == pytest.approx(
        bands.miss_rate(0.8), abs=1 / np.sqrt(pairs)
    )
