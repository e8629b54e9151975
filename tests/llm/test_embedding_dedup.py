"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.embedding_dedup import CosineSettings, find_near_duplicate_vectors
from linkloom.llm.projections import Cells, CollisionCounter
from tests.llm.brute_force import min_component_ids
from tests.llm.made_up import with_clashing_columns
from tests.support import collect_multiset, frame

DIMENSIONS = 24


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_dedup(rows):
    matrix = np.zeros((len(rows), 64))
    for matrix_row, (_, vector) in zip(matrix, rows, strict=True):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            matrix_row[: len(vector)] = l2_normalize(
                np.array(vector) / np.abs(vector).max()
            )
    lengths = np.array([len(vector or []) for _, vector in rows])
    adjacency = (matrix @ matrix.T >= 0.9) & (lengths == lengths[:, None])
    np.fill_diagonal(adjacency, False)
    ids = [vec_id for vec_id, _ in rows]
    group_ids = min_component_ids(ids, np.argwhere(adjacency))
    keep_flags = [
        vec_id is not None and vec_id == group_id
        for vec_id, group_id in zip(ids, group_ids, strict=True)
    ]
    return Counter(
        zip(ids, adjacency.sum(axis=1).tolist(), group_ids, keep_flags, strict=True)
    )


@pytest.fixture(scope="module")
def rows():
    """Pairs just above and below the threshold, a chain, loose and tight clusters, and edge cases."""
    rng = np.random.default_rng(0)
    bases = l2_normalize(rng.normal(size=(60, DIMENSIONS)))
    chain = [bases[0]]
    for _ in range(25):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.92))
    cluster_specs = [(1, 0.94), (2, 0.999), (2, 0.973)]
    clusters = [
        make_vectors_at_cosine(rng, np.tile(bases[i], (70, 1)), cosine)
        for i, cosine in cluster_specs
    ]
    pairs = [
        make_vectors_at_cosine(rng, bases[3:30], 0.9001),
        7 * make_vectors_at_cosine(rng, bases[30:], 0.8999),
    ]
    scaled = [bases[3] * 1e300, bases[3] * 1e-300, *[bases[4]] * 40]
    vectors = np.vstack([bases, chain, *clusters, *pairs, scaled]).tolist()
    tail = vectors[5][1:]
    vectors += [
        None,
        [],
        [0.0] * DIMENSIONS,
        [1.0, 2.0],
        [2.0, 4.1],
        vectors[5][:-1],
    ] * 2
    vectors += [[invalid, *tail] for invalid in (None, np.nan, np.inf, -np.inf)] * 2
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))
    return [*rows, rows[7], (None, vectors[8]), (None, None), (rows[9][0], vectors[10])]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("cell_size", [1024, 16])
def test_duplicate_groups_match_brute_force(spark, rows, cell_size):
    vectors = with_clashing_columns(
        frame(spark, rows, "vec_id long, embedding array<double>")
    )
    result = find_near_duplicate_vectors(vectors, CosineSettings(cell_size=cell_size))
    assert collect_multiset(result) == reference_dedup(rows)


def test_sample_embeddings_match_brute_force(spark, sample_dir, sample_rows):
    expected = reference_dedup(sample_rows("embeddings", "vec_id", "embedding"))
    assert collect_multiset(queries.embedding_duplicates(spark, sample_dir)) == expected


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(
        frame(spark, [], queries.SCHEMAS["embeddings"])
    ).isEmpty()


def test_collision_counter_and_cells_have_high_recall_and_few_false_positives():
    rng, num_pairs = np.random.default_rng(1), 2_000
    left = l2_normalize(rng.normal(size=(num_pairs, 64)))
    right = make_vectors_at_cosine(rng, left, 0.9)
    counter = CollisionCounter.calibrated(0.9, miss_rate=0.01, projections=48)
    batches = list(counter.candidates(np.vstack([left, right]), num_pairs, num_pairs))
    left_idx, right_idx = np.concatenate(batches, axis=1)
    assert (
        np.count_nonzero(left_idx + num_pairs == right_idx) >= 0.99 * num_pairs
        and len(left_idx) < 2 * num_pairs
    )
    cells = Cells.calibrated(0.9, miss_rate=0.01, cell_count=4_096)
    assert (cells.of(left) == cells.of(right)).any(axis=1).mean() >= 0.98
    assert (cells.of(left) == cells.of(right[::-1])).any(axis=1).mean() <= 0.03


def test_cell_assignments_for_earlier_layouts_are_independent_of_batch():
    unit_vectors = l2_normalize(np.random.default_rng(2).normal(size=(500, 64)))
    cells = Cells(layouts=9, bits=12)
    for layout in range(cells.layouts):
        assert np.array_equal(
            cells.before(layout).of(unit_vectors[7:40]),
            cells.of(unit_vectors)[7:40, :layout],
        )
