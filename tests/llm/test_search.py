"""Tests for MaxScore top-k search against brute-force scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from linkloom.llm import queries
from linkloom.llm.search import competitive_scores, quantize, search, search_within
from tests.llm.made_up import with_clashing_columns
from tests.support import collect_multiset, collect_by_key, frame

SPARSE_SCHEMA = "id long, terms array<int>, weights array<long>"


def reference_search(query_rows, corpus, k):
    expected = Counter()
    for query_id, query in query_rows:
        scores = [
            (-sum(weight * row.get(term, 0) for term, weight in query.items()), row_id)
            for row_id, row in corpus
            if row is not query
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        expected.update(
            (query_id, rank, row_id, -score) for rank, (score, row_id) in ranked
        )
    return expected


def reference_dense_search(rows, k):
    corpus = [
        (vec_id, {term: math.floor(64 * x) for term, x in enumerate(vector)})
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return reference_search([row for row in corpus if row[0] % 20 == 0], corpus, k)


@pytest.mark.parametrize(
    "shard_postings, k", [(1 << 20, 7), (6_000, 7), (6_000, 999), (1_500, 3)]
)
def test_dense_search_handles_ties_and_edge_cases(spark, shard_postings, k):
    rng = random.Random(0)
    levels = [-0.5, -0.001, 0.0, 0.25, 1.0]
    rows = [
        (vec_id, rng.choices(levels, k=5))
        for vec_id in rng.sample(range(-200, 300), 500)
    ]
    rows += [(vec_id, [1.0] * 5) for vec_id in range(400, 500)] + [(500, [1.0] * 5)] * 3
    rows += [
        (520, None),
        (540, [None]),
        (560, [math.nan]),
        (580, [math.inf]),
        (None, [9.0]),
    ]
    rows += [(600, []), (620, [0.0] * 5), (640, [0.5] * 2_000)]
    rows += [(660, [3e6 + 0.02]), (661, [3e6 + 0.05])]
    vectors = with_clashing_columns(
        frame(spark, rows, "vec_id long, embedding array<double>")
    )
    corpus = with_clashing_columns(quantize(vectors, 64))
    result = search_within(corpus, col("id") % 20 == 0, k, shard_postings)
    assert collect_multiset(result) == reference_dense_search(rows, k)


def test_sparse_queries_against_a_separate_corpus(spark):
    rng = random.Random(1)

    def make_sparse_rows(num_rows, max_terms):
        term_sets = (
            {int(rng.paretovariate(0.5)) % 999 for _ in range(max_terms)}
            for _ in range(num_rows)
        )
        return list(
            enumerate(
                {term: rng.randrange(term + 2) for term in terms} for terms in term_sets
            )
        )

    def to_df_with_malformed_rows(rows):
        malformed_rows = [
            (-1, None, [1]),
            (-2, [1, 2], [1]),
            (-3, [None], [1]),
            (-4, [1], [None]),
        ]
        valid_rows = [(row_id, list(row), list(row.values())) for row_id, row in rows]
        return frame(spark, valid_rows + malformed_rows, SPARSE_SCHEMA)

    query_rows = make_sparse_rows(300, 5)
    corpus = make_sparse_rows(1_500, 20)
    assert collect_multiset(
        search(
            to_df_with_malformed_rows(query_rows),
            to_df_with_malformed_rows(corpus),
            k=5,
        )
    ) == reference_search(query_rows, corpus, 5)
    sharded_result = search(
        to_df_with_malformed_rows(query_rows[:40]),
        to_df_with_malformed_rows(corpus),
        k=5,
        shard_postings=4_000,
    )
    assert collect_multiset(sharded_result) == reference_search(
        query_rows[:40], corpus, 5
    )
    assert search(
        to_df_with_malformed_rows([]), to_df_with_malformed_rows(corpus), k=5
    ).isEmpty()
    assert search(
        to_df_with_malformed_rows(query_rows), to_df_with_malformed_rows([]), k=5
    ).isEmpty()


def test_pruning_keeps_exactly_the_scores_above_the_thresholds():
    rng = np.random.default_rng(0)
    query_weights = rng.integers(-9, 9, (50, 30))
    postings = rng.integers(-9, 9, (30, 400))
    thresholds = rng.integers(-100, 500, 50)
    query_idx, row_idx, scores = competitive_scores(query_weights, postings, thresholds)
    exact_scores = query_weights @ postings
    assert np.array_equal(
        [query_idx, row_idx], np.nonzero(exact_scores > thresholds[:, None])
    )
    assert np.array_equal(scores, exact_scores[query_idx, row_idx])


def test_large_scores_are_exact_or_saturate(spark):
    weights = [2**40, 2**22 + 1, 1, -(2**40)]
    corpus = frame(
        spark,
        [(row_id, [0], [weight]) for row_id, weight in enumerate(weights)],
        SPARSE_SCHEMA,
    )
    result = search(corpus.where("id = 0"), corpus, k=4).select("id", "score")
    assert collect_by_key(result) == {
        0: 2**63 - 1,
        1: 2**62 + 2**40,
        2: 2**40,
        3: 1 - 2**62,
    }


def test_sample_embeddings_match_brute_force(spark, sample_dir, sample_rows):
    expected = reference_dense_search(
        sample_rows("embeddings", "vec_id", "embedding"), 20
    )
    assert collect_multiset(queries.top_neighbours(spark, sample_dir)) == expected
