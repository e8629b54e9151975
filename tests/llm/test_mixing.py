"""Tests for water-filling budget allocation and seeded resampling to per-source targets."""

import random
from collections import Counter, defaultdict

import pytest

from linkloom.llm import queries
from linkloom.llm.mixing import Mixture, cyclic_weights, allocate_budget
from tests.llm.brute_force import split_words
from tests.llm.made_up import documents, edge_case_documents, prose
from tests.support import collect_multiset, collect_by_key, frame


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        budget_per_weight = budget / sum(weights.values())
        shares = {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(report, rows):
    sizes_by_source = defaultdict(list)
    sampled_words = Counter()
    for _, text, source in rows:
        sizes_by_source[source].append(len(split_words(text)))
    targets = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes_by_source.items()}
    )
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text, _ in rows)
    assert collect_multiset(report.select("doc_id", "size")) == expected
    for row in report.collect():
        assert row.source_size == sum(sizes_by_source[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    for source, doc_sizes in sizes_by_source.items():
        assert abs(sampled_words[source] - targets[source]) <= max(doc_sizes) / 2


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", "", "😀", "￮", None]
    regular_rows = [
        (doc_id, prose(rng, rng.randrange(1, 900)), rng.choice(sources))
        for doc_id in range(400)
    ]
    return regular_rows + edge_case_documents()


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    rows = [
        ("a", 10, 6.0),
        ("b", 30, 3.0),
        ("c", 900, 1.0),
        ("d", 50, 0.0),
        ("e", 0, 1.0),
    ]
    sources = frame(spark, rows, "source string, source_size long, weight double")
    for budget, expected_c in [(180, 100), (9_999, 1_800)]:
        targets = collect_by_key(
            allocate_budget(sources, budget, max_epochs=2).select("source", "target")
        )
        assert targets == {"a": 20, "b": 60, "c": expected_c, "d": 0, "e": 0}


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_mixture_meets_targets_and_matches_reported_copies(spark, rows):
    docs = documents(spark, rows)
    mixture = queries.build_training_mixture(docs)
    assert_meets_targets(mixture.report(), rows)
    mixed, copies = mixture.apply(docs), Counter()
    for row in mixture.report().collect():
        copies[(row.doc_id,)] += row.copies
    assert (
        mixed.dtypes == docs.dtypes
        and collect_multiset(mixed.select("doc_id")) == +copies
    )


def test_mixture_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    def collect_report(docs, seed):
        return collect_multiset(
            Mixture.plan(docs, cyclic_weights(docs, [1]), 0.5, seed=seed).report()
        )

    baseline = collect_report(documents(spark, rows), seed=1)
    assert baseline == collect_report(
        documents(spark, rows[::-1]).repartition(3), seed=1
    )
    assert baseline != collect_report(documents(spark, rows), seed=2)


def test_excludes_sources_without_positive_weight(spark):
    docs = documents(
        spark, [(doc_id, "one two", source) for doc_id, source in enumerate("abcd")]
    )
    weight_rows = [("a", 1), ("b", None), ("c", -1), ("z", 5)]
    weights = frame(spark, weight_rows, "source string, weight int")
    assert collect_multiset(
        Mixture.plan(docs, weights).apply(docs).select("source")
    ) == {("a",): 2}


def test_empty_input_returns_empty_mixture(spark):
    mixture = queries.build_training_mixture(docs := documents(spark, []))
    assert mixture.report().isEmpty() and mixture.apply(docs).isEmpty()


def test_sample_documents_meet_targets(spark, sample_dir, sample_rows):
    rows = sample_rows("documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, sample_dir), rows)
