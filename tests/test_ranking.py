"""Test top-N selection, ranking and exact statistics."""

import random

import pytest

from linkloom import popularity_rank, top_n_statistics
from linkloom.operators.ranking import top_n_per_group
from linkloom.operators.statistics import top_statistics_per_group
from tests.made_up import BIGGEST
from tests.support import collect_by_key, frame, settings, collect_tuples

COUNTS_SCHEMA = "id long, run string, cnt long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        (row_id, rng.choice(["a", "a", "b", None]), rng.randrange(-3, 9))
        for row_id in range(80)
    ]


def test_rank_counts_strictly_smaller_rows_in_group(spark, rows):
    ranks = popularity_rank(
        frame(spark, [*rows, (99, "a", None)], COUNTS_SCHEMA), "cnt", ["run"]
    )
    expected = {
        row_id: sum(r == run and c < cnt for _, r, c in rows)
        for row_id, run, cnt in rows
    }
    assert collect_by_key(ranks.select("id", "league_rank")) == {**expected, 99: None}


@pytest.mark.parametrize("threshold", [1_000, 1], ids=["group limit", "salted"])
def test_top_n_per_group(spark, rows, threshold):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_df = top_n_per_group(
            frame(spark, rows, COUNTS_SCHEMA), ["run"], ["cnt", "id"], 3
        )
        ranks = collect_by_key(top_df.select("id", "place"))
    num_higher = {
        row_id: sum(r == run and (c, i) > (cnt, row_id) for i, r, c in rows)
        for row_id, run, cnt in rows
    }
    assert ranks == {
        row_id: count + 1 for row_id, count in num_higher.items() if count < 3
    }


def test_variance_beyond_32_bits(spark):
    counts = frame(spark, [(100_000,), (2,), (1,)], "cnt long")
    assert collect_tuples(top_n_statistics(counts, 2)) == [
        (50_001, 100_002, 2, 100_000, 2_499_900_001)
    ]


@pytest.mark.parametrize("n", [1, 2, 3, 10])
def test_statistics_are_exact_for_edge_case_counts(spark, n):
    runs = {
        "cut mean": [2, 2, 4],
        "negative": [-1, -5, -8],
        "largest": [BIGGEST],
        "squares beyond 38 digits": [BIGGEST, -BIGGEST + 7, -BIGGEST + 100],
        "many": list(range(0, 10**11, 7 * 10**9 + 1)),
    }
    expected = {}
    for run, counts in runs.items():
        top_n = sorted(counts)[-n:]
        mean = abs(sum(top_n)) // n * (1 if sum(top_n) >= 0 else -1)
        variance = (
            sum((count - mean) ** 2 for count in top_n + [0] * (n - len(top_n))) // n
        )
        expected[run] = (len(top_n), mean, sum(top_n), min(top_n), max(top_n), variance)
    entries = [
        (i, run, cnt) for run, counts in runs.items() for i, cnt in enumerate(counts)
    ]
    summary = top_statistics_per_group(
        frame(spark, entries, COUNTS_SCHEMA), ["run"], "cnt", "id", n
    )
    assert collect_by_key(summary) == expected
