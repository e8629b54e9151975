"""Tests for cross-entropy difference scoring against in-memory reference n-gram models."""

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linkloom.llm import queries
from linkloom.llm.batches import PUNCTUATION
from linkloom.llm.lm_scoring import NgramSettings, cross_entropy_difference
from tests.llm.brute_force import split_words
from tests.llm.made_up import documents, edge_case_documents, prose
from tests.support import collect_by_key, collect_tuples


def reference_losses(rows, settings):
    """Return (doc_id, n_tokens, target_loss, background_loss) per (doc_id, text, is_target) row."""
    texts = [split_words((text or "").lower()) for _, text, _ in rows]
    target_counts = Counter(
        word for text, row in zip(texts, rows, strict=True) if row[2] for word in text
    )
    vocab = {
        word for word, count in target_counts.items() if count >= settings.min_count
    }

    def to_token(word):
        return (
            word if word in vocab else min(len(word) - len(word.strip(PUNCTUATION)), 2)
        )

    sequences = [(" ", *map(to_token, text), " ") for text in texts]

    def get_ngrams(tokens, end):
        return [tokens[end - n : end] for n in range(1, min(settings.order, end) + 1)]

    def compute_losses(train_mask):
        train_sequences = [
            tokens
            for tokens, in_train in zip(sequences, train_mask, strict=True)
            if in_train
        ]
        positions = [
            (tokens, end)
            for tokens in train_sequences
            for end in range(2, len(tokens) + 1)
        ]
        counts = Counter(
            ngram for position in positions for ngram in get_ngrams(*position)
        )
        for tokens, in_train in zip(sequences, train_mask, strict=True):
            token_losses = []
            for end in range(2, len(tokens) + 1):
                unigram, *higher_order = get_ngrams(tokens, end)
                prob = (counts[unigram] - in_train + 1) / (
                    len(positions) - in_train + len(vocab) + 4
                )
                for ngram in higher_order:
                    denominator = counts[ngram[:-1]] - in_train + settings.smoothing
                    prob = (
                        counts[ngram] - in_train + settings.smoothing * prob
                    ) / denominator
                token_losses.append(-math.log2(prob))
            yield fmean(token_losses)

    loss_pairs = zip(
        compute_losses([bool(row[2]) for row in rows]),
        compute_losses([True] * len(rows)),
        strict=True,
    )
    return [
        (row[0], len(text) + 1, *losses)
        for row, text, losses in zip(rows, texts, loss_pairs, strict=True)
    ]


def assert_losses(result, expected):
    def to_sorted_array(rows):
        return np.array(
            sorted((-1 if row[0] is None else row[0], *row[1:]) for row in rows)
        )

    with_scores = [(*row, row[2] - row[3]) for row in expected]
    np.testing.assert_allclose(
        to_sorted_array(collect_tuples(result)), to_sorted_array(with_scores), atol=1e-9
    )


@pytest.mark.parametrize(
    "order, wanted", [(1, "a"), (2, "a"), (3, "a"), (2, "nothing")]
)
def test_edge_case_losses_match_reference_across_chunks_and_shards(
    spark, order, wanted
):
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng, rng.randrange(1, 90)), rng.choice("ab"))
        for doc_id in range(200)
    ]
    rows += edge_case_documents()
    settings = NgramSettings(
        order=order, broadcast_words=500 * order**2, chunk_bytes=9_000
    )
    result = cross_entropy_difference(
        documents(spark, rows), col("source") == wanted, settings
    )
    assert_losses(
        result,
        reference_losses([(*row[:2], row[2] == wanted) for row in rows], settings),
    )


def test_vocabulary_retains_millions_of_words_that_occur_twice(spark):
    num_texts = 2_050
    length = 1_024
    alpha = NgramSettings().smoothing
    words_expr = (
        f"transform(sequence(1, {length}), no -> hex(id DIV 2 * {length} + no))"
    )
    docs = spark.range(2 * num_texts).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    result = cross_entropy_difference(docs, lit(True), NgramSettings(order=3))

    def interpolate(prob, context_count=1):
        return (1 + alpha * prob) / (context_count + alpha)

    denominator = 2 * num_texts * (length + 1) - 1 + num_texts * length + 4
    word_prob = 2 / denominator
    eos_prob = 2 * num_texts / denominator
    trigram_probs = [
        interpolate(interpolate(prob))
        for prob in [word_prob] * (length - 1) + [eos_prob]
    ]
    loss = fmean(
        -math.log2(prob)
        for prob in [interpolate(word_prob, 2 * num_texts - 1), *trigram_probs]
    )
    assert_losses(
        result, [(doc_id, length + 1, loss, loss) for doc_id in range(2 * num_texts)]
    )


def test_empty_input_returns_no_scores(spark):
    assert cross_entropy_difference(documents(spark, []), lit(True)).isEmpty()


def test_sample_documents_match_reference(spark, sample_dir, sample_rows):
    quality = dict(sample_rows("labels", "doc_id", "quality"))
    rows = [
        (doc_id, text, quality.get(doc_id))
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    assert_losses(
        queries.target_likeness(spark, sample_dir),
        reference_losses(rows, NgramSettings()),
    )


def test_held_out_high_quality_documents_score_below_low_quality_ones(
    spark, sample_dir, sample_rows
):
    labels = sample_rows("labels", "doc_id", "quality")
    good_ids, bad_ids = (
        [doc_id for doc_id, quality in labels if quality == label] for label in (1, 0)
    )
    docs = queries.read_table(spark, sample_dir, "documents")
    result = cross_entropy_difference(docs, col("doc_id").isin(good_ids[::2]))
    scores = collect_by_key(result.select("doc_id", "score"))
    assert (
        fmean(
            scores[held_out_id] < scores[bad_id]
            for held_out_id in good_ids[1::2]
            for bad_id in bad_ids
        )
        > 0.9
    )
