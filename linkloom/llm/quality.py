"""A k-nearest-neighbours (k-NN) text quality classifier.

Texts are compared using latent semantic analysis (LSA). The terms are hashed words and word shapes,
which capture all-caps text, symbol noise, keyword lists and repeated words in any language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from linkloom.llm.batches import (
    Words,
    from_matrix,
    hash_strings,
    map_texts,
    release_memory,
)
from linkloom.llm.training import sample_labelled_texts

_NUM_WORD_TERMS = 736
# Word shape features: case, is alphabetic, length bucket, surrounding punctuation, repeats previous word.
_SHAPE_AXES = (3, 2, 6, 4, 2)
_LENGTH_CLASSES = (1, 3, 5, 9, 20)
_NUM_TERMS = _NUM_WORD_TERMS + int(np.prod(_SHAPE_AXES))
_COSINES_PER_BLOCK = 1 << 20
# Smoothing weight of a neutral vote, so a text with no similar examples scores 0.5.
_ABSTENTION = 1e-6


def _sqrt_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of sqrt(term count / word count)."""
    words = Words.of(texts)
    stripped_vocab = words.bare_vocabulary()
    word_lengths = pc.utf8_length(stripped_vocab).to_numpy()
    shape_features = (
        np.where(
            pc.utf8_is_title(stripped_vocab),
            1,
            np.where(pc.utf8_is_upper(stripped_vocab), 2, 0),
        ),
        np.asarray(pc.utf8_is_alpha(stripped_vocab)),
        np.digitize(word_lengths, _LENGTH_CLASSES),
        pc.utf8_length(words.vocabulary).to_numpy() - word_lengths,
        np.zeros_like(word_lengths),
    )
    hashes = hash_strings(pc.utf8_lower(stripped_vocab))[words.codes]
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    shapes = (
        np.ravel_multi_index(shape_features, _SHAPE_AXES, mode="clip")[words.codes]
        + is_repeat
    )
    terms = np.stack(
        [(hashes % _NUM_WORD_TERMS).astype(np.int64), _NUM_WORD_TERMS + shapes]
    )
    counts = np.bincount(
        (words.owners * _NUM_TERMS + terms).ravel(), minlength=len(texts) * _NUM_TERMS
    )
    term_freqs = counts.reshape(-1, _NUM_TERMS) / np.maximum(words.lengths, 1)[:, None]
    return np.sqrt(term_freqs).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def _fit_latent_space(
    examples: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit LSA and return the projection matrix and the examples' unit vectors and labels.

    The components are the top singular vectors of the examples' TF-IDF matrix. Sorting by ``key``
    makes them independent of the input row order.
    """
    order = np.argsort(examples["key"].to_numpy())
    term_freqs = np.empty((len(order), _NUM_TERMS), np.float32)
    for row_idx, row_freqs in zip(np.argsort(order), examples["shares"], strict=True):
        term_freqs[row_idx] = row_freqs.values
    idf = 1 + np.log((1 + len(term_freqs)) / (1 + np.count_nonzero(term_freqs, axis=0)))
    eigenvalues, eigenvectors = np.linalg.eigh(
        (term_freqs.T @ term_freqs) * np.outer(idf, idf)
    )
    projection = (
        idf[:, None]
        * eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][:, -dimensions:]
    )
    vectors = (term_freqs @ projection.astype(np.float32)).astype(np.float64)
    return projection, _normalize_rows(vectors), examples["label"].to_numpy()[order]


def _knn_vote(similarities: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Return the cosine-weighted mean label of each row's ``k`` nearest examples, including ties."""
    if len(labels) > k:
        cutoff = np.partition(similarities, -k, axis=1)[:, -k, None]
    else:
        cutoff = 0.0
    rows, nearest = np.divmod(
        np.flatnonzero(similarities >= np.maximum(cutoff, 0)), len(labels) or 1
    )
    weights = similarities[rows, nearest]
    positive_weight = (
        np.bincount(rows, weights * labels[nearest], len(similarities))
        + _ABSTENTION / 2
    )
    return positive_weight / (
        np.bincount(rows, weights, len(similarities)) + _ABSTENTION
    )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model with a broadcast LSA projection and labelled vectors. Create one with ``fit``."""

    space: Broadcast
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        dimensions: int = 48,
        neighbours: int = 7,
    ) -> "QualityModel":
        """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is high quality.

        Uses at most ``max_examples`` texts, selected by ``sample_labelled_texts``. This bounds the
        data collected to the driver (4 KB per text) and broadcast (``dimensions`` doubles per text).
        """
        term_freqs = map_texts(
            lambda texts: from_matrix(_sqrt_term_frequencies(texts)),
            "text",
            "array<float>",
        )
        sample = sample_labelled_texts(docs, labels, max_examples).withColumn(
            "shares", term_freqs
        )
        examples = sample.selectExpr("xxhash64(text) AS key", "label", "shares")
        latent_space = _fit_latent_space(examples.toArrow(), dimensions)
        release_memory()
        return cls(docs.sparkSession.sparkContext.broadcast(latent_space), neighbours)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Requires no shuffle.

        Null texts and texts without words score 0. Other texts score 0.5 if there are no similar
        examples or the model was trained without labels. Identical texts get identical scores.
        """
        latent_space = self.space
        neighbours = self.neighbours

        def score_texts(texts: pa.Array) -> pa.Array:
            projection, examples, labels = latent_space.value
            term_freqs = _sqrt_term_frequencies(texts)
            vectors = _normalize_rows(term_freqs @ projection)
            blocks = np.array_split(
                vectors, len(vectors) * len(labels) // _COSINES_PER_BLOCK + 1
            )
            scores = [
                _knn_vote(block @ examples.T, labels, neighbours) for block in blocks
            ]
            return pa.array(
                np.where(term_freqs.any(axis=1), np.concatenate(scores).round(9), 0.0)
            )

        return map_texts(score_texts, text, "double")
