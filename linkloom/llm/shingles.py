"""Word shingling and tensored MinHash locality-sensitive hashing (LSH) for finding similar sets."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.batches import Words, hash_strings, mix_bits

_SHINGLES_PER_BATCH = 4096


def _combine_hashes(columns: Iterator[np.ndarray]) -> np.ndarray:
    """Hash sequences of word hashes, given as one array per position."""
    hashes = mix_bits(next(columns))
    for column in columns:
        hashes = mix_bits(hashes + column)
    return hashes


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces one
    shingle, and a text without words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    shingle_hashes = _combine_hashes(
        np.roll(word_hashes, -offset) for offset in range(shingle_size)
    )
    for start, end in itertools.pairwise([0, *np.cumsum(words.lengths).tolist()]):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            yield (
                _combine_hashes(iter(word_hashes[start:end, None]))
                if end > start
                else word_hashes[:0]
            )


@dataclass(frozen=True)
class TensoredBands:
    """Tensored LSH with ``halves`` half-keys of a few minhashes each; each pair keys a hash table.

    This gives halves * (halves - 1) / 2 tables, so the number of minhashes grows only with the
    square root of the number of tables. Two sets collide if at least two of their half-keys match.
    """

    halves: int
    hashes_per_half: int = 3

    @classmethod
    def calibrated(cls, similarity: float, miss_rate: float) -> "TensoredBands":
        """Choose the fewest half-keys whose false negative rate at ``similarity`` is at most ``miss_rate``."""
        candidates = map(cls, itertools.count(2))
        return next(
            bands for bands in candidates if bands.miss_rate(similarity) <= miss_rate
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in no table."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.halves - 1) * (
            1 - match_prob + self.halves * match_prob
        )

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of half-keys per set, salted by column index to keep the columns distinct."""
        num_hashes = self.halves * self.hashes_per_half
        multipliers, offsets = np.random.default_rng(0).integers(
            2**32, size=(2, num_hashes, 1), dtype="u4"
        )
        multipliers |= 1
        signatures = np.zeros((len(sets), num_hashes), np.uint64)
        for signature, shingles in zip(signatures, sets, strict=True):
            if len(shingles):
                signature[:] = _minhash_shingles(shingles, multipliers, offsets)
        salts = np.broadcast_to(
            np.arange(self.halves, dtype=np.uint64), (len(sets), self.halves)
        )
        return _combine_hashes(
            iter([salts, *np.hsplit(signatures, self.hashes_per_half)])
        ).view(np.int64)


def _minhash_shingles(
    shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the minimum shingle under each permutation. Large sets are reduced in batches."""
    if len(shingles) > _SHINGLES_PER_BATCH:
        batches = np.array_split(shingles, len(shingles) // _SHINGLES_PER_BATCH + 1)
        shingles = np.concatenate(
            [_minhash_shingles(batch, multipliers, offsets) for batch in batches]
        )
    return shingles[(shingles.astype(np.uint32) * multipliers + offsets).argmin(axis=1)]
