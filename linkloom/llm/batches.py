"""Helpers for the Arrow batches that tasks work on."""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Marks that may cling to either end of a word.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"

_SLICE_BYTES = 2 << 20
# What a row counts beside its text, so that a run of empty texts is bounded too.
_ROW_BYTES = 512


def bounded_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts that have about ``max_bytes`` together."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    runs = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(runs, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(texts)]))


def release_memory() -> None:
    """Give back what Arrow has freed, which a reused worker would otherwise hold while idle."""
    pa.default_memory_pool().release_unused()


def sanitize_text(text: Column | str) -> Column:
    """The text as valid UTF-8, and empty in place of null."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column | str, returns: str
) -> Column:
    """Apply ``function`` to bounded runs of ``plain_text``; it gives one value for each text."""

    @arrow_udf(returns)
    def by_slices(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [function(texts[run]) for run in bounded_slices(texts)]
        )
        release_memory()
        return values

    return by_slices(sanitize_text(text))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, one to one."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, end to end, and the positions at which they begin and end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between consecutive ``bounds``, as binary values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists, end to end."""
    return np.asarray(pc.list_flatten(lists))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One matrix row for each of one or more lists of equal length."""
    return flatten_lists(lists).reshape(len(lists), -1)


@dataclass(frozen=True)
class Words:
    """The words of some texts, split at ASCII white space and in reading order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. String work is thus
    done once for each distinct word, and spread to its occurrences by indexing with ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts."""
        lists = pc.ascii_split_whitespace(texts)
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        owners = pc.list_parent_indices(lists).to_numpy()[is_word]
        lengths = np.bincount(owners, minlength=len(texts))
        return cls(encoded.dictionary, codes[is_word], owners, lengths)

    def bare_vocabulary(self) -> pa.Array:
        """The vocabulary without the punctuation around each word."""
        return pc.utf8_trim(self.vocabulary, PUNCTUATION)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per word into one per text."""
        return np.bincount(self.owners, values, len(self.lengths))
