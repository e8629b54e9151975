"""Varint encoding (seven bits per byte) to reduce shuffle size for mostly small integers."""

import numpy as np
import pyarrow as pa

from linkloom.llm.batches import to_bytes_and_offsets, to_binary_array

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split non-negative ``values`` into lists of the given lengths and encode each as binary."""
    widths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, "right")
    offsets = np.r_[0, np.cumsum(widths)]
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | (
            has_more * np.uint8(_CONTINUATION_BIT)
        )
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, offsets[np.r_[0, np.cumsum(lengths)]])


def unpack(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode varint-encoded lists into a single flat array."""
    data, _ = to_bytes_and_offsets(encoded.combine_chunks())
    positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(pending):
        has_more = data[positions - 1] >= _CONTINUATION_BIT
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = (values[pending] << 7) | (data[positions] - _CONTINUATION_BIT)
    return values
