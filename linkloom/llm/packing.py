"""Tokenize documents and pack them into as few fixed-length sequences as possible."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from linkloom.llm.batches import (
    bounded_slices,
    to_binary_array,
    sanitize_text,
    release_memory,
)
from linkloom.llm.bin_search import best_fit_decreasing, improve_by_swaps
from linkloom.llm.token_ids import ID_DTYPE, Encoder
from linkloom.operators.skew import get_shuffle_partitions
from linkloom.workspace import materialize_with_metrics

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def _split_documents(
    doc_ids: pa.Array, flat_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document's tokens, concatenated in ``flat_ids``, into pieces up to ``capacity``."""
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    token_ids = to_binary_array(
        flat_ids, np.r_[0, np.cumsum(length)] * ID_DTYPE.itemsize
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        end - length,
        length,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def tokenize_to_pieces(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize (doc_id, text) rows into (doc_id, piece, start, length, token_ids) pieces.

    ``eos_id`` is appended to every document, so a null or empty text yields only that token. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the others
    are full. ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_tokenizer.value)
        for batch in batches:
            sub_batches = [
                batch[row_slice] for row_slice in bounded_slices(batch["text"])
            ]
            encoded = encoder.encode(sub_batch["text"] for sub_batch in sub_batches)
            for sub_batch, (ids, doc_lengths) in zip(sub_batches, encoded, strict=True):
                ids_with_eos = np.insert(ids, np.cumsum(doc_lengths), eos_id)
                yield _split_documents(
                    sub_batch["doc_id"], ids_with_eos, doc_lengths + 1, capacity
                )
            release_memory()

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack single-piece sequences. Each packed sequence keeps the id of its first piece."""
    original_ids = pool["sequence_id"].to_numpy()
    lengths = pool["length"].to_numpy().tolist()
    rows_by_length = defaultdict(list)
    for row in np.argsort(original_ids).tolist():
        rows_by_length[lengths[row]].append(row)
    first_rows = [0] * len(pool)
    offsets = [0] * len(pool)
    for piece_lengths in improve_by_swaps(
        best_fit_decreasing(lengths, capacity), capacity
    ).elements():
        rows = [rows_by_length[length].pop() for length in reversed(piece_lengths)]
        offset = 0
        for row in rows:
            first_rows[row], offsets[row] = rows[0], offset
            offset += lengths[row]
    updated_columns = {
        "sequence_id": original_ids[first_rows],
        "offset": np.array(offsets, np.int64),
    }
    return pa.table(
        {name: updated_columns.get(name, pool[name]) for name in pool.column_names}
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_tokens: int = 1 << 24
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece of ``length`` 1 to ``capacity``.

    A full piece forms its own sequence and is not shuffled. The others are hash-partitioned into
    pools of up to about ``pool_tokens`` tokens, regardless of source or document id, and each pool
    is packed by one task. Every pool has the corpus's length distribution, so pooling wastes about
    half a sequence per pool. Pieces are materialized first to keep their ids and pools stable
    across retries.
    """
    is_partial = col("length") < capacity
    initial_placement = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    materialized, partial_count = materialize_with_metrics(
        pieces.withColumns(initial_placement), count_if(is_partial), compression="zstd"
    )
    pool_count = max(math.ceil(partial_count * capacity / pool_tokens), 1)
    pool_id = pmod(xxhash64("sequence_id"), pool_count).cast("int")
    pooled = materialized.where(is_partial).withColumn("_pool", pool_id)
    partitioned = pooled.repartitionById(
        get_shuffle_partitions(pieces.sparkSession), "_pool"
    )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.drop_columns("_pool"), capacity)

    packed = partitioned.groupBy("_pool").applyInArrow(pack, materialized.schema)
    return materialized.where(~is_partial).unionByName(packed)


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize with ``tokenize_to_pieces``, then pack with ``pack_pieces`` at contiguous offsets.

    Duplicate rows and null ids are packed like any other, each at its own position. Pieces of equal
    length are interchangeable. Extra columns are ignored, and empty input gives no sequences.
    """
    return pack_pieces(tokenize_to_pieces(docs, tokenizer, eos_id, capacity), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows (sequence_id, token_ids, offsets). Attention resets at each offset."""
    pieces = sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces")
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.offset").alias("offsets"),
    )
