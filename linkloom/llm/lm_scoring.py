"""Score documents by the cross-entropy difference between a target and a background model.

The target model is trained on the documents flagged as target, and the background model on all
documents. Both use the same vocabulary, order and smoothing, so their losses are comparable.

The models use exact counts and stay distributed. The corpus is stored in chunks of token ids. Each
chunk sends its n-gram counts to the shards that own those n-grams, the shards return the corpus
totals, and the chunk scores its documents. A frequent n-gram is thus shuffled once per chunk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from linkloom.llm import varints
from linkloom.llm.batches import (
    Words,
    bounded_slices,
    flatten_lists,
    hash_strings,
    sanitize_text,
    mix_bits,
    to_list_array,
)
from linkloom.operators.ordered import add_row_numbers
from linkloom.operators.skew import repartition_for_fan_out, skew_join
from linkloom.workspace import discard, materialize, materialize_with_metrics

# Out-of-vocabulary words are classified by their surrounding punctuation marks: none, one, or more.
_UNKNOWN_KINDS = 3
_BOUNDARY = 1
_UNKNOWN = 2
_FIRST_WORD = 2 + _UNKNOWN_KINDS
_MODELS = ("target", "background")
_CHUNK_SCHEMA = (
    "doc_ids array<long>, is_target array<boolean>, lengths array<long>, tokens binary"
)
_KEY_BITS = 63
_COUNT_SCHEMA = "chunk long, shard long, target binary, background binary"
_LOSS_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"


@dataclass(frozen=True)
class NgramSettings:
    """Settings for n-gram language models of ``order`` 1, 2 or 3.

    The vocabulary holds all words that occur at least ``min_count`` times in the target documents.
    Other words map to one of three unknown tokens, which are counted and scored like any other.
    Each order is smoothed with ``smoothing`` pseudo-counts from the next lower order.

    The ``broadcast_words`` most frequent words are broadcast and the rest are looked up by a join.
    ``chunk_bytes`` controls the task size. Neither setting affects the result.
    """

    order: int = 2
    broadcast_words: int = 1 << 20
    min_count: int = 2
    smoothing: float = 100.0
    chunk_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 3:
            raise ValueError("order must be 1, 2 or 3")


def _hash_words(words: Words) -> np.ndarray:
    """Hash each distinct word in lowercase. Punctuation is kept because it distinguishes styles."""
    return hash_strings(pc.utf8_lower(words.vocabulary)).view(np.int64)


def _build_shared_vocabulary(
    target_docs: DataFrame, settings: NgramSettings
) -> tuple[DataFrame, int]:
    """Return the materialized vocabulary (word, rank) and its size.

    ``word`` is the word's hash, and ``rank`` orders the words by descending frequency.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], settings.chunk_bytes):
                words = Words.of(batch["text"][row_slice])
                counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                yield pa.record_batch({"word": _hash_words(words), "n": counts}).filter(
                    counts > 0
                )

    partial_counts = target_docs.select("text").mapInArrow(
        count_words, "word long, n long"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    frequent_words = materialize(totals.where(col("n") >= settings.min_count))
    ranked = add_row_numbers(frequent_words, [], ["n", "word"], "rank", descending=True)
    vocabulary, vocab_size = materialize_with_metrics(
        ranked.select("word", "rank"), count("*")
    )
    discard(frequent_words)
    return vocabulary, vocab_size


def _token_dtype(id_bits: int) -> np.dtype:
    return np.dtype(np.int32 if id_bits < 32 else np.int64)


def _pack_tokens(tokens: np.ndarray, id_bits: int) -> pa.Array:
    typed_tokens = tokens.astype(_token_dtype(id_bits), copy=False)
    return pa.array([pa.compress(typed_tokens, "zstd", asbytes=True)])


def _unpack_tokens(chunk: pa.Table | pa.RecordBatch, id_bits: int) -> np.ndarray:
    dtype = _token_dtype(id_bits)
    token_count = int(flatten_lists(chunk["lengths"]).sum())
    raw = pa.decompress(
        chunk["tokens"][0].as_buffer(), dtype.itemsize * token_count, "zstd"
    )
    return np.frombuffer(raw, dtype).astype(np.int64)


def _word_ids(
    words: Words, vocab_hashes: pa.Array, is_full_vocab: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return an id for each distinct word, and the hashes of the words that still need a lookup.

    A pending word gets a negative placeholder id, which encodes its index in the pending list and
    the kind of unknown token to fall back to.
    """
    hashes = _hash_words(words)
    indices = pc.index_in(hashes, vocab_hashes).fill_null(-1).to_numpy()
    punct_counts = np.subtract(
        *map(pc.utf8_length, (words.vocabulary, words.bare_vocabulary()))
    )
    unknown_kinds = punct_counts.clip(max=_UNKNOWN_KINDS - 1)
    ids = np.where(indices < 0, _UNKNOWN + unknown_kinds, _FIRST_WORD + indices).astype(
        np.int32
    )
    pending = np.flatnonzero((indices < 0) & (not is_full_vocab))
    ids[pending] = ~(np.arange(len(pending)) * _UNKNOWN_KINDS + unknown_kinds[pending])
    return ids, hashes[pending]


def _encode_chunks(
    docs: DataFrame,
    broadcast_vocab: Broadcast,
    vocab_size: int,
    id_bits: int,
    chunk_bytes: int,
) -> DataFrame:
    """Encode each document as its word ids plus a boundary token, returning one row per chunk."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_hashes = pa.array(broadcast_vocab.value)
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], chunk_bytes):
                chunk_docs = batch[row_slice]
                words = Words.of(chunk_docs["text"])
                ids, pending = _word_ids(
                    words, vocab_hashes, len(vocab_hashes) == vocab_size
                )
                tokens = np.insert(
                    ids[words.codes], np.cumsum(words.lengths), _BOUNDARY
                )
                lists = (
                    pending,
                    chunk_docs["doc_id"],
                    chunk_docs["is_target"],
                    words.lengths + 1,
                )
                columns = [
                    to_list_array(values, np.array([len(values)])) for values in lists
                ]
                names = ["pending", "doc_ids", "is_target", "lengths", "tokens"]
                yield pa.record_batch([*columns, _pack_tokens(tokens, id_bits)], names)

    chunks = docs.mapInArrow(encode, f"pending array<long>, {_CHUNK_SCHEMA}")
    return chunks.withColumn("chunk", monotonically_increasing_id())


def _resolve_pending_ids(
    chunks: DataFrame, vocabulary: DataFrame, id_bits: int
) -> DataFrame:
    """Replace placeholder ids with final ids, then discard the materialized input ``chunks``."""

    def resolve_chunk(chunk: pa.Table, matches: pa.Table) -> pa.Table:
        tokens = _unpack_tokens(chunk, id_bits)
        ranks = np.zeros_like(flatten_lists(chunk["pending"]))
        ranks[matches["place"].to_numpy()] = matches["rank"].to_numpy()
        indices, kinds = np.divmod(~tokens[tokens < 0], _UNKNOWN_KINDS)
        word_ranks = ranks[indices]
        tokens[tokens < 0] = np.where(
            word_ranks > 0, _FIRST_WORD + word_ranks - 1, _UNKNOWN + kinds
        )
        metadata = chunk.select(["chunk", "doc_ids", "is_target", "lengths"])
        return metadata.append_column("tokens", _pack_tokens(tokens, id_bits))

    lookups = chunks.selectExpr(
        "chunk AS asker", "posexplode(pending) AS (place, word)"
    )
    matches = repartition_for_fan_out(
        skew_join(lookups, vocabulary, "word").drop("word"), "asker"
    ).groupBy("asker")
    cogrouped = (
        repartition_for_fan_out(chunks, "chunk").groupBy("chunk").cogroup(matches)
    )
    resolved = materialize(
        cogrouped.applyInArrow(resolve_chunk, f"chunk long, {_CHUNK_SCHEMA}"), "none"
    )
    discard(chunks)
    return resolved


def _ngram_keys(
    contexts: np.ndarray, tokens: np.ndarray, n: int, id_bits: int
) -> np.ndarray:
    """Build n-gram keys by bit-packing the token ids, or hashing them if they do not fit.

    No id is 0, so keys of different orders differ.
    """
    if n * id_bits <= _KEY_BITS:
        return (contexts << id_bits) | tokens
    mixed = mix_bits(mix_bits(contexts.view(np.uint64))) + tokens.view(np.uint64)
    return (mix_bits(mixed) >> np.uint64(64 - _KEY_BITS)).view(np.int64)


class _ChunkNgrams:
    """The distinct n-gram ``keys`` of one chunk and their ``shards``, sorted by shard, then key.

    ``endings[n - 1][i]`` is the index in ``keys`` of the n-gram that ends at token ``i``. The
    context before a document's first token is padded with boundary tokens.
    """

    def __init__(
        self,
        chunk: pa.Table | pa.RecordBatch,
        order: int,
        id_bits: int,
        shard_count: int,
    ):
        self.lengths = flatten_lists(chunk["lengths"])
        self.is_target = np.repeat(flatten_lists(chunk["is_target"]), self.lengths)
        tokens = _unpack_tokens(chunk, id_bits)
        self.is_first = np.roll(tokens, 1) == _BOUNDARY
        distinct_keys, key_indices = [], []
        context = padding = np.zeros(1, np.int64)
        for n in range(1, order + 1):
            ngrams = _ngram_keys(context, tokens, n, id_bits)
            encoded = pa.array(ngrams).dictionary_encode()
            key_indices.append(
                encoded.indices.to_numpy() + sum(map(len, distinct_keys))
            )
            distinct_keys.append(encoded.dictionary.to_numpy())
            padding = _ngram_keys(padding, np.full_like(padding, _BOUNDARY), n, id_bits)
            context = np.where(self.is_first, padding, np.roll(ngrams, 1))
        keys = np.concatenate(distinct_keys)
        shards = (mix_bits(keys.view(np.uint64)) % np.uint64(shard_count)).view(
            np.int64
        )
        key_order = keys.argsort()
        downcast_shards = shards[key_order].astype(np.min_scalar_type(shard_count))
        shard_order = key_order[downcast_shards.argsort(kind="stable")]
        inverse_order = np.empty_like(shard_order)
        inverse_order[shard_order] = np.arange(len(keys))
        self.keys = keys[shard_order]
        self.shards = shards[shard_order]
        self.endings = [inverse_order[indices] for indices in key_indices]


def _build_count_requests(
    chunk: pa.RecordBatch, order: int, id_bits: int, shard_count: int
) -> pa.RecordBatch:
    """Return a chunk's local n-gram counts as one row of varint-packed lists per shard."""
    ngrams = _ChunkNgrams(chunk, order, id_bits, shard_count)
    shards, sizes = np.unique(ngrams.shards, return_counts=True)
    key_indices = np.stack(ngrams.endings)
    key_deltas = np.diff(ngrams.keys, prepend=0)
    shard_starts = np.cumsum(sizes) - sizes
    key_deltas[shard_starts] = ngrams.keys[shard_starts]
    lists = {
        "target": np.bincount(
            key_indices[:, ngrams.is_target].ravel(), minlength=len(ngrams.keys)
        ),
        "background": np.bincount(key_indices.ravel()),
        "key_steps": key_deltas,
    }
    columns = {name: varints.pack(values, sizes) for name, values in lists.items()}
    chunk_ids = np.full(len(shards), chunk["chunk"][0].as_py())
    return pa.record_batch(
        {"chunk": chunk_ids, "shard": shards, **columns, "size": sizes}
    )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Replace each chunk's counts of a shard's n-grams with the totals across all chunks."""
    sizes = requests["size"].to_numpy()
    prefix_sums = np.r_[0, varints.unpack(requests["key_steps"]).cumsum()]
    keys = prefix_sums[1:] - np.repeat(prefix_sums[np.cumsum(sizes) - sizes], sizes)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    responses = requests.select(["chunk", "shard"])
    for model in _MODELS:
        totals = np.bincount(codes, varints.unpack(requests[model])).astype(np.int64)
        responses = responses.append_column(model, varints.pack(totals[codes], sizes))
    return responses


def _bits_per_token(
    ngrams: _ChunkNgrams,
    counts: np.ndarray,
    in_training: np.ndarray,
    token_count: int,
    type_count: int,
    alpha: float,
) -> np.ndarray:
    """Compute each document's mean leave-one-out loss in bits per token.

    ``in_training`` is 1 where the predicted token is part of the model's training data. That
    occurrence is subtracted from the counts to avoid overfitting to the training documents.
    """
    ngram_counts = [counts[indices] - in_training for indices in ngrams.endings]
    prob = (ngram_counts[0] + 1) / (token_count - in_training + type_count)
    for order in range(1, len(ngram_counts)):
        context_counts = np.roll(counts[ngrams.endings[order - 1]], 1) - in_training
        higher_order_prob = (ngram_counts[order] + alpha * prob) / (
            context_counts + alpha
        )
        # The context of a document's first token is a single boundary token.
        prob = (
            np.where(ngrams.is_first, prob, higher_order_prob)
            if order > 1
            else higher_order_prob
        )
    starts = np.cumsum(ngrams.lengths) - ngrams.lengths
    return np.add.reduceat(-np.log2(prob), starts) / ngrams.lengths


def cross_entropy_difference(
    docs: DataFrame, is_target: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return (doc_id, n_tokens, target_loss, background_loss, score) for each (doc_id, text) row.

    Losses are in bits per token, and ``score`` is the target loss minus the background loss. A
    lower score means the text is more similar to the rows matching ``is_target``, where null counts
    as false. The tokens are all words of the text plus an end token, so a null or empty text has
    one token. Duplicate rows and null ids are counted and scored like any other. Without target
    rows, every word is unknown and the target model is uniform. Extra columns are ignored, and
    empty input gives an empty result.
    """
    prepared_docs = docs.select(
        col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        coalesce(is_target, lit(False)).alias("is_target"),
    )
    vocabulary, vocab_size = _build_shared_vocabulary(
        prepared_docs.where("is_target"), settings
    )
    type_count = vocab_size + _FIRST_WORD - 1
    id_bits = type_count.bit_length()
    is_broadcast = col("rank") <= settings.broadcast_words
    top_words = (
        vocabulary.where(is_broadcast).toArrow().sort_by("rank")["word"].to_numpy()
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(top_words)
    sum_template = "coalesce(sum(aggregate({}, 0L, (so_far, n) -> so_far + n)), 0)"
    chunks, *token_counts = materialize_with_metrics(
        _encode_chunks(
            prepared_docs, broadcast_vocab, vocab_size, id_bits, settings.chunk_bytes
        ),
        expr(
            sum_template.format(
                "zip_with(lengths, is_target, (n, counts) -> IF(counts, n, 0))"
            )
        ),
        expr(sum_template.format("lengths")),
        compression="none",
    )
    if len(top_words) < vocab_size:
        chunks = _resolve_pending_ids(chunks, vocabulary.where(~is_broadcast), id_bits)
    discard(vocabulary)
    shard_count = max(math.ceil(4 * token_counts[-1] / settings.chunk_bytes), 1)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _build_count_requests(
                    batch.slice(row, 1), settings.order, id_bits, shard_count
                )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = _ChunkNgrams(chunk, settings.order, id_bits, shard_count)
        responses = responses.sort_by("shard")
        columns = {
            "doc_id": pc.list_flatten(chunk["doc_ids"]),
            "n_tokens": ngrams.lengths,
        }
        for model, in_training, token_count in zip(
            _MODELS, (ngrams.is_target, 1), token_counts, strict=True
        ):
            counts = varints.unpack(responses[model])
            losses = _bits_per_token(
                ngrams, counts, in_training, token_count, type_count, settings.smoothing
            )
            columns[f"{model}_loss"] = losses
        return pa.table(columns)

    requests = chunks.mapInArrow(
        build_requests, f"{_COUNT_SCHEMA}, key_steps binary, size long"
    )
    responses = (
        repartition_for_fan_out(requests, "shard")
        .groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _COUNT_SCHEMA)
    )
    by_chunk = [
        repartition_for_fan_out(df, "chunk").groupBy("chunk")
        for df in (chunks, responses)
    ]
    scored = by_chunk[0].cogroup(by_chunk[1]).applyInArrow(score_chunk, _LOSS_SCHEMA)
    return scored.withColumn("score", col("target_loss") - col("background_loss"))
