"""Exact top-k search by integer inner product, with MaxScore pruning.

Rows are sparse vectors (id, terms, weights): term ids and their integer weights, which may be
negative. The corpus is partitioned into shards and the queries into blocks. Each has a bounded size
and is serialized as one compressed value. A task searches one shard for one block.

Shards are searched in waves of increasing size, and the top-k results are merged after each wave. A
query's current k-th score is the initial threshold for the next wave, so later shards prune from
their first row. Ignoring ties, the number of hits to merge grows logarithmically with corpus size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from linkloom.llm.batches import flatten_lists
from linkloom.llm.embedding_dedup import is_finite_vector
from linkloom.operators.reshaping import union_by_name
from linkloom.operators.skew import get_shuffle_partitions
from linkloom.workspace import discard, materialize, materialize_with_metrics

_NO_SCORE = -(2**62)
_QUERIES_PER_BATCH = 256
_FIRST_WINDOW, _LARGEST_WINDOW = 64, 1024
_WAVE_GROWTH = 4
_MAX_BLOCKS_PER_SHARD_SIZE = 16
# Each row counts as at least this many postings, which also bounds the rows per shard or block.
_MIN_POSTINGS = 64
_HIT_SCHEMA = pa.schema(
    dict.fromkeys(["query_row", "query_id", "id", "score"], pa.int64())
)


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Convert (vec_id, embedding) rows to (id, terms, weights), using floor(scale * x) per dimension.

    Drops vectors that are null or have a null or non-finite component.
    """
    return vectors.where(is_finite_vector("embedding")).select(
        col("vec_id").alias("id"),
        transform("embedding", lambda _, index: index).alias("terms"),
        transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def _build_postings_matrix(vectors: pa.Table, terms: pa.Array) -> np.ndarray:
    """Build a dense weight matrix with one row per term and one column per vector."""
    term_lists = vectors["terms"].combine_chunks()
    term_idx = pc.index_in(term_lists.flatten(), terms).fill_null(len(terms)).to_numpy()
    vector_idx = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(term_lists).to_numpy()
    )
    matrix = np.zeros((len(terms) + 1, len(vectors)), np.int64)
    matrix[term_idx, vector_idx] = flatten_lists(vectors["weights"])
    return matrix[:-1]


def _score_without_overflow(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score a window with arbitrary-precision integers, for weights whose bounds could overflow."""
    exact_scores = queries.astype(object) @ postings.astype(object)
    scores = exact_scores.clip(_NO_SCORE + 1, 2**63 - 1).astype(np.int64)
    query_idx, row_idx = np.nonzero(scores > thresholds[:, None])
    return query_idx, row_idx, scores[query_idx, row_idx]


def competitive_scores(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, row index, score) for exactly the rows above their query's threshold.

    A term's upper bound is its maximum contribution to a score in this window. A query's
    lowest-bound terms, which together cannot exceed the threshold, are non-essential. Only essential
    postings are traversed. The rest are probed for the remaining candidates, highest bound first.
    """
    max_abs_score = (
        np.abs(queries.astype(float)) @ np.abs(postings.astype(float)).max(axis=1)
    ).max()
    if max_abs_score >= -_NO_SCORE:
        return _score_without_overflow(queries, postings, thresholds)
    upper_bounds = np.maximum(
        queries * postings.max(axis=1), queries * postings.min(axis=1)
    ).clip(0)
    term_order = upper_bounds.argsort(axis=1)
    all_queries = np.arange(len(queries))
    bound_sums = np.pad(
        np.take_along_axis(upper_bounds, term_order, 1).cumsum(axis=1), ((0, 0), (1, 0))
    )
    # Probing a posting costs far more than traversing one. Limiting non-essential terms to half
    # of the threshold leaves few candidates to probe.
    num_unprobed = np.count_nonzero(
        bound_sums[:, 1:] <= thresholds[:, None] // 2, axis=1
    )

    essential_weights = queries * (term_order.argsort(axis=1) >= num_unprobed[:, None])
    is_essential = essential_weights.any(axis=0)
    exact_dtype = np.float64 if max_abs_score < 2**52 else np.int64
    partial_scores = essential_weights[:, is_essential].astype(exact_dtype) @ postings[
        is_essential
    ].astype(exact_dtype)
    cutoffs = (thresholds - bound_sums[all_queries, num_unprobed]).astype(exact_dtype)
    query_idx, row_idx = np.divmod(
        np.flatnonzero(partial_scores > cutoffs[:, None]), postings.shape[1]
    )
    scores = partial_scores[query_idx, row_idx].astype(np.int64)
    while len(query_idx) and num_unprobed.any():
        has_term = num_unprobed > 0
        num_unprobed = (num_unprobed - 1).clip(0)
        term_idx = term_order[all_queries, num_unprobed]
        scores += (queries[all_queries, term_idx] * has_term)[query_idx] * postings[
            term_idx[query_idx], row_idx
        ]
        is_candidate = (
            scores > (thresholds - bound_sums[all_queries, num_unprobed])[query_idx]
        )
        query_idx = query_idx[is_candidate]
        row_idx = row_idx[is_candidate]
        scores = scores[is_candidate]
    return query_idx, row_idx, scores


def _windows(num_rows: int) -> Iterator[tuple[int, int]]:
    """Yield (start, size) windows, starting small so that pruning thresholds rise early."""
    start = 0
    while start < num_rows:
        size = min(max(start, _FIRST_WINDOW), _LARGEST_WINDOW)
        yield start, size
        start += size


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` rows in a shard that score at least the query's ``floor``.

    The shard must be sorted by id so that ties resolve to the smaller id.
    """
    terms = pc.unique(pc.list_flatten(queries["terms"]))
    weights = np.ascontiguousarray(_build_postings_matrix(queries, terms).T)
    query_row_ids = queries["row"].to_numpy()
    shard_row_ids = shard["row"].to_numpy()
    initial_thresholds = queries["floor"].fill_null(_NO_SCORE).to_numpy() - 1
    top_scores, top_rows = np.full((2, len(queries), k), _NO_SCORE)
    for start, size in _windows(len(shard)):
        postings = _build_postings_matrix(shard.slice(start, size), terms)
        thresholds = np.maximum(top_scores[:, -1], initial_thresholds)
        query_idx, row_idx, scores = competitive_scores(weights, postings, thresholds)
        scores[query_row_ids[query_idx] == shard_row_ids[row_idx + start]] = _NO_SCORE
        hit_idx = k + np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        padding = ((0, 0), (0, hit_idx.max(initial=k) + 1 - k))
        top_scores, top_rows = (
            np.pad(arr, padding, constant_values=_NO_SCORE)
            for arr in (top_scores, top_rows)
        )
        top_scores[query_idx, hit_idx], top_rows[query_idx, hit_idx] = (
            scores,
            row_idx + start,
        )
        order = np.argsort(-top_scores, axis=1, kind="stable")[:, :k]
        top_scores, top_rows = (
            np.take_along_axis(arr, order, 1) for arr in (top_scores, top_rows)
        )
    query_idx, hit_idx = np.nonzero(top_scores > _NO_SCORE)
    ids = queries["id"].take(query_idx), shard["id"].take(top_rows[query_idx, hit_idx])
    return pa.table(
        [query_row_ids[query_idx], *ids, top_scores[query_idx, hit_idx]], _HIT_SCHEMA
    )


def _add_row_ids(vectors: DataFrame, row_id: Column, *extra_cols: Column) -> DataFrame:
    """Filter to valid vectors and add a ``row`` id. Materialize the result before relying on the ids."""
    is_valid = expr(
        "id IS NOT NULL AND size(terms) = size(weights)"
        " AND forall(terms, x -> x IS NOT NULL) AND forall(weights, x -> x IS NOT NULL)"
    )
    array_cols = (col(name).cast("array<long>") for name in ("terms", "weights"))
    valid_vectors = vectors.where(is_valid)
    return valid_vectors.select(
        col("id").cast("long"), *array_cols, row_id.alias("row"), *extra_cols
    )


def _count_postings(condition: Column | None = None) -> Column:
    size = greatest(F.size("terms"), lit(_MIN_POSTINGS))
    return coalesce(F.sum(size if condition is None else when(condition, size)), lit(0))


def _pack_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition ``df`` into (part, packed) rows, each a compressed Arrow stream sorted by id."""

    def serialize_partition(partition: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, partition.schema, options=options) as writer:
            writer.write_table(partition.sort_by("id"))
        return pa.table(
            {"part": partition["part"][:1], "packed": [sink.getvalue().to_pybytes()]}
        )

    keyed = df.withColumn("part", pmod(xxhash64("row"), num_partitions).cast("int"))
    partitioned = keyed.repartitionById(
        min(num_partitions, get_shuffle_partitions(df.sparkSession)), "part"
    )
    return partitioned.groupBy("part").applyInArrow(
        serialize_partition, "part int, packed binary"
    )


def _search_wave(
    blocks: DataFrame, num_blocks: int, shards: DataFrame, wave: range, k: int
) -> DataFrame:
    """Search each serialized shard in ``wave`` with every serialized query block and return the hits."""

    def search_tile(tile: pa.Table) -> pa.Table:
        if len(tile) < 2:
            return _HIT_SCHEMA.empty_table()
        payloads = tile.sort_by("is_shard")["packed"]
        block, shard = (
            pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads
        )
        starts = range(0, len(block), _QUERIES_PER_BATCH)
        batches = (block.slice(start, _QUERIES_PER_BATCH) for start in starts)
        return pa.concat_tables(_search_shard(queries, shard, k) for queries in batches)

    shard_ids_expr = f"explode(sequence({wave[0]}, {wave[-1]})) AS shard"
    block_ids_expr = f"explode(sequence(0, {num_blocks - 1})) AS block"
    wave_shards = shards.where(col("part").between(wave[0], wave[-1]))
    replicated_dfs = [
        blocks.selectExpr(
            "packed", "false AS is_shard", "part AS block", shard_ids_expr
        ),
        wave_shards.selectExpr(
            "packed", "true AS is_shard", block_ids_expr, "part AS shard"
        ),
    ]
    num_tasks = min(num_blocks * len(wave), get_shuffle_partitions(blocks.sparkSession))
    task_id = expr(f"int((bigint(block) * {len(wave)} + shard) % {num_tasks})")
    tiles = (
        union_by_name(replicated_dfs)
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
    )
    schema = ", ".join(f"{name} long" for name in _HIT_SCHEMA.names)
    return tiles.groupBy("task", "block", "shard").applyInArrow(search_tile, schema)


def _top_k(
    queries: DataFrame,
    corpus: DataFrame,
    posting_counts: tuple[int, int],
    k: int,
    shard_postings: int,
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    query_shards, corpus_shards = (count / shard_postings for count in posting_counts)
    num_shards = max(math.ceil(corpus_shards), 1)
    # The corpus is replicated per block, so make blocks smaller than shards only to use idle tasks.
    tasks_per_shard = get_shuffle_partitions(corpus.sparkSession) / num_shards
    num_blocks = math.ceil(
        max(
            query_shards,
            min(tasks_per_shard, _MAX_BLOCKS_PER_SHARD_SIZE * query_shards),
            1,
        )
    )

    columns = ["id", "row", "terms", "weights"]
    shards = materialize(
        _pack_partitions(corpus.select(columns), num_shards), compression="none"
    )
    wave_queries = queries.select(*columns, lit(None).cast("long").alias("floor"))
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "id")
    )
    wave = range(min(_WAVE_GROWTH, num_shards))
    previous_hits = []
    while True:
        hits = _search_wave(
            _pack_partitions(wave_queries, num_blocks), num_blocks, shards, wave, k
        )
        top_hits = (
            union_by_name([hits, *previous_hits])
            .withColumn("rank", rank)
            .where(col("rank") <= k)
        )
        if wave.stop == num_shards:
            return top_hits.select("query_id", "rank", "id", "score")
        top_hits = materialize(top_hits)
        discard(*previous_hits)
        thresholds = top_hits.where(col("rank") == k).selectExpr(
            "query_row AS row", "score AS floor"
        )
        wave_queries = queries.select(columns).join(thresholds, "row", "left")
        wave = range(wave.stop, min(_WAVE_GROWTH * wave.stop, num_shards))
        previous_hits = [top_hits]


def search(
    queries: DataFrame, corpus: DataFrame, k: int, shard_postings: int = 1 << 20
) -> DataFrame:
    """Return each query's top ``k`` rows, or all if there are fewer, as (query_id, rank, id, score).

    Ties resolve to the smaller id. Terms must be unique within a row. Missing terms have weight 0,
    so a row with no matching terms scores 0 and can still rank. Neither input is deduplicated.
    Rows containing nulls or with mismatched term and weight counts are dropped. Extra columns are
    ignored, and an empty input gives an empty result. Scores are exact in the open interval
    (-2**62, 2**63) and are clamped to it. ``shard_postings`` controls task size and never changes
    the result.
    """
    row_id = monotonically_increasing_id()
    queries, query_postings = materialize_with_metrics(
        _add_row_ids(queries, -1 - row_id), _count_postings()
    )
    corpus, corpus_postings = materialize_with_metrics(
        _add_row_ids(corpus, row_id), _count_postings()
    )
    return _top_k(queries, corpus, (query_postings, corpus_postings), k, shard_postings)


def search_within(
    corpus: DataFrame, is_query: Column, k: int, shard_postings: int = 1 << 20
) -> DataFrame:
    """Like ``search``, using the corpus rows matching ``is_query`` as queries. Excludes self-matches."""
    vectors = _add_row_ids(
        corpus, monotonically_increasing_id(), is_query.alias("is_query")
    )
    materialized, *posting_counts = materialize_with_metrics(
        vectors, _count_postings(col("is_query")), _count_postings()
    )
    return _top_k(
        materialized.where("is_query"),
        materialized,
        tuple(posting_counts),
        k,
        shard_postings,
    )
