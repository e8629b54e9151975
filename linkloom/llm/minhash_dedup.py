"""Cluster near-duplicate texts by their word shingles, using MinHash LSH with tensored banding.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no more work.
2. Two nodes that share a table key are a candidate pair. Shared keys with the same first half form
   one bucket, so a node is in fewer buckets than it has half keys.
3. Each node is assigned to one home bucket, where a task verifies the candidates on their full
   sets. This resolves most buckets and connects a large near-duplicate cluster in linear time.
4. Buckets whose nodes are still disconnected are verified in tiles of two bounded blocks. Only
   tiles within one component are skipped, so no candidate that could change the result is lost.

No step materializes all pairs in a bucket: a task returns at most one edge per input node.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from linkloom.functions.arrays import slice_after
from linkloom.graph.components import component_labels
from linkloom.llm.batches import from_matrix, map_texts, to_matrix
from linkloom.llm.clusters import assign_component_ids, with_labels
from linkloom.llm.shingles import TensoredBands, shingle_sets
from linkloom.operators.skew import repartition_for_fan_out, skew_join
from linkloom.workspace import discard, materialize

_SIGNATURE_SCHEMA = (
    "struct<fingerprint: binary, n_shingles: long, half_keys: array<long>>"
)
_ROW_KEY = ["id_hash", "text_hash"]
# Blocks are sized in shingles. This per-node overhead also bounds the number of nodes in a block.
_NODE_WEIGHT = 1024
# Unlike other blocks, home bucket blocks are never compared pairwise, so small ones cost no more.
_HOME_BLOCKS_PER_BLOCK = 16


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for MinHash deduplication.

    Texts match when their ``shingle_words``-grams have a Jaccard similarity of at least
    ``threshold``. ``miss_rate`` is the false negative rate at the threshold; more similar pairs are
    missed far less often. Pairs below the threshold never match. ``block_shingles`` controls the
    task size and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.miss_rate > 0 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must lie in (0, 1]; miss_rate and shingle_words above 0"
            )


def _row_key() -> list[Column]:
    """Return non-null hash columns that identify a row by its id and text."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def _compute_signatures(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    bands = TensoredBands.calibrated(settings.threshold, settings.miss_rate)
    shingle_size = settings.shingle_words

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, shingle_size))
        columns = {
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "half_keys": from_matrix(bands.half_keys(sets)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    signatures = docs.select(
        "doc_id",
        *_row_key(),
        map_texts(compute_batch_signatures, "text", _SIGNATURE_SCHEMA).alias("of"),
    )
    row_id = monotonically_increasing_id().alias("serial")
    return signatures.select("doc_id", *_ROW_KEY, "of.*", row_id)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with the id and key of its first row."""
    first_row = F.min(
        struct(isnull("doc_id"), "doc_id", *_ROW_KEY, "serial", "half_keys")
    )
    by_fingerprint = signatures.where("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    return by_fingerprint.agg(first_row.alias("row")).selectExpr(
        "row.serial AS node",
        "row.doc_id AS first_id",
        *(f"row.{name}" for name in [*_ROW_KEY, "half_keys"]),
        "fingerprint",
        f"n_shingles + {_NODE_WEIGHT} AS weight",
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple nodes, adding the smallest node as ``leader``."""
    node_ranges = df.groupBy(key).agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return skew_join(df, node_ranges.where("leader != last").drop("last"), key)


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return (node, half, leader) for each ``half`` that starts one of a node's shared table keys.

    A table key can only be shared if both its halves are, so keys are built from shared halves only.
    """
    shared_halves = _filter_shared_keys(
        nodes.select("node", explode("half_keys").alias("half")), "half"
    )
    half_lists = shared_halves.groupBy("node").agg(
        sort_array(collect_list("half")).alias("halves")
    )
    half_lists = materialize(
        repartition_for_fan_out(half_lists.where("size(halves) > 1"), xxhash64("node"))
    )
    first_halves = half_lists.selectExpr(
        "node", "halves", "posexplode(halves) AS (place, half)"
    )
    pairs = first_halves.select(
        "node", "half", explode(slice_after("halves", col("place"))).alias("other")
    )
    table_keys = pairs.select(
        "node", "half", xxhash64("half", "other").alias("table_key")
    )
    members = _filter_shared_keys(table_keys, "table_key").groupBy("node", "half")
    buckets = materialize(members.agg(F.min("leader").alias("leader")))
    discard(half_lists)
    return buckets


def _block_count(weight: Column, settings: MinHashSettings) -> Column:
    return ceil(weight / settings.block_shingles)


def _build_candidates(
    docs: DataFrame, nodes: DataFrame, buckets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return bucketed nodes with their ``shingles``, ``home`` bucket and its count of ``blocks``."""
    shingle_size = settings.shingle_words

    def encode_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            (shingles.tobytes() for shingles in shingle_sets(texts, shingle_size)),
            pa.binary(),
        )

    home_buckets = buckets.groupBy("node").agg(F.min("leader").alias("home"))
    assigned_nodes = materialize(
        nodes.drop("first_id", "fingerprint").join(home_buckets, "node")
    )
    block_count = _block_count(F.sum("weight") * _HOME_BLOCKS_PER_BLOCK, settings)
    home_sizes = assigned_nodes.groupBy("home").agg(block_count.alias("blocks"))
    texts = docs.select(*_row_key(), "text")
    candidate_texts = skew_join(
        texts, assigned_nodes.select(_ROW_KEY), _ROW_KEY, "semi"
    ).dropDuplicates(_ROW_KEY)
    shingled = candidate_texts.select(
        *_ROW_KEY, map_texts(encode_shingles, "text", "binary").alias("shingles")
    )
    with_block_counts = skew_join(assigned_nodes, home_sizes, "home")
    candidates = materialize(shingled.join(with_block_counts, _ROW_KEY).drop(*_ROW_KEY))
    discard(assigned_nodes)
    return candidates


def _shared_shingles(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Dictionary-encode the shingles and drop those that occur in only one set."""
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    codes_by_set = np.split(codes, np.cumsum([len(shingles) for shingles in sets])[:-1])
    return [set_codes[is_shared[set_codes]] for set_codes in codes_by_set], len(
        is_shared
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges (src, dst) between a tile's node labels, verified by exact Jaccard similarity."""
    labels, roots = np.unique(tile["label"].to_numpy(), return_inverse=True)
    half_keys = to_matrix(tile["half_keys"])
    sets = [
        np.frombuffer(encoded.as_buffer(), np.uint64) for encoded in tile["shingles"]
    ]
    shared, distinct_count = _shared_shingles(sets)
    sizes, shared_sizes = (
        np.array([len(shingles) for shingles in group]) for group in (sets, shared)
    )
    in_node = np.zeros(distinct_count, bool)

    def meets_threshold(
        overlap: np.ndarray, node: int, others: np.ndarray
    ) -> np.ndarray:
        union = sizes[node] + sizes[others] - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    candidates = np.flatnonzero(
        shared_sizes * threshold.denominator >= sizes * threshold.numerator
    )
    # Nodes with the fewest unique shingles go first: they match most, and connected pairs are skipped.
    candidates = candidates[np.argsort((sizes - shared_sizes)[candidates])]
    for start, node in enumerate(candidates[:-1], 1):
        others = candidates[start:][roots[candidates[start:]] != roots[node]]
        max_overlap = np.minimum(shared_sizes[others], shared_sizes[node])
        others = others[meets_threshold(max_overlap, node, others)]
        others = others[(half_keys[others] == half_keys[node]).sum(axis=1) >= 2]
        if len(others):
            in_node[shared[node]] = True
            overlap = np.array(
                [np.count_nonzero(in_node[shared[other]]) for other in others]
            )
            in_node[shared[node]] = False
            roots[
                np.isin(roots, roots[others[meets_threshold(overlap, node, others)]])
            ] = roots[node]
    edges = np.unique([tile["label"].to_numpy(), labels[roots]], axis=1)
    return pa.table(list(edges[:, edges[0] != edges[1]]), ["src", "dst"])


def _link_tiles(
    members: DataFrame, tile_keys: list[str], settings: MinHashSettings
) -> DataFrame:
    """Verify each tile and return (node, label), the connected components of the members' labels."""
    threshold = Fraction(settings.threshold).limit_denominator(10**6)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    tiles = repartition_for_fan_out(
        members.select(*tile_keys, "label", "half_keys", "shingles"), *tile_keys
    ).groupBy(*tile_keys)
    return component_labels(tiles.applyInArrow(find_edges, "src long, dst long")).toDF(
        "node", "label"
    )


def _link_home_buckets(candidates: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Verify each home bucket. Large ones are hash-partitioned twice so that their blocks overlap."""
    members = candidates.selectExpr(
        "*", "explode(IF(blocks > 1, array(0, 1), array(0))) AS cut"
    )
    members = members.selectExpr(
        "*", "node AS label", "pmod(xxhash64(node, cut), blocks) AS block"
    )
    return _link_tiles(members, ["home", "cut", "block"], settings)


def _unresolved_bucket_layouts(
    members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the layout (half, main, loose, settled) of buckets that may have undiscovered edges.

    A bucket is resolved if its nodes are already connected or were all verified in one task.
    Otherwise its largest component, ``main``, gets ``settled`` blocks and the remaining nodes get
    ``loose`` blocks.
    """
    components = members.groupBy("half", "label").agg(
        F.sum("weight").alias("weight"),
        bit_xor(xxhash64("node")).alias("roster"),
        F.min("met_in").alias("first_task"),
        F.max("met_in").alias("last_task"),
    )
    layouts = components.groupBy("half").agg(
        expr("count(*) > 1 AND min(first_task) != max(last_task) AS is_open"),
        F.max(struct("weight", "label"))["label"].alias("main"),
        bit_xor("roster").alias("roster"),
        _block_count(F.sum("weight") - F.max("weight"), settings).alias("loose"),
        _block_count(F.max("weight"), settings).alias("settled"),
    )
    # Deduplicate buckets with identical nodes so that they are verified only once.
    by_membership = layouts.where("is_open").groupBy(
        "main", "roster", "loose", "settled"
    )
    return by_membership.agg(F.min("half").alias("half"))


def _link_unresolved_buckets(
    buckets: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Verify nodes outside each unresolved bucket's largest component against it and each other."""
    task_id = expr("IF(blocks = 1, home, -1 - node) AS met_in")
    labeled_buckets = buckets.join(
        with_labels(candidates.select("node", "weight", task_id), labels), "node"
    )
    layouts = materialize(_unresolved_bucket_layouts(labeled_buckets, settings))
    hash_expr = "xxhash64(node, half)"
    blocks = skew_join(labeled_buckets, layouts, "half").selectExpr(
        "*",
        f"IF(label = main, loose + pmod({hash_expr}, settled), pmod({hash_expr}, loose)) AS block",
    )
    with_shingles = blocks.join(
        candidates.select("node", "half_keys", "shingles"), "node"
    )
    partner_blocks = expr(
        "explode(sequence(0, IF(label = main, loose, loose + settled) - 1))"
    )
    members = with_shingles.withColumn("partner", partner_blocks).where(
        "partner != block"
    )
    members = members.selectExpr(
        "*", "least(block, partner) low", "greatest(block, partner) high"
    )
    return _link_tiles(members, ["half", "low", "high"], settings)


def _find_components(
    docs: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row signatures, and the nodes with their ``label`` and ``component_id``."""
    signatures = materialize(_compute_signatures(docs, settings))
    nodes = materialize(_deduplicate_shingle_sets(signatures))
    buckets = _build_lsh_buckets(nodes)
    candidates = _build_candidates(docs, nodes, buckets, settings)
    initial_labels = _link_home_buckets(candidates, settings)
    label_updates = _link_unresolved_buckets(
        buckets, candidates, initial_labels, settings
    ).toDF("label", "final")
    relabeled = skew_join(
        with_labels(candidates.select("node"), initial_labels),
        label_updates,
        "label",
        "left",
    )
    labels = relabeled.select("node", coalesce("final", "label"))
    labeled_nodes = assign_component_ids(nodes.drop("half_keys", "weight"), labels)
    discard(nodes, buckets, candidates)
    return signatures, labeled_nodes


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    that is the row's own id. Null texts and texts without words match nothing. Duplicate rows each
    get the same result. A row with a null id is matched like any other but is never ``kept``.
    Extra columns are ignored, and empty input gives an empty result.
    """
    signatures, nodes = _find_components(docs, settings)
    with_components = skew_join(
        signatures, nodes.select("fingerprint", "component_id"), "fingerprint", "left"
    )
    component_id = coalesce("component_id", "doc_id")
    is_representative = coalesce(component_id == col("doc_id"), lit(False))
    return with_components.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id.

    All columns are preserved. Texts without words are only deduplicated by exact id and text.
    """
    signatures, nodes = _find_components(docs, settings)
    first_row = F.min(struct(isnull("first_id"), "first_id", *_ROW_KEY)).alias("row")
    representatives = (
        nodes.groupBy("label")
        .agg(first_row)
        .select(*(f"row.{name}" for name in _ROW_KEY))
    )
    retained_keys = representatives.union(
        signatures.where("n_shingles = 0").select(_ROW_KEY).distinct()
    )
    keyed_docs = docs.select(*_row_key(), struct("*").alias("doc")).dropDuplicates(
        _ROW_KEY
    )
    return keyed_docs.join(retained_keys, _ROW_KEY).select("doc.*")
