"""Cluster near-duplicate vectors by cosine similarity.

Identical vectors are deduplicated into one node. Nodes are partitioned into cells, where a task
counts window collisions in sorted projections and verifies the candidate pairs. Oversized cells are
split into blocks and compared pairwise, so nothing is truncated. Tasks return counts and one link
per node, never the full set of pairs.

Vectors within half the threshold angle of a centroid form a clique: every pair is guaranteed to
link. They are counted instead of compared, which keeps the cost linear for very large clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from linkloom.graph.components import component_labels
from linkloom.llm.batches import from_matrix, to_matrix
from linkloom.llm.clusters import union_roots, assign_component_ids
from linkloom.llm.projections import Cells, CollisionCounter
from linkloom.operators.skew import repartition_for_fan_out, skew_join
from linkloom.workspace import discard, materialize

_TILE_KEYS = ["layout", "dimensions", "cell", "low", "high"]
_ELEMENTS_PER_CHECK = 1 << 17
# Maximum sample size for clique detection. The sample is only used to skip comparisons.
_CLIQUE_SAMPLE_SIZE = 2048
_MIN_CLIQUE_SIZE_IN_SAMPLE = 8
_NO_CLIQUE = -1


@dataclass(frozen=True)
class CosineSettings:
    """Settings for linking vectors with a cosine similarity of at least ``threshold``.

    Pairs below the threshold are never linked. ``miss_rate`` is the false negative rate at the
    threshold; it is far lower for closer pairs. More ``projections`` leave fewer pairs to verify.
    A cell holds up to about ``cell_size`` vectors, and is split into blocks above twice that size.
    """

    threshold: float = 0.9
    miss_rate: float = 1e-4
    projections: int = 48
    cell_size: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite, lit(False))


def _scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return float64 rows scaled by powers of two, which is exact and keeps squares in range."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a matrix of L2-normalized vectors for each distinct dimension."""
    lengths = np.asarray(pc.list_value_length(vectors))
    for length in np.unique(lengths):
        matrix = _scaled_matrix(vectors.filter(lengths == length))
        yield lengths == length, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_clique_centroids(
    sample: pa.ChunkedArray, threshold: float
) -> list[np.ndarray]:
    """Return the normalized centroids of the large linked groups in a sample, largest first."""
    centroids = []
    for _, unit_vectors in _unit_vectors_by_dimension(sample):
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (
            members := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _MIN_CLIQUE_SIZE_IN_SAMPLE:
            mean = unit_vectors[members].mean(axis=0)
            centroids.append(mean / np.linalg.norm(mean))
            adjacency[:, members] = False
    return centroids


def _assign_cells_and_clique(
    cells: Cells, centroids: list[np.ndarray], threshold: float
) -> Column:
    """Return a struct of each vector's ``cells`` and its first matching clique (``crowd``)."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("struct<cells: array<long>, crowd: long>")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        cell_ids = np.empty((len(vectors), cells.layouts), np.int64)
        clique_ids = np.full(len(vectors), _NO_CLIQUE)
        for mask, unit_vectors in _unit_vectors_by_dimension(vectors):
            cell_ids[mask] = cells.of(unit_vectors)
            for clique_id, centroid in reversed(list(enumerate(centroids))):
                if len(centroid) == unit_vectors.shape[1]:
                    clique_ids[
                        np.flatnonzero(mask)[
                            unit_vectors @ centroid >= half_angle_cosine
                        ]
                    ] = clique_id
        return pa.StructArray.from_arrays(
            [from_matrix(cell_ids), clique_ids], ["cells", "crowd"]
        )

    return assign_batch("vector")


def _assign_tiles(nodes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each node to every tile, a (low, high) pair of blocks, in which it is compared.

    In an oversized cell, the largest clique (``main``) gets its own blocks, which are never
    compared with each other.
    """
    cell_keys = ["layout", "dimensions", "cell"]
    exploded = nodes.selectExpr(
        "*", "size(vector) dimensions", "posexplode(cells) AS (layout, cell)"
    )
    clique_counts = exploded.groupBy(*cell_keys, "crowd").count()
    max_clique_size = f"max(IF(crowd = {_NO_CLIQUE}, 0, count))"
    cell_sizes = clique_counts.groupBy(*cell_keys).agg(
        F.sum("count").alias("size"),
        expr(
            f"max_by(nullif(crowd, {_NO_CLIQUE}), (crowd != {_NO_CLIQUE}, count)) AS main"
        ),
        expr(f"ceil((sum(count) - {max_clique_size}) / {block_size}) AS loose"),
        expr(f"ceil({max_clique_size} / {block_size}) AS settled"),
    )
    large_cells = materialize(cell_sizes.where(col("size") > block_size))
    joined = skew_join(exploded, large_cells, cell_keys, "left").fillna(
        {"loose": 1, "settled": 0}
    )
    node_hash = "xxhash64(node)"
    members = joined.where("loose > 0").selectExpr(
        "*",
        f"IF(crowd = main, loose + pmod({node_hash}, settled), pmod({node_hash}, loose)) AS block",
        "explode(sequence(0, IF(crowd = main, loose, loose + settled) - 1)) AS partner",
    )
    return members.selectExpr(
        *cell_keys,
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        *("block", "node", "copies", "crowd", "vector"),
    )


def _clique_links(nodes: DataFrame) -> DataFrame:
    """Return (node, root, n_links) for clique members, each linked to the rest of its clique."""
    members = nodes.where(col("crowd") != _NO_CLIQUE)
    cliques = members.groupBy("crowd").agg(
        expr("min(node) root"), expr("sum(copies) size")
    )
    joined = members.join(broadcast(cliques), "crowd")
    return joined.selectExpr("node", "root", "size - copies AS n_links")


def _link_tile(
    tile: pa.Table, cells: Cells, counter: CollisionCounter, threshold: float
) -> pa.Table:
    """Return (node, root, n_links) for the linked nodes of a tile.

    Each pair is counted exactly once: in its clique, or else in the first layout where it shares a
    cell. Earlier cell ids are recomputed, since with many layouts they are larger than the vector.
    """
    tile = tile.sort_by("block")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = _scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    earlier_cells = cells.before(tile["layout"][0].as_py()).of(unit_vectors)
    num_queries = np.count_nonzero(blocks == tile["low"][0].as_py())
    candidate_start = np.count_nonzero(blocks < tile["high"][0].as_py())
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    clique_ids = np.where(tile["crowd"].to_numpy() == _NO_CLIQUE, ~roots, tile["crowd"])
    for left, right in counter.candidates(unit_vectors, num_queries, candidate_start):
        for group_ids in [clique_ids, *earlier_cells.T]:
            is_new = group_ids[left] != group_ids[right]
            left, right = left[is_new], right[is_new]
        dot_products = np.empty(len(left))
        chunk_size = _ELEMENTS_PER_CHECK // vectors.shape[1] + 1
        for start in range(0, len(left), chunk_size):
            chunk = slice(start, start + chunk_size)
            dot_products[chunk] = np.einsum(
                "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
            )
        is_link = dot_products / (norms[left] * norms[right]) >= threshold
        left, right = left[is_link], right[is_link]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = union_roots(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum id in the
    row's connected component, and ``kept`` is true when that is the row's own id.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Duplicate rows link to each other. A row with a
    null id is linked as usual but is never ``kept``. Extra columns are ignored, and an empty input
    returns an empty result.
    """
    threshold = settings.threshold
    miss_rate = settings.miss_rate / 2
    counter = CollisionCounter.calibrated(threshold, miss_rate, settings.projections)
    count = vectors.count()
    cells = Cells.calibrated(threshold, miss_rate, count / settings.cell_size)

    is_valid = is_finite_vector("embedding") & exists(
        "embedding", lambda value: value != 0
    )
    hash_cols = (
        xxhash64(lit(seed), "embedding").alias(f"half_{seed}") for seed in range(2)
    )
    fingerprinted = vectors.select(
        "vec_id",
        col("embedding").alias("vector"),
        when(is_valid, struct(*hash_cols)).alias("fingerprint"),
    )
    valid_df = fingerprinted.dropna(subset="fingerprint")
    sample = valid_df.sample(
        _CLIQUE_SAMPLE_SIZE / max(count, _CLIQUE_SAMPLE_SIZE), seed=0
    ).limit(_CLIQUE_SAMPLE_SIZE)
    centroids = _find_clique_centroids(
        sample.select("vector").toArrow()["vector"], threshold
    )
    deduplicated = valid_df.groupBy("fingerprint", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    assigned = deduplicated.withColumn(
        "place", _assign_cells_and_clique(cells, centroids, threshold)
    )
    node_id = monotonically_increasing_id().alias("node")
    nodes = materialize(assigned.select(*deduplicated.columns, "place.*", node_id))

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, cells, counter, threshold)

    tiles = repartition_for_fan_out(
        _assign_tiles(nodes, 2 * settings.cell_size), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    tile_links = tiles.applyInArrow(link_tile, "node long, root long, n_links long")
    links = materialize(tile_links.union(_clique_links(nodes)))
    labels = component_labels(links.selectExpr("node AS src", "root AS dst"))
    link_counts = nodes.join(
        links.groupBy("node").agg(F.sum("n_links").alias("near")), "node", "left"
    )
    n_links = expr("coalesce(near, 0) + copies - 1").alias("n_links")
    components = assign_component_ids(
        link_counts.select("node", "first_id", "fingerprint", n_links), labels
    )
    discard(nodes, links, labels)

    component_id = coalesce("component_id", "vec_id")
    return skew_join(
        fingerprinted.drop("vector"), components, "fingerprint", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )
