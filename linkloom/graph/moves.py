"""Local-moving sweeps of the Louvain method that avoid reshuffling the links.

Nodes are hash-partitioned into blocks, which store their nodes' links for an entire level. A sweep
takes three shuffles of packed integers: partial volumes are sent to the block that owns their
label, the totals are sent back, and each node's label is sent once to every block that contains one
of its neighbours. To avoid skewed blocks, a hub's links are stored with its neighbours instead and
aggregated by Spark.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.graph.packing import (
    filled_runs,
    pack,
    pack_ascending,
    unpack,
    unpack_ascending,
)
from linkloom.operators.ranking import top_n_per_group
from linkloom.operators.reshaping import union_by_name
from linkloom.workspace import discard, materialize_with_metrics

_LINKS_PER_BLOCK = 4_000_000
# Small graphs use smaller blocks to keep all cores busy, down to this minimum size.
_MIN_LINKS_PER_BLOCK = 400_000
# If all pages moved at once, neighbours would keep swapping labels instead of converging.
_MOVING_PERCENT = 70

# Packed arrays for a ``block``: ascending ``keys`` and value ``columns``. The rest are metrics.
_ROW = pa.schema(
    {
        "kind": pa.string(),
        "block": pa.int32(),
        "origin": pa.int32(),
        "keys": pa.binary(),
    }
    | {"columns": pa.list_(pa.binary()), "links": pa.int64(), "inside": pa.int64()}
    | {"squares": pa.decimal128(38, 0), "could_gain": pa.bool_()}
)
_OPTION = "block int, node long, volume long, label long, total long, weight long, stays boolean"
_NONE = np.empty(0, int)


def xxhash64(ids: np.ndarray, seed: int = 42) -> np.ndarray:
    """Return the XXH64 hash of each 64-bit id, matching the Spark SQL function."""
    prime1 = 0x9E3779B185EBCA87
    prime2 = 0xC2B2AE3D27D4EB4F
    prime3 = 0x165667B19E3779F9
    bits = ids.astype("u8") * prime2
    bits = (bits << 31 | bits >> 33) * prime1 ^ (seed + 0x27D4EB2F165667C5 + 8) % 2**64
    bits = (bits << 27 | bits >> 37) * prime1 + 0x85EBCA77C2B2AE63
    bits = (bits ^ bits >> 33) * prime2
    bits = (bits ^ bits >> 29) * prime3
    return (bits ^ bits >> 32).view("i8")


def _pack_row(
    kind: str, block: int, origin: int, keys: np.ndarray, *columns: np.ndarray
) -> dict:
    packed = {
        "keys": pack_ascending(keys),
        "columns": [pack(column) for column in columns],
    }
    return {"kind": kind, "block": block, "origin": origin, **packed}


def _unpack_rows(rows: pa.Table, kind: str) -> list[np.ndarray]:
    """Unpack and concatenate the keys and columns of all rows of a ``kind``, ordered by origin."""
    matching = rows.filter(pc.equal(rows["kind"], kind)).sort_by("origin")
    keys = np.concatenate([_NONE, *map(unpack_ascending, matching["keys"].to_pylist())])
    columns = zip(*matching["columns"].to_pylist(), strict=True)
    return [keys, *(np.concatenate([*map(unpack, column)]) for column in columns)]


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` in ascending order and the sum of ``values`` for each."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, values).astype(int)


@dataclass(frozen=True)
class Blocks:
    """Hash partitioning of one level's nodes into ``count`` blocks."""

    count: int
    hubs: np.ndarray
    hub_volumes: np.ndarray

    @classmethod
    def of(cls, nodes: DataFrame, link_count: int) -> "Blocks":
        """Plan the blocks for nodes (page_id, volume). This affects task size, not the result."""
        cores = nodes.sparkSession.sparkContext.defaultParallelism
        min_blocks = min(cores, max(link_count // _MIN_LINKS_PER_BLOCK, 1))
        # A hub is a node whose links could fill half a block, so there are few enough to collect.
        is_hub = least("volume", lit(link_count)) > _LINKS_PER_BLOCK // 2
        hubs = np.array(sorted(nodes.where(is_hub).collect()), int).reshape(-1, 2)
        return cls(max(min_blocks, math.ceil(link_count / _LINKS_PER_BLOCK)), *hubs.T)

    def home(self, ids: np.ndarray) -> np.ndarray:
        """Return the block that owns each node or label."""
        return xxhash64(ids, seed=0) % self.count

    def post(
        self, kind: str, origin: int, ids: np.ndarray, *arrays: np.ndarray
    ) -> Iterator[dict]:
        """Hash-partition ``arrays`` by ``ids`` and yield one packed row per target block."""
        block_ids = self.home(ids).astype(np.min_scalar_type(self.count))
        order = np.argsort(block_ids, kind="stable")
        for block, run in filled_runs(np.append(0, np.bincount(block_ids).cumsum())):
            yield _pack_row(
                kind, block, origin, *(array[order[run]] for array in arrays)
            )

    def post_links(
        self, src: np.ndarray, dst: np.ndarray, weights: np.ndarray
    ) -> Iterator[dict]:
        """Partition links into packed rows by ``src``, or by ``dst`` if the source is a hub."""
        return self.post(
            "links", 0, np.where(np.isin(src, self.hubs), dst, src), src, dst, weights
        )

    def post_nodes(self, ids: np.ndarray, volumes: np.ndarray) -> Iterator[dict]:
        """Partition nodes into packed rows by id."""
        return self.post("nodes", 0, ids, ids, volumes)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows so that each block has its own partition."""
        # Spark does not treat a single partition as keyed and would reshuffle it in every step.
        return rows.repartitionById(max(self.count, 2), "block")


def pack_messages(rows: DataFrame, route: Callable[..., Iterable[dict]]) -> DataFrame:
    """Pack rows of integers into messages using one of the ``Blocks.post_*`` methods."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.sort_by(batch.schema.names[0]).columns
            messages = route(*(column.to_numpy().astype(int) for column in columns))
            yield pa.RecordBatch.from_pylist(list(messages), _ROW)

    return rows.mapInArrow(pack_batches, from_arrow_schema(_ROW))


def _build_block_layout(blocks: Blocks, mail: pa.Table) -> pa.Table:
    """Index a block's nodes and map each node it references to a position in incoming messages.

    Links are symmetric, so a block can derive from its own links which blocks need its labels.
    """
    block, (ids, volumes) = mail["block"][0].as_py(), _sum_by_key(
        *_unpack_rows(mail, "nodes")
    )
    src, *link_columns = _unpack_rows(mail, "links")
    dst, weights = link_columns or (_NONE, _NONE)
    known_ids, inverse = np.unique(
        np.concatenate([dst, blocks.hubs, ids]), return_inverse=True
    )
    block_ids = blocks.home(known_ids)
    ranks = np.argsort(np.argsort(block_ids, kind="stable"))
    dst_pos, hub_pos, node_pos = np.split(
        ranks[inverse], np.cumsum([len(dst), len(blocks.hubs)])
    )
    from_hub = np.isin(src, blocks.hubs)
    to_hub = np.isin(dst, blocks.hubs)
    local_idx = np.searchsorted(ids, np.where(from_hub, dst, src))
    routes = [
        (block_ids[inverse[: len(dst)]] * len(ids) + local_idx)[~from_hub & ~to_hub],
        block * len(ids) + np.arange(len(ids)),
        np.arange(blocks.count)[:, None] * len(ids)
        + np.flatnonzero(np.isin(ids, blocks.hubs)),
    ]
    links = _sum_by_key(
        (local_idx * len(known_ids) + dst_pos)[~from_hub], weights[~from_hub]
    )
    hub_idx = np.searchsorted(blocks.hubs, src[from_hub])
    arrays_by_kind = {
        "nodes": (ids, volumes),
        "own": (node_pos,),
        "told": (np.unique_counts(np.concatenate(routes, axis=None)).values,),
        "links": links,
        "hub_links": (
            _NONE,
            hub_idx,
            hub_pos[hub_idx],
            local_idx[from_hub],
            weights[from_hub],
        ),
    }
    rows = [
        _pack_row(kind, block, block, *arrays)
        for kind, arrays in arrays_by_kind.items()
    ]
    return pa.Table.from_pylist([*rows, {"block": block, "links": len(src)}], _ROW)


def _build_state_rows(
    blocks: Blocks, block: int, labels: np.ndarray, volumes: np.ndarray
) -> list[dict]:
    unique_labels, sums = _sum_by_key(labels, volumes)
    partial_volumes = blocks.post("shares", block, unique_labels, unique_labels, sums)
    return [_pack_row("labels", block, block, _NONE, labels), *partial_volumes]


def _total(shares: pa.Table) -> pa.Table:
    """Sum the partial volumes by label and send the totals back to the originating blocks."""
    labels, volumes = _unpack_rows(shares, "shares")
    _, inverse = np.unique(labels, return_inverse=True)
    totals = np.bincount(inverse, volumes).astype(int)[inverse]
    replies = []
    for message in shares.sort_by("origin").to_pylist():
        block_totals, totals = np.split(totals, [len(unpack(message["keys"]))])
        replies.append(
            _pack_row(
                "totals", message["origin"], message["block"], _NONE, block_totals
            )
        )
    return pa.Table.from_pylist(replies, _ROW)


def _labels_and_totals(blocks: Blocks, mail: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    _, labels = _unpack_rows(mail, "labels")
    unique_labels, inverse = np.unique(labels, return_inverse=True)
    totals = np.empty(len(unique_labels), int)
    totals[np.argsort(blocks.home(unique_labels), kind="stable")] = _unpack_rows(
        mail, "totals"
    )[1]
    return labels, totals[inverse]


def _emit_label_offers(
    blocks: Blocks, block: int, layout: pa.Table, mail: pa.Table
) -> Iterator[dict]:
    labels, totals = _labels_and_totals(blocks, mail)
    targets, local_idx = np.divmod(*_unpack_rows(layout, "told"), len(labels))
    for target, run in filled_runs(
        np.searchsorted(targets, np.arange(blocks.count + 1))
    ):
        yield _pack_row(
            "offers",
            target,
            block,
            _NONE,
            labels[local_idx[run]],
            totals[local_idx[run]],
        )


def _build_hub_candidates(blocks: Blocks, layout: pa.Table, mail: pa.Table) -> pa.Table:
    """Return a candidate label per hub link in the block, plus each local hub's current label."""
    labels, totals = _labels_and_totals(blocks, mail)
    _, hub_idx, _, local_idx, weights = _unpack_rows(layout, "hub_links")
    _, owned_hubs, owned_idx = np.intersect1d(
        blocks.hubs, _unpack_rows(layout, "nodes")[0], return_indices=True
    )
    hub_idx = np.append(owned_hubs, hub_idx)
    local_idx = np.append(owned_idx, local_idx)
    candidates = {
        "block": blocks.home(blocks.hubs).astype("i4")[hub_idx],
        "node": blocks.hubs[hub_idx],
        "volume": blocks.hub_volumes[hub_idx],
        "label": labels[local_idx],
        "total": totals[local_idx],
        "weight": np.append(np.zeros_like(owned_hubs), weights),
        "stays": np.arange(len(hub_idx)) < len(owned_hubs),
    }
    return pa.table(candidates)


def _choose_best_labels(
    blocks: Blocks, block: int, layout: pa.Table, mail: pa.Table, total_volume: int
) -> list[dict]:
    """Choose labels by modularity gain. Ties go to the current label, then to the larger hash."""
    (ids, volumes), (node_pos,) = _unpack_rows(layout, "nodes"), _unpack_rows(
        layout, "own"
    )
    (_, labels, totals), (links, weights) = _unpack_rows(mail, "offers"), _unpack_rows(
        layout, "links"
    )
    local_idx, dst_pos = np.divmod(links, len(labels))
    if len(blocks.hubs):
        hub_candidates = mail.select(["node", "label", "total", "weight"]).drop_null()
        local_idx = np.append(local_idx, np.searchsorted(ids, hub_candidates["node"]))
        dst_pos = np.append(dst_pos, len(labels) + np.arange(len(hub_candidates)))
        pairs = zip((labels, totals, weights), hub_candidates.columns[1:], strict=True)
        labels, totals, weights = (np.append(*pair) for pair in pairs)
    all_idx = np.arange(len(ids))
    hashes, ranks = np.unique(xxhash64(labels), return_inverse=True)
    pos_by_rank = np.empty(len(hashes), int)
    pos_by_rank[ranks] = np.arange(len(ranks))
    candidates = (
        np.append(local_idx, all_idx) * len(hashes)
        + ranks[np.append(dst_pos, node_pos)]
    )
    candidates, weights = _sum_by_key(
        candidates, np.append(weights, np.zeros_like(node_pos))
    )
    local_idx, label_ranks = np.divmod(candidates, len(hashes))
    is_current = label_ranks == ranks[node_pos][local_idx]
    offsets = np.searchsorted(local_idx, all_idx)
    other_volumes = totals[pos_by_rank][label_ranks] - is_current * volumes[local_idx]
    gains = weights - (volumes / total_volume)[local_idx] * other_volumes
    is_best = gains == np.maximum.reduceat(gains, offsets)[local_idx]
    best_pos = pos_by_rank[np.maximum.reduceat(is_best * label_ranks, offsets)]
    could_gain = ~is_best[is_current]
    should_move = could_gain & (
        xxhash64(ids, mail["seed"][0].as_py()) % 100 < _MOVING_PERCENT
    )
    metrics = {
        "inside": weights[is_current].sum(),
        "squares": volumes.astype(object) @ totals[node_pos].astype(object),
        "could_gain": could_gain.any(),
    }
    return [
        *_build_state_rows(
            blocks, block, labels[np.where(should_move, best_pos, node_pos)], volumes
        ),
        metrics,
    ]


def _contract_communities(
    next_blocks: Blocks, layout: pa.Table, mail: pa.Table
) -> Iterator[dict]:
    labels, ranks = np.unique(_unpack_rows(mail, "offers")[1], return_inverse=True)
    (node_pos,), (links, weights) = _unpack_rows(layout, "own"), _unpack_rows(
        layout, "links"
    )
    local_idx, dst_pos = np.divmod(links, len(ranks))
    *_, hub_pos, hub_dst_idx, hub_weights = _unpack_rows(layout, "hub_links")
    src = ranks[np.append(node_pos[local_idx], hub_pos)]
    dst = ranks[np.append(dst_pos, node_pos[hub_dst_idx])]
    links, weights = src * len(labels) + dst, np.append(weights, hub_weights)
    links, weights = _sum_by_key(links[src != dst], weights[src != dst])
    return next_blocks.post_links(
        *(labels[idx] for idx in np.divmod(links, len(labels))), weights
    )


class Level:
    """A Louvain level: nodes (page_id, volume) and packed symmetric ``links``, split into ``blocks``.

    A state DataFrame holds the label of every node. Use the level as a context manager and
    materialize results before exiting it.
    """

    def __init__(self, blocks: Blocks, nodes: DataFrame, links: DataFrame):
        self._blocks = blocks
        self._schema = from_arrow_schema(_ROW)
        grouped = blocks.gather(
            union_by_name([pack_messages(nodes, blocks.post_nodes), links])
        ).groupBy("block")
        layout = grouped.applyInArrow(
            lambda rows: _build_block_layout(blocks, rows), self._schema
        )
        self._stored, self._link_count = materialize_with_metrics(
            layout, F.sum("links"), compression="zstd"
        )
        self._layout = blocks.gather(self._stored).sortWithinPartitions("block")

    def __enter__(self) -> "Level":
        self._layout.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._layout.unpersist()
        discard(self._stored)

    def start(self) -> DataFrame:
        """Return the initial state, in which each node is a singleton community."""

        def init_state(
            blocks: Blocks, block: int, layout: pa.Table, _: pa.Table
        ) -> list[dict]:
            return _build_state_rows(blocks, block, *_unpack_rows(layout, "nodes"))

        return self._exchange(["nodes"], self._stored.select("block"), init_state)

    def sweep(
        self, state: DataFrame, total_volume: int, seed_parts: tuple[int, int]
    ) -> DataFrame:
        """Move a hash-based sample of nodes to the adjacent community with the best modularity gain.

        Returns the new state along with metrics for the input state: the intra-community weight
        (``inside``), the sum of squared community volumes (``squares``), and whether any move would
        improve modularity (``could_gain``).
        """
        state_with_totals = self._with_totals(state)
        messages = self._exchange(["told"], state_with_totals, _emit_label_offers)
        if len(self._blocks.hubs):
            messages = union_by_name(
                [messages, self._hub_finalists(state_with_totals, total_volume)]
            )
        seeded = messages.withColumn("seed", F.xxhash64(*map(lit, seed_parts)))
        kinds = ["nodes", "own", "links"]
        return self._exchange(
            kinds, seeded, lambda *args: _choose_best_labels(*args, total_volume)
        )

    def members(self, state: DataFrame) -> DataFrame:
        """Return one row (page_id, volume, label) per node."""

        def unpack_members(layout: pa.Table, label_rows: pa.Table) -> pa.Table:
            columns = [
                *_unpack_rows(layout, "nodes"),
                _unpack_rows(label_rows, "labels")[1],
            ]
            return pa.table(columns, ["page_id", "volume", "label"])

        labels = state.where("kind = 'labels'")
        return self._beside(
            ["nodes"], labels, unpack_members, "page_id long, volume long, label long"
        )

    def contracted(self, state: DataFrame, communities: DataFrame) -> "Level":
        """Build the next level, whose nodes are the state's ``communities`` (page_id, volume)."""
        next_blocks = Blocks.of(communities, self._link_count)
        messages = self._exchange(
            ["told"], self._with_totals(state), _emit_label_offers
        )
        kinds = ["own", "links", "hub_links"]
        links = self._exchange(
            kinds,
            messages,
            lambda _, __, *args: _contract_communities(next_blocks, *args),
        )
        return Level(next_blocks, communities, links)

    def _with_totals(self, state: DataFrame) -> DataFrame:
        partial_volumes = self._blocks.gather(state.where("kind = 'shares'")).groupBy(
            "block"
        )
        return union_by_name(
            [
                state.where("kind = 'labels'"),
                partial_volumes.applyInArrow(_total, self._schema),
            ]
        )

    def _hub_finalists(
        self, state_with_totals: DataFrame, total_volume: int
    ) -> DataFrame:
        """Return each hub's current label and its best alternative as candidates."""
        blocks = self._blocks
        kinds = ["nodes", "hub_links"]

        def build_candidates(layout: pa.Table, mail: pa.Table) -> pa.Table:
            return _build_hub_candidates(blocks, layout, mail)

        gain = col("weight") - col("volume") / lit(total_volume) * col("total")
        candidates = (
            self._beside(kinds, state_with_totals, build_candidates, _OPTION)
            .groupBy("block", "node", "volume", "label", "total")
            .agg(F.sum("weight").alias("weight"), bool_or("stays").alias("stays"))
            .withColumns({"gain": gain, "lot": F.xxhash64("label")})
        )
        return top_n_per_group(candidates, ["node", "stays"], ["gain", "lot"], 1)

    def _exchange(
        self, kinds: list[str], mail: DataFrame, handler: Callable
    ) -> DataFrame:
        """Call ``handler(blocks, block, layout, mail)`` per block and return the packed rows."""
        blocks = self._blocks

        def process_block(layout: pa.Table, messages: pa.Table) -> pa.Table:
            rows = (
                handler(blocks, layout["block"][0].as_py(), layout, messages)
                if len(layout)
                else []
            )
            return pa.Table.from_pylist(list(rows), _ROW)

        return self._beside(kinds, mail, process_block, self._schema)

    def _beside(
        self, kinds: list[str], mail: DataFrame, func: Callable, schema
    ) -> DataFrame:
        layout = self._layout.where(col("kind").isin(kinds)).groupBy("block")
        return layout.cogroup(self._blocks.gather(mail).groupBy("block")).applyInArrow(
            func, schema
        )
