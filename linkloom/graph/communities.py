"""Parallel, deterministic Louvain community detection."""

import itertools
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from linkloom.graph.links import assign_group_ids, neighbour_counts, neighbour_pairs
from linkloom.graph.moves import Blocks, Level, pack_messages
from linkloom.operators.degrees import all_pages
from linkloom.operators.reshaping import symmetrize_pairs
from linkloom.operators.skew import skew_join
from linkloom.workspace import discard, materialize, materialize_with_metrics

# Concurrent moves can cancel out, so a single sweep without improvement does not end a level.
_PATIENCE = 2


def _run_local_moves(
    level: Level, total_volume: int, depth: int, tolerance: float
) -> tuple[DataFrame, Fraction]:
    """Run local-move sweeps from singleton communities until modularity stops improving.

    Returns the best state found and its modularity gain.
    """
    metrics = [F.sum("inside"), F.sum("squares"), bool_or("could_gain")]
    state = best_state = materialize(level.start(), "zstd")
    best_scores: list[Fraction] = []
    for sweep in itertools.count():
        previous_states = [state, best_state]
        sweep_result = level.sweep(state, total_volume, (depth, sweep))
        next_state, internal_weight, squared_volume_sum, could_gain = (
            materialize_with_metrics(sweep_result, *metrics, compression="zstd")
        )
        modularity = Fraction(
            internal_weight * total_volume - int(squared_volume_sum), total_volume**2
        )
        best_scores.append(max([modularity, *best_scores[-1:]]))
        best_state, state = (
            state if modularity == best_scores[-1] else best_state
        ), next_state
        discard(*(df for df in previous_states if df is not best_state))
        has_stalled = (
            sweep > _PATIENCE
            and best_scores[-1] - best_scores[-1 - _PATIENCE] < tolerance
        )
        if has_stalled or not could_gain:
            break
    discard(state)
    return best_state, best_scores[-1] - best_scores[0]


def find_communities(adjacency: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Detect communities with the Louvain method and return (page_id, community_id).

    Each level moves nodes between communities, then contracts each community into a node of the
    next level. Sweeps and levels stop once their modularity gain falls below ``tolerance``. Sums
    are exact and random choices are hash-based, so the result is deterministic for a given graph.
    """
    pairs = materialize(neighbour_pairs(adjacency), "zstd")
    degrees = neighbour_counts(pairs).toDF("page_id", "volume")
    nodes, total_volume = materialize_with_metrics(
        degrees, F.sum("volume"), compression="zstd"
    )
    labels = nodes.selectExpr("page_id", "page_id AS label")
    if total_volume:
        blocks = Blocks.of(nodes, total_volume)
        links = symmetrize_pairs(pairs, "src", "dst").withColumn("weight", lit(1))
        level = Level(blocks, nodes, pack_messages(links, blocks.post_links))
    discard(pairs)
    for depth in itertools.count() if total_volume else ():
        with level:
            best_state, gain = _run_local_moves(level, total_volume, depth, tolerance)
            assignments = materialize(level.members(best_state), "zstd")
            parents = assignments.selectExpr("page_id AS label", "label AS parent")
            labels = skew_join(labels, parents, "label").selectExpr(
                "page_id", "parent AS label"
            )
            if gain < tolerance:
                break
            nodes = materialize(
                assignments.groupBy("label").sum("volume").toDF("page_id", "volume")
            )
            level = level.contracted(best_state, nodes)
            discard(best_state, nodes)
    communities = assign_group_ids(
        all_pages(adjacency), materialize(labels), "community"
    )
    return communities.drop("community_size")
