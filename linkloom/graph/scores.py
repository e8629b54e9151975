"""PageRank and HITS scores, computed over distinct links with self-links excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from linkloom.graph.blocks import BlockGraph
from linkloom.graph.messaging import STEPS_PER_SAVE, Router
from linkloom.operators.degrees import all_pages, distinct_links
from linkloom.operators.skew import skew_join
from linkloom.workspace import discard, materialize, materialize_with_metrics


def _restart_weights(masses: Sequence[float]) -> list[float]:
    """Return each iteration's restart weight per seed page, which restores the total mass to 1.

    ``masses[k]`` is the mass remaining after k steps if every seed page starts with 1.
    """
    weights: list[float] = []
    for step in range(len(masses)):
        propagated_mass = sum(
            weight * masses[step - i] for i, weight in enumerate(weights)
        )
        weights.append((1 - propagated_mass) / masses[0])
    return weights


def page_rank_scores(
    adjacency: DataFrame,
    league: DataFrame | None = None,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank as (page_id, score), personalized to the members of ``league`` if given.

    The random walk starts at the seed pages (the league members, or else all pages) and restarts
    there with probability 1 - ``damping`` or on reaching a dangling page. An empty league yields
    no rows.

    Every restart repeats the same walk, so only one walk is computed. The score is the sum of its
    steps, with step k weighted by the restart weight from k iterations earlier.
    """
    pages = all_pages(adjacency)
    initial = pages.withColumn("walk", lit(1.0))
    if league is not None:
        seeds = league.selectExpr("page_id", "1D AS walk").distinct()
        initial = pages.join(seeds, "page_id", "left").fillna({"walk": 0.0})
    initial, seed_count = materialize_with_metrics(
        initial.withColumnRenamed("page_id", "id"), F.sum("walk")
    )
    if not seed_count:
        return initial.toDF("page_id", "score").limit(0)

    links, link_count = materialize_with_metrics(distinct_links(adjacency), count("*"))
    link_weights = links.groupBy("src").agg((damping / count("*")).alias("weight"))
    with BlockGraph(
        skew_join(links, link_weights, "src"), initial, link_count
    ) as graph:
        vectors = [graph.load(initial.withColumn("vector", array("walk")))]
        masses = [seed_count]
        for _ in range(iterations):
            vector, mass = materialize_with_metrics(
                graph.step(vectors[-1]), F.sum("total")
            )
            vectors.append(vector)
            masses.append(mass)
        weighted_sums = graph.unload(vectors, _restart_weights(masses)[::-1])
        scores = materialize(
            weighted_sums.selectExpr("id AS page_id", "vector[0] AS score")
        )
    discard(initial, links, *vectors)
    return scores


def hub_and_authority_scores(adjacency: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute HITS scores as (page_id, hub, authority).

    Each score column sums to 1, or is all 0 if there are no links. Scaling commutes with summation,
    so scores are only normalized when they are materialized.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    pages = all_pages(adjacency)
    scores = pages.withColumn("score", lit(1.0))
    checkpoints = []
    with (
        Router(materialize(distinct_links(adjacency))) as forward,
        Router(forward.links.toDF("dst", "src")) as backward,
    ):
        for step, router in enumerate([forward, backward] * iterations, 1):
            scores = (
                router.send(scores)
                .groupBy("page_id")
                .agg(F.sum("score").alias("score"))
            )
            if step % STEPS_PER_SAVE == 0 or step >= 2 * iterations - 1:
                materialized, total = materialize_with_metrics(scores, F.sum("score"))
                scores = materialized.withColumn("score", col("score") / lit(total))
                checkpoints.append(scores)
    *_, authorities, hubs = checkpoints
    return (
        pages.join(hubs.toDF("page_id", "hub"), "page_id", "left")
        .join(authorities.toDF("page_id", "authority"), "page_id", "left")
        .fillna(0.0, ["hub", "authority"])
    )
