"""Infer page topics by label propagation over the link graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct

from linkloom.graph.links import weighted_pairs
from linkloom.graph.messaging import Router, settle
from linkloom.operators.degrees import all_pages
from linkloom.operators.reshaping import symmetrize_pairs
from linkloom.operators.skew import skew_join
from linkloom.workspace import materialize


def _propagate_to_unlabelled(links: DataFrame, assigned: DataFrame) -> DataFrame:
    """Propagate topics from the ``assigned`` pages until every reachable page has one."""
    assigned_ids = assigned.selectExpr("page_id AS dst")
    remaining_links = materialize(skew_join(links, assigned_ids, "dst", "left_anti"))
    frontier = assigned.join(
        remaining_links.selectExpr("src AS page_id").distinct(), "page_id"
    )
    agg_exprs = [
        expr(
            "max_by(inferred_topic, (is_own, weight, inferred_topic)) AS inferred_topic"
        ),
        expr("NOT bool_or(is_own) AS is_active"),
    ]
    initial_state = frontier.withColumn("is_active", lit(True))
    reached = settle(
        remaining_links,
        initial_state,
        lambda grouped: grouped.agg(*agg_exprs),
        is_final="true",
    )
    return assigned.unionByName(reached).distinct()


def propagate_topics(
    adjacency: DataFrame, labelled: DataFrame, hops: int = 3
) -> DataFrame:
    """Propagate (page_id, topic) labels and return (page_id, is_training, predicted_topic).

    Labelled pages keep their topic. Every other page gets the highest-weighted topic within
    ``hops`` links. A page with no labelled page in that range inherits the topic of the already
    assigned neighbour with the highest link weight. Only unreachable pages stay null.
    """
    seeds = labelled.select("page_id", "topic", lit(1.0).alias("score"))
    links = symmetrize_pairs(weighted_pairs(adjacency), "src", "dst")
    links_to_unlabelled = skew_join(
        links, seeds.selectExpr("page_id AS dst"), "dst", "left_anti"
    )
    inferred = seeds.limit(0)
    with Router(materialize(links_to_unlabelled)) as router:
        for _ in range(hops):
            messages = router.send(seeds.unionByName(inferred)).groupBy(
                "page_id", "topic"
            )
            inferred = messages.agg(expr("sum(score * weight) AS score"))
        best_topic = max_by("topic", struct("score", "topic")).alias("inferred_topic")
        assigned = materialize(inferred.groupBy("page_id").agg(best_topic))
    assigned = _propagate_to_unlabelled(router.links, assigned)
    return (
        all_pages(adjacency)
        .join(seeds, "page_id", "left")
        .join(assigned, "page_id", "left")
        .select(
            "page_id",
            col("topic").isNotNull().alias("is_training"),
            coalesce("topic", "inferred_topic").alias("predicted_topic"),
        )
    )
