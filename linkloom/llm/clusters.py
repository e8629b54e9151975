"""Build near-duplicate clusters from verified links."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from linkloom.operators.skew import skew_join
from linkloom.workspace import materialize


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each (``left``, ``right``) pair with a task-local union-find.

    ``roots`` maps each item to the lowest index in its component. Tasks emit only this mapping, so
    the output is at most one link per item, regardless of how many pairs were linked.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        endpoint_roots = roots[left], roots[right]
        parents = roots.copy()
        np.minimum.at(parents, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(parents, roots := parents[parents]):
            parents = roots
    return roots


def with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's ``label`` from (node, label) rows, defaulting to the node's own id."""
    joined = skew_join(nodes, labels.toDF("node", "label"), "node", "left")
    return joined.withColumn("label", coalesce("label", "node"))


def assign_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` per label, to (node, first_id) rows."""
    labelled = materialize(with_labels(nodes, labels))
    component_ids = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(labelled, component_ids, "label")
