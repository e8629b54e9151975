"""Edge list transformations shared by the graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, greatest, least, lit

from linkloom.operators.degrees import link_edges
from linkloom.operators.skew import skew_join
from linkloom.workspace import materialize


def to_undirected(links: DataFrame) -> DataFrame:
    """Orient each link so that src < dst and drop self-links. Other columns are preserved."""
    ordered = {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    return links.where("src != dst").withColumns(ordered)


def neighbour_pairs(adjacency: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as (src, dst) with src < dst, excluding self-links."""
    return to_undirected(link_edges(adjacency)).distinct()


def join_endpoint_values(links: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` to both endpoints of each link as ``src_*`` and ``dst_*`` columns.

    The first column of ``values`` is the join key and must be unique. Links with an unmatched
    endpoint are dropped.
    """
    for endpoint in ("src", "dst"):
        renamed = values.toDF(
            endpoint, *(f"{endpoint}_{name}" for name in values.columns[1:])
        )
        links = skew_join(links, renamed, endpoint)
    return links


def neighbour_counts(pairs: DataFrame) -> DataFrame:
    """Return (page_id, degree) for each page in the output of ``neighbour_pairs``."""
    endpoints = pairs.select(explode(array("src", "dst")).alias("page_id"))
    return endpoints.groupBy("page_id").agg(count("*").alias("degree"))


def weighted_pairs(adjacency: DataFrame) -> DataFrame:
    """Return ``neighbour_pairs`` with a ``weight`` normalized by the degrees of both endpoints.

    Normalization prevents hubs from dominating the contributions of other neighbours.
    """
    pairs = materialize(neighbour_pairs(adjacency))
    joined = join_endpoint_values(pairs, materialize(neighbour_counts(pairs)))
    return joined.selectExpr(
        "src", "dst", "1 / sqrt(src_degree) / sqrt(dst_degree) AS weight"
    )


def assign_group_ids(pages: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Assign each page ``<name>_id`` (the smallest page id with its label) and ``<name>_size``.

    ``labels`` has rows (page_id, label). An unlabelled page forms a singleton group.
    """
    group_id, size = f"{name}_id", f"{name}_size"
    groups = labels.groupBy("label").agg(
        F.min("page_id").alias(group_id), count("*").alias(size)
    )
    return pages.join(skew_join(labels, groups, "label"), "page_id", "left").select(
        "page_id",
        coalesce(group_id, "page_id").alias(group_id),
        coalesce(size, lit(1)).alias(size),
    )
