"""Graph algorithms on the stored crawl."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import cohesion, components, paths, scores
from linkloom.graph.cocitation import most_co_cited
from linkloom.graph.communities import find_communities
from linkloom.plans.sql import GRAPH, build_query
from linkloom.sources.collection import Collection


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of each page."""
    return scores.page_rank_scores(Collection(spark, data_dir).stored_crawl())


def league_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank with the main league as the seed set."""
    collection = Collection(spark, data_dir)
    return scores.page_rank_scores(collection.stored_crawl(), collection.league())


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    return scores.hub_and_authority_scores(Collection(spark, data_dir).stored_crawl())


def link_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.weak_components(Collection(spark, data_dir).stored_crawl())


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and their bow-tie regions relative to the largest."""
    return components.strong_components_and_bow_tie(
        Collection(spark, data_dir).stored_crawl()
    )


def league_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance, in hops, from the main league to each page."""
    collection = Collection(spark, data_dir)
    return paths.distances_from(collection.stored_crawl(), collection.league())


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that would become orphans if orphans were removed iteratively."""
    return paths.peel_orphans(Collection(spark, data_dir).stored_crawl())


def page_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number in the k-core decomposition of the graph."""
    return cohesion.core_numbers(Collection(spark, data_dir).stored_crawl())


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of pages that link mostly to each other."""
    return find_communities(Collection(spark, data_dir).stored_crawl())


CO_CITED_PAGES_SQL = build_query(
    GRAPH,
    """
    SELECT a.dst AS page_id, b.dst AS related_id, count(*) AS shared_cnt,
           row_number() OVER (PARTITION BY a.dst ORDER BY shared_cnt DESC, b.dst DESC) AS place
    FROM arcs AS a JOIN arcs AS b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY a.dst, b.dst HAVING shared_cnt >= 2 QUALIFY place <= 10""",
)


def co_cited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top 10 related pages by co-citation count."""
    return most_co_cited(Collection(spark, data_dir).stored_crawl())


PAGE_TRIANGLES_SQL = build_query(
    GRAPH,
    """
    ties AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM arcs),
    ends AS (SELECT unnest([a, b]) AS id FROM ties),
    corners AS (
        SELECT unnest([x.a, x.b, y.b]) AS id
        FROM ties AS x JOIN ties AS y ON x.b = y.a JOIN ties AS z ON z.a = x.a AND z.b = y.b)""",
    """
    SELECT *, if(neighbour_cnt < 2, 0, 2 * triangle_cnt / (neighbour_cnt * (neighbour_cnt - 1)))
                  AS clustering
    FROM (SELECT page_id, (SELECT count(*) FROM ends WHERE id = page_id) AS neighbour_cnt,
                 (SELECT count(*) FROM corners WHERE id = page_id) AS triangle_cnt
          FROM nodes)""",
)


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return cohesion.triangle_counts(Collection(spark, data_dir).stored_crawl())
