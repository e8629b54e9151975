"""Analyses of graph changes, based on crawl diffs and the link event feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.merges import GraphStore, LinkStore
from linkloom.operators.crawls import link_changes, orphan_status_changes
from linkloom.operators.events import link_periods, periods_at, survival_curve
from linkloom.plans.sql import CRAWL, CURRENT_LINKS, EVENTS, GRAPH, build_query
from linkloom.sources.collection import Collection
from linkloom.sources.writers import write_table
from linkloom.workspace import scratch_path

MID_DECEMBER = datetime(2024, 12, 15, 12, tzinfo=UTC)

ADJACENCY_UPSERT_SQL = build_query(
    GRAPH,
    CRAWL,
    """
    SELECT page_id, list_sort(links) AS links,
           if(page_id IN (SELECT page_id FROM page_links), 'replaced', 'inserted') AS outcome
    FROM crawl
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY fetched_at DESC NULLS LAST, line_id DESC) = 1
    UNION ALL
    SELECT page_id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []), 'kept'
    FROM (SELECT page_id FROM page_links EXCEPT SELECT page_id FROM crawl)
    LEFT JOIN edges ON src = page_id GROUP BY page_id""",
)


def adjacency_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new raw crawl into the stored graph, replacing the links of recrawled pages."""
    collection = Collection(spark, data_dir)
    store = GraphStore(spark, scratch_path(spark, "graph"))
    store.load(collection.stored_crawl())
    store.merge_crawl(collection.table("link_lines"), delivery="new_crawl")
    return store.lists()


LINK_EVENTS_APPLY_SQL = build_query(
    GRAPH, EVENTS, CURRENT_LINKS, "SELECT * FROM current_links"
)


def link_events_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily batches of link events to the stored links, including late-arriving events."""
    collection = Collection(spark, data_dir)
    store = LinkStore(spark, scratch_path(spark, "links"))
    store.load(collection.stored_crawl())
    store.catch_up(collection.table("link_events"), merges=3)
    return store.links()


LINK_HISTORY_SQL = build_query(
    GRAPH,
    EVENTS,
    """
    turns AS (
        SELECT * FROM (SELECT src, dst, op, event_at, event_id FROM edits
                       UNION SELECT src, dst, 'add', NULL, NULL FROM edges)
        QUALIFY op <> lag(op, 1, 'remove') OVER (
            PARTITION BY src, dst ORDER BY event_at NULLS FIRST, event_id))""",
    """
    SELECT src, dst, (row_number() OVER pair + 1) // 2 AS period_no, event_at AS valid_from,
           lead(event_at) OVER pair AS valid_to
    FROM turns WINDOW pair AS (PARTITION BY src, dst ORDER BY event_at NULLS FIRST, event_id)
    QUALIFY op = 'add'""",
)


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each link's validity intervals (SCD Type 2) to support point-in-time queries."""
    collection = Collection(spark, data_dir)
    periods_df = link_periods(
        collection.stored_crawl(), collection.table("link_events")
    )
    return write_table(periods_df, scratch_path(spark, "link_history"))


def links_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = MID_DECEMBER
) -> DataFrame:
    """Return a snapshot of the graph as of ``instant`` from the stored link history."""
    return periods_at(link_history(spark, data_dir), instant).drop("period_no")


def link_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of added links, right-censoring those active at feed end."""
    collection = Collection(spark, data_dir)
    events_df = collection.table("link_events")
    return survival_curve(link_periods(collection.stored_crawl(), events_df), events_df)


CRAWL_LINK_CHANGES_SQL = build_query(
    GRAPH,
    CRAWL,
    """
    SELECT *, 'added' AS change_kind FROM (FROM crawl_edges EXCEPT FROM edges)
    UNION ALL
    SELECT *, 'removed' FROM (FROM edges EXCEPT FROM crawl_edges)
    WHERE src IN (SELECT page_id FROM crawl)""",
)


def crawl_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links added or removed between the stored crawl and the new crawl."""
    collection = Collection(spark, data_dir)
    return link_changes(collection.stored_crawl(), collection.new_crawl())


ORPHAN_CHANGES_SQL = build_query(
    GRAPH,
    CRAWL,
    """
    SELECT page_id,
           coalesce(['orphan', 'linked'][sign(was.in_degree) + 1], 'absent') AS old_status,
           coalesce(['orphan', 'linked'][sign(now.in_degree) + 1], 'absent') AS new_status
    FROM degrees AS was FULL JOIN crawl_degrees AS now USING (page_id)
    WHERE (old_status = 'orphan') <> (new_status = 'orphan')""",
)


def orphan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages whose orphan status changed between the stored crawl and the new crawl."""
    collection = Collection(spark, data_dir)
    return orphan_status_changes(collection.stored_crawl(), collection.new_crawl())
