"""Operators for the link edit feed: rows (event_id, src, dst, op, event_at, arrived_at).

Delivery is at-least-once, and duplicate events are identical in all columns. Events are ordered
by event_at, then event_id; arrival time does not affect any result.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    product,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from linkloom.functions.dates import epoch_day, to_micros, micros_between, time_bucket
from linkloom.functions.integers import trunc_div
from linkloom.operators.degrees import link_edges
from linkloom.operators.ordered import OrderedGroups
from linkloom.operators.sizing import in_tasks, estimate_task_count
from linkloom.operators.skew import find_hot_keys, skew_join


def _is_valid() -> Column:
    return expr(
        "src IS NOT NULL AND dst IS NOT NULL AND event_at IS NOT NULL"
        " AND op IS NOT NULL AND op IN ('add', 'remove')"
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Keep events with non-null src, dst and event_at whose op is exactly ``add`` or ``remove``."""
    return events.where(_is_valid())


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that fail validation."""
    return events.where(~_is_valid())


def valid_adds(events: DataFrame) -> DataFrame:
    """Return the valid events that add a link."""
    return valid_events(events).where("op = 'add'")


def collect_distinct_days(df: DataFrame, time_col: str) -> list[int]:
    """Collect a column's distinct UTC days, ascending. The date range bounds the result size."""
    days = df.select(epoch_day(time_col).alias("day")).dropna().distinct()
    return sorted(day for (day,) in days.collect())


def to_edits(events: DataFrame) -> DataFrame:
    """Convert valid events to edits (src, dst, event_at, event_id, is_add)."""
    is_add = (col("op") == "add").alias("is_add")
    return valid_events(events).select("src", "dst", "event_at", "event_id", is_add)


def adjacency_to_edits(adjacency: DataFrame) -> DataFrame:
    """Convert a crawl's links to adds with null timestamps, which sort before every event."""
    return link_edges(adjacency).withColumns(
        {
            "event_at": lit(None).cast("timestamp"),
            "event_id": lit(None).cast("long"),
            "is_add": lit(True),
        }
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each (src, dst) pair."""
    latest = F.max(struct("event_at", "event_id", "is_add")).alias("last")
    if num_tasks := estimate_task_count(edits):
        # Salt with event_id if there are hot keys, so Spark partially aggregates them in parallel.
        salt_cols = [] if find_hot_keys(edits, ["src", "dst"]) is None else ["event_id"]
        edits = in_tasks(edits, num_tasks, "src", "dst", *salt_cols)
    return edits.groupBy("src", "dst").agg(latest).select("src", "dst", "last.*")


def link_periods(adjacency: DataFrame, events: DataFrame) -> DataFrame:
    """Return each link's validity periods as (src, dst, period_no, valid_from, valid_to).

    ``valid_from`` is null for links from the crawl, and ``valid_to`` is null for open periods.
    Edits that do not change the link's state are ignored, which also removes duplicates.
    """
    edits = adjacency_to_edits(adjacency).unionByName(to_edits(events))
    is_add = col("is_add")
    changes = (
        OrderedGroups.of(edits, ["src", "dst"], ["event_at", "event_id"])
        .in_tasks(estimate_task_count(edits))
        .with_previous("was_open", "is_add")
        .where(is_add != coalesce("was_open", lit(False)))
        .with_running_sum("period_no", is_add.cast("long"))
    )
    return changes.rows.groupBy("src", "dst", "period_no").agg(
        F.max(when(is_add, col("event_at"))).alias("valid_from"),
        F.max(when(~is_add, col("event_at"))).alias("valid_to"),
    )


def periods_at(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the periods that are open after applying all edits up to and including ``as_of``."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    has_not_ended = col("valid_to").isNull() | (col("valid_to") > as_of)
    return periods.where(has_started & has_not_ended)


def links_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the links (src, dst) that were present at ``as_of``."""
    return periods_at(periods, as_of).select("src", "dst")


def survival_curve(periods: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of added links.

    Returns (age_hours, at_risk, removed_cnt, open_cnt, survival). Open periods are right-censored
    at the feed's last valid event, and periods without a start are excluded. The windows process
    one row per hour of age.
    """
    (feed_end,) = valid_events(events).agg(unix_micros(F.max("event_at"))).first()
    end = coalesce(unix_micros("valid_to"), lit(feed_end))
    age = trunc_div(end - unix_micros("valid_from"), to_micros(timedelta(hours=1)))
    by_age = periods.dropna(subset="valid_from").groupBy(age.alias("age_hours"))
    counts = by_age.agg(
        count("*").alias("periods"), count("valid_to").alias("removed_cnt")
    )
    at_risk = F.sum("periods").over(Window.orderBy(desc("age_hours")))
    survival = product(expr("1 - removed_cnt / at_risk")).over(
        Window.orderBy("age_hours")
    )
    open_cnt = expr("periods - removed_cnt AS open_cnt")
    return counts.withColumn("at_risk", at_risk).select(
        "age_hours", "at_risk", "removed_cnt", open_cnt, survival.alias("survival")
    )


def count_adds_by_window(
    adds: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Count distinct adds by sliding window and target: (window_start, page_id, add_cnt).

    Adds are pre-aggregated per slide interval, so only those counts are replicated across windows.
    """
    if length % slide:
        raise ValueError("a window's length must be a multiple of its slide")
    bucket_start = timestamp_micros(time_bucket("event_at", slide) * to_micros(slide))
    buckets = adds.groupBy(
        bucket_start.alias("slot_start"), col("dst").alias("page_id")
    ).count()
    window = F.window(
        "slot_start",
        *(f"{to_micros(duration)} microseconds" for duration in (length, slide)),
    )
    totals = buckets.groupBy(window, "page_id").agg(F.sum("count").alias("add_cnt"))
    return totals.select(
        col("window.start").alias("window_start"), "page_id", "add_cnt"
    )


def activity_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate distinct valid events into spans (src, first_at, last_at, add_cnt, remove_cnt).

    A page's events within one time bucket of length ``gap`` always belong to the same burst, so
    ``label_bursts`` receives at most one row per page and bucket regardless of event volume.
    """
    buckets = events.groupBy("src", time_bucket("event_at", gap).alias("slot"))
    return buckets.agg(
        F.min("event_at").alias("first_at"),
        F.max("event_at").alias("last_at"),
        count_if(col("op") == "add").alias("add_cnt"),
        count_if(col("op") == "remove").alias("remove_cnt"),
    ).drop("slot")


def label_bursts(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize spans into bursts, adding the burst's start as ``burst_at``. Spans may overlap."""
    window = Window.partitionBy("src").orderBy("first_at")
    active_until = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_burst = micros_between(active_until, "first_at") <= to_micros(gap)
    starts = spans.withColumn(
        "burst_at", when(is_same_burst, None).otherwise(col("first_at"))
    )
    return starts.withColumn("burst_at", F.max("burst_at").over(window))


def early_links(pages: DataFrame, adds: DataFrame, max_delay: timedelta) -> DataFrame:
    """Find pages that other pages linked to within ``max_delay`` of creation (bounds inclusive).

    Returns (page_id, created_at, first_link_at, linker_cnt). Duplicate adds have no effect.
    """
    links = adds.where("src != dst").select(
        col("dst").alias("page_id"), "src", "event_at"
    )
    return (
        skew_join(links, pages.select("page_id", "created_at").distinct(), "page_id")
        .where(
            micros_between("created_at", "event_at").between(0, to_micros(max_delay))
        )
        .groupBy("page_id", "created_at")
        .agg(
            F.min("event_at").alias("first_link_at"),
            count_distinct("src").alias("linker_cnt"),
        )
    )
