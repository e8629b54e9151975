"""Streaming jobs that incrementally update results from the link edit feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from linkloom.functions.dates import is_in_days, to_micros, micros_between, utc_day
from linkloom.operators.events import (
    activity_spans,
    early_links,
    invalid_events,
    label_bursts,
    latest_edits,
    adjacency_to_edits,
    to_edits,
    valid_adds,
    valid_events,
    count_adds_by_window,
)
from linkloom.operators.ranking import popularity_rank, top_n_per_group
from linkloom.operators.reshaping import union_by_name
from linkloom.operators.skew import skew_join
from linkloom.sources.tables import DELETED, AppendTable, KeyedTable, SnapshotTable
from linkloom.streaming.base import (
    EventLog,
    MonthlyTable,
    StreamJob,
    shift_days,
    touched_rows,
)


class FeedIngestStream(StreamJob):
    """Ingests deduplicated valid events by event day, quarantines invalid ones and counts both."""

    def __init__(
        self, spark: SparkSession, path: str, late_after: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, path)
        self.late_after = late_after
        self.events = EventLog(spark, self.folder("events"))
        self.quarantine = EventLog(
            spark, self.folder("quarantine"), "arrived_at", "arrival_day"
        )
        self.tallies = AppendTable(
            spark,
            self.folder("tallies"),
            "arrival_day date, row_cnt long, landed_cnt long, rejected_cnt long, copy_cnt long,"
            " late_cnt long",
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.events.land(valid_events(batch_df), batch_id)
        self.quarantine.land(invalid_events(batch_df), batch_id)
        valid_df = self.events.delivered(batch_id)
        rejected_df = self.quarantine.delivered(batch_id)
        is_late = micros_between("event_at", "arrived_at") > to_micros(self.late_after)
        flagged_dfs = [
            batch_df.select("arrived_at", lit(True).alias("is_row")),
            valid_df.select(
                "arrived_at", lit(True).alias("is_landed"), is_late.alias("is_late")
            ),
            rejected_df.select("arrived_at", lit(True).alias("is_rejected")),
        ]
        metrics = ("row", "landed", "rejected", "late")
        metrics_df = (
            union_by_name(flagged_dfs)
            .groupBy(utc_day("arrived_at").alias("arrival_day"))
            .agg(
                *(count_if(f"is_{metric}").alias(f"{metric}_cnt") for metric in metrics)
            )
            .withColumn("copy_cnt", expr("row_cnt - landed_cnt - rejected_cnt"))
        )
        self.tallies.append(metrics_df, batch_id)

    def result(self) -> DataFrame:
        metrics_df = self.tallies.read()
        agg_exprs = (F.sum(name).alias(name) for name in metrics_df.columns[1:])
        return metrics_df.groupBy("arrival_day").agg(*agg_exprs)


class TrendingStream(StreamJob):
    """Maintains the top ``n`` pages by links added in each one-day sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n: int = 10,
        slide: timedelta = timedelta(hours=6),
    ):
        super().__init__(spark, path)
        self.n = n
        self.slide = slide
        self.adds = EventLog(spark, self.folder("adds"))
        self.leaders = KeyedTable(
            spark,
            self.folder("leaders"),
            "window_start timestamp, page_id long, add_cnt long, place long",
            ["window_start", "place"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_adds(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        start_days = shift_days(self.adds.land(batch_df, batch_id), -1, 0)
        counts_df = count_adds_by_window(
            self.adds.on(shift_days(start_days, 0, 1)), timedelta(days=1), self.slide
        )
        dated_df = counts_df.withColumn("start_day", utc_day("window_start"))
        affected_df = dated_df.where(is_in_days("start_day", start_days))
        top_df = top_n_per_group(
            affected_df, ["window_start"], ["add_cnt", "page_id"], self.n
        )
        self.leaders.upsert(top_df, batch_id)

    def result(self) -> DataFrame:
        return self.leaders.read().drop("place")


class BurstStream(StreamJob):
    """Sessionizes each page's edits into bursts, split by inactivity longer than ``gap``.

    New events are merged with the stored bursts, without reprocessing old events. A late event that
    bridges two bursts merges them into one.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self.gap = gap
        self.events = EventLog(spark, self.folder("events"))
        # With last_at in the key, filters on it are pushed down to the scan and skip old files.
        self.bursts = KeyedTable(
            spark,
            self.folder("bursts"),
            "src long, first_at timestamp, last_at timestamp, add_cnt long, remove_cnt long",
            ["src", "last_at"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_events(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.events.land(batch_df, batch_id)
        new_df = self.events.delivered(batch_id)
        (min_micros,) = new_df.agg(unix_micros(F.min("event_at"))).first()
        if min_micros is None:
            return
        may_merge = col("last_at") >= timestamp_micros(
            lit(min_micros - to_micros(self.gap))
        )
        with touched_rows(self.bursts, new_df.select("src")) as stored_df:
            self.bursts.upsert(
                self._changes(stored_df.where(may_merge), new_df), batch_id
            )

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _changes(self, bursts_df: DataFrame, new_df: DataFrame) -> DataFrame:
        stored_df = bursts_df.withColumn("stored_end", col("last_at"))
        spans_df = label_bursts(
            union_by_name([stored_df, activity_spans(new_df, self.gap)]), self.gap
        )
        merged_df = spans_df.groupBy("src", col("burst_at").alias("first_at")).agg(
            F.max("last_at").alias("end"),
            F.sum("add_cnt").alias("add_cnt"),
            F.sum("remove_cnt").alias("remove_cnt"),
            collect_list("stored_end").alias("stored_ends"),
            bool_or(col("stored_end").isNull()).alias("is_changed"),
        )
        end_times = explode(array_union("stored_ends", array("end")))
        changes_df = merged_df.where("is_changed").withColumn("last_at", end_times)
        return changes_df.withColumn(DELETED, col("last_at") != col("end"))


class LeagueStream(StreamJob):
    """Ranks a league's pages by distinct in-links, using a stored crawl and subsequent edits.

    State is kept only for league pages: the latest edit of each in-link, plus a row with a null
    source to record that the page has been seen. Each batch looks up the links that it affects and
    applies the resulting deltas to the in-degrees in the stored ranking.
    """

    def __init__(self, spark: SparkSession, path: str, league: DataFrame):
        super().__init__(spark, path)
        self.listed = league.select(col("page_id").alias("dst")).distinct()
        self.links = KeyedTable(
            spark,
            self.folder("links"),
            "src long, dst long, event_at timestamp, event_id long, is_add boolean",
            keys=["src", "dst"],
            precedence=["event_at", "event_id"],
        )
        self.ranking = SnapshotTable(
            spark,
            self.folder("ranking"),
            "page_id long, in_degree long, league_rank long",
        )

    def load_crawl(self, adjacency_df: DataFrame) -> None:
        """Load the stored crawl. This is idempotent, so it is safe to repeat after a restart."""
        self._merge(
            adjacency_to_edits(adjacency_df), adjacency_df.select("page_id"), "crawl"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_edits(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self._merge(batch_df, batch_df.select("src"), batch_id)

    def result(self) -> DataFrame:
        return self.ranking.read()

    def _merge(self, edits_df: DataFrame, sources_df: DataFrame, batch_id: str) -> None:
        updates_df = skew_join(
            union_by_name([edits_df, sources_df.toDF("dst")]),
            self.listed,
            "dst",
            "left_semi",
        )
        with touched_rows(self.links, updates_df.select("src", "dst")) as before_df:
            after_df = latest_edits(union_by_name([before_df, updates_df]))
            count_dfs = [
                self.ranking.read(),
                after_df.selectExpr("dst AS page_id", "IF(is_add, 1, 0) AS in_degree"),
                before_df.selectExpr(
                    "dst AS page_id", "IF(is_add, -1, 0) AS in_degree"
                ),
            ]
            degrees_df = (
                union_by_name(count_dfs)
                .groupBy("page_id")
                .agg(F.sum("in_degree").alias("in_degree"))
            )
            # Commit the ranking first, so that a retry of this write still sees the old links.
            self.ranking.replace(popularity_rank(degrees_df), batch_id)
        self.links.upsert(latest_edits(updates_df), batch_id)


class AdoptionStream(StreamJob):
    """Tracks pages linked within a day of creation. Takes a title stream and an event stream.

    A stream-stream join needs a watermark, or it keeps both sides in state indefinitely. Instead,
    both sides are stored by date, and each batch rejoins only the creation days it can affect.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.pages = MonthlyTable(
            spark,
            self.folder("pages"),
            "page_id long, created_at timestamp, created_day date",
        )
        self.adds = EventLog(spark, self.folder("adds"))
        self.matches = KeyedTable(
            spark,
            self.folder("matches"),
            "page_id long, created_at timestamp, first_link_at timestamp, linker_cnt long",
            ["page_id"],
        )

    def prepare(self, titles_df: DataFrame, events_df: DataFrame) -> DataFrame:
        return union_by_name(
            [titles_df.select("page_id", "created_at").dropna(), valid_adds(events_df)]
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        pages_df = batch_df.where("page_id IS NOT NULL").withColumn(
            "created_day", utc_day("created_at")
        )
        page_days = self.pages.land(pages_df, batch_id)
        add_days = self.adds.land(batch_df.where("page_id IS NULL"), batch_id)
        days = sorted({*page_days, *shift_days(add_days, -1, 0)})
        adds_df = self.adds.on(shift_days(days, 0, 1))
        self.matches.upsert(
            early_links(self.pages.on(days), adds_df, timedelta(days=1)), batch_id
        )

    def result(self) -> DataFrame:
        return self.matches.read()
