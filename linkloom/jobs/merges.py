"""Tables that are updated incrementally from batches of titles, crawls and link edits.

Each batch is identified by its ``delivery`` name. Merges are idempotent: a batch that is replayed,
or retried after an interruption, is applied only once.
"""

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    xxhash64,
)

from linkloom.functions.arrays import or_empty
from linkloom.functions.dates import epoch_day, within_days
from linkloom.functions.integers import overflow_safe_sum
from linkloom.operators.crawls import latest_adjacency_lists
from linkloom.operators.events import (
    invalid_events,
    latest_edits,
    adjacency_to_edits,
    to_edits,
)
from linkloom.operators.parsing import parse_adjacency, parse_counts
from linkloom.operators.skew import skew_join
from linkloom.operators.words import Tokenizer, count_words
from linkloom.sources.collection import SCHEMAS
from linkloom.sources.readers import handle_malformed_lines
from linkloom.sources.tables import DELETED, AppendTable, KeyedTable, SnapshotTable
from linkloom.sources.writers import write_table

INITIAL_LOAD = "initial"


def ingest_adjacency(
    link_lines: DataFrame, output: str, quarantine: str | None = None
) -> DataFrame:
    """Write raw crawl lines as a typed table (line_id, page_id, links) and return it.

    Malformed lines are written to ``quarantine`` with their line_id, or fail the load if it is unset.
    """
    graph = handle_malformed_lines(
        parse_adjacency(link_lines.select("line_id", "line")), quarantine
    )
    return write_table(graph, output)


class WordCountStore:
    """Word counts initialized from saved runs and incremented by each batch of titles."""

    def __init__(self, spark: SparkSession, path: str):
        self.counts = KeyedTable(
            spark,
            posixpath.join(path, "counts"),
            "word string, saved_cnt long, added_cnt long, cnt long",
            keys=["word"],
        )
        self.quarantine = AppendTable(
            spark,
            posixpath.join(path, "quarantine"),
            f"{SCHEMAS['saved_word_lines']}, reason string",
        )

    def load_saved(self, saved_lines: DataFrame, delivery: str = INITIAL_LOAD) -> None:
        """Load (run_name, line) rows, deduplicating entries per run. Words are not normalized."""
        valid, rejected = parse_counts(saved_lines).sorted_out()
        self.quarantine.append(rejected, delivery)
        entries = valid.distinct().groupBy(col("key").alias("word"))
        self._increase(
            "saved_cnt", entries.agg(overflow_safe_sum(col("cnt"))), delivery
        )

    def add_titles(
        self, titles: DataFrame, tokenizer: Tokenizer, delivery: str
    ) -> None:
        """Upsert word counts from ``titles``, incrementing the counts of existing words."""
        self._increase(
            "added_cnt", count_words(tokenizer.occurrences(titles)), delivery
        )

    def _increase(self, column: str, counts: DataFrame, delivery: str) -> None:
        joined = (
            counts.toDF("word", "gain")
            .join(self.counts.read(), "word", "left")
            .fillna(0)
        )
        incremented = {name: col(name) + col("gain") for name in (column, "cnt")}
        self.counts.upsert(joined.withColumns(incremented), delivery)


class GraphStore:
    """Adjacency lists in which each crawl replaces the lists of the pages that it fetched.

    A crawl covers most pages, so it rewrites the whole table. A list that spans multiple rows is
    stored and merged as separate rows; only ``lists`` concatenates them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.graph = SnapshotTable(
            spark,
            posixpath.join(path, "graph"),
            f"{SCHEMAS['page_links']}, outcome string",
        )
        self.quarantine = AppendTable(
            spark,
            posixpath.join(path, "quarantine"),
            f"{SCHEMAS['link_lines']}, reason string",
        )

    def load(self, adjacency: DataFrame) -> None:
        """Initialize the table from a parsed crawl."""
        cleaned = {"links": array_compact(or_empty("links")), "outcome": lit("kept")}
        self.graph.replace(adjacency.withColumns(cleaned), INITIAL_LOAD)

    def merge_crawl(self, link_lines: DataFrame, delivery: str) -> None:
        """Upsert each fetched page's list from its latest valid line, even if the list is empty."""
        crawl, rejected = parse_adjacency(link_lines).sorted_out()
        self.quarantine.append(rejected, delivery)
        stored = self.graph.read()
        existing = stored.select("page_id", lit("replaced").alias("outcome")).distinct()
        fetched = (
            latest_adjacency_lists(crawl)
            .join(existing, "page_id", "left")
            .fillna({"outcome": "inserted"})
        )
        unfetched = skew_join(
            stored, crawl.select("page_id").distinct(), "page_id", "left_anti"
        )
        unchanged = unfetched.withColumn("outcome", lit("kept"))
        self.graph.replace(fetched.unionByName(unchanged), delivery)

    def lists(self) -> DataFrame:
        """Return one row (page_id, links, outcome) per page, with links in ascending order."""
        rows = self.graph.read()
        all_links = flatten(collect_list("links")).alias("links")
        unchanged = (
            rows.where("outcome = 'kept'").groupBy("page_id", "outcome").agg(all_links)
        )
        pages = rows.where("outcome != 'kept'").unionByName(unchanged)
        return pages.withColumn("links", sort_array("links"))


class LinkStore:
    """Links keyed by (src, dst), where the latest edit determines each link's state.

    A removed link leaves a tombstone with its removal time. A late-arriving older add therefore
    cannot restore it, and a batch can be applied without reading the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            posixpath.join(path, "links"),
            "src long, dst long, event_at timestamp, event_id long",
            keys=["src", "dst"],
            precedence=["event_at", "event_id"],
        )
        self.quarantine = KeyedTable(
            spark,
            posixpath.join(path, "quarantine"),
            SCHEMAS["link_events"],
            keys=["event_id"],
        )

    def load(self, adjacency: DataFrame) -> None:
        """Initialize the table from the links of a parsed crawl."""
        self._merge(adjacency_to_edits(adjacency), INITIAL_LOAD)

    def apply(self, events: DataFrame, delivery: str) -> None:
        """Insert, update and delete links from one batch of events."""
        self.quarantine.upsert(invalid_events(events).distinct(), delivery)
        self._merge(to_edits(events), delivery)

    def catch_up(self, events: DataFrame, merges: int) -> None:
        """Backfill events in at most ``merges`` batches of whole arrival days, oldest first.

        A batch's name is derived from its events, so it is skipped only if an identical batch was
        already applied.
        """
        daily_stats = events.groupBy(epoch_day("arrived_at").alias("day")).agg(
            count("*"), F.sum(xxhash64("event_id").cast("decimal(20,0)"))
        )
        summaries = sorted(daily_stats.collect())
        days_per_batch = max(1, math.ceil(len(summaries) / merges))
        for start in range(0, len(summaries), days_per_batch):
            days, counts, checksums = zip(
                *summaries[start : start + days_per_batch], strict=True
            )
            first_day = days[0]
            last_day = days[-1]
            checksum = sum(map(int, checksums)) % 2**64
            delivery = f"days_{first_day}_{last_day}_rows_{sum(counts)}_{checksum:016x}"
            self.apply(
                events.where(within_days("arrived_at", first_day, last_day)), delivery
            )

    def links(self) -> DataFrame:
        """Return the current links (src, dst, added_at); ``added_at`` is null if never edited."""
        return self.table.read().select("src", "dst", col("event_at").alias("added_at"))

    def _merge(self, edits: DataFrame, delivery: str) -> None:
        self.table.upsert(
            latest_edits(edits).withColumn(DELETED, ~col("is_add")), delivery
        )
