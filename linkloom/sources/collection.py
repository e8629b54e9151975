"""A page collection: a directory with one Parquet table per input dataset."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators.leagues import parse_page_ids
from linkloom.operators.parsing import parse_adjacency
from linkloom.operators.words import Tokenizer, collect_delimiters
from linkloom.sources.readers import repartition_small_input
from linkloom.sources.writers import write_keys
from linkloom.workspace import materialize, scratch_path

MAIN_LEAGUE = "main"

SCHEMAS = {
    "titles": "page_id long, title string, edition string, created_at timestamp, topic string",
    "documents": "doc_id long, text string",
    "stop_words": "word string",
    "delimiter_lines": "chars string",
    "page_links": "page_id long, links array<long>",
    "link_lines": "line_id long, line string, fetched_at timestamp",
    "link_events": (
        "event_id long, src long, dst long, op string, event_at timestamp, arrived_at timestamp"
    ),
    "league_lines": "league string, entry string",
    "saved_word_lines": "run_name string, line string",
    "saved_link_lines": "run_name string, line string",
}


@dataclass(frozen=True)
class Collection:
    """Accessor for the tables declared in ``SCHEMAS``, stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        path = posixpath.join(self.folder, f"{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def titles(self) -> DataFrame:
        """Read the titles, one row per page, repartitioned for tokenization if needed."""
        return repartition_small_input(self.table("titles"))

    def documents(self) -> DataFrame:
        """Read the multi-line documents, repartitioned for tokenization if needed."""
        return repartition_small_input(self.table("documents"))

    def stored_crawl(self) -> DataFrame:
        """Read the earlier, already parsed crawl as (page_id, links). Page IDs may repeat."""
        return self.table("page_links")

    def new_crawl(self) -> DataFrame:
        """Parse the latest crawl's valid lines into (line_id, fetched_at, page_id, links)."""
        return parse_adjacency(self.table("link_lines")).valid()

    def delimiters(self) -> str:
        """Return the delimiter characters used to tokenize titles."""
        return collect_delimiters(self.table("delimiter_lines"), "chars")

    def tokenizer(self) -> Tokenizer:
        """Build a title tokenizer from the collection's delimiters and stop words."""
        return Tokenizer(self.delimiters(), self.table("stop_words"))

    def leagues(self) -> DataFrame:
        """Return (league, page_id) for each league entry that is a valid page ID."""
        return parse_page_ids(self.table("league_lines"))

    def league(self, name: str = MAIN_LEAGUE) -> DataFrame:
        """Return the ``page_id`` of each valid entry in the given league.

        The result is materialized. Otherwise Spark would estimate its size as that of all leagues
        combined and shuffle the other side of any join.
        """
        return materialize(
            self.leagues().where(col("league") == name).select("page_id")
        )

    def export_titles(self) -> str:
        """Write the titles as text and return the output directory."""
        return self._export(self.table("titles").select("title").dropna())

    def export_word_rules(self) -> dict[str, str]:
        """Write the stop words and delimiters as text and return their paths as job options."""
        return {
            "stopwords": self._export(self.table("stop_words").dropna()),
            "delimiters": self._export(self.table("delimiter_lines")),
        }

    def export_crawl(self) -> str:
        """Write the raw lines of the latest crawl as text and return the output directory."""
        return self._export(self.table("link_lines").select("line"))

    def export_league(self, name: str = MAIN_LEAGUE) -> str:
        """Write the raw entries of the given league as text and return the output directory."""
        lines = self.table("league_lines").where(col("league") == name)
        return self._export(lines.select("entry"))

    def export_runs(self, table_name: str) -> str:
        """Write a table of saved lines as text, partitioned by run, and return the base path."""
        path = scratch_path(self.spark, table_name)
        self.table(table_name).write.partitionBy("run_name").text(path)
        return path

    def _export(self, lines: DataFrame) -> str:
        path = scratch_path(self.spark, "export")
        write_keys(lines, path)
        return path
