"""Parquet tables that are updated through atomic, idempotent batch commits.

Each batch is identified by a ``delivery`` ID and adds a commit directory, which becomes visible
once Spark writes its success marker. That gives the three properties that merges and streams need:
an interrupted write leaves the previous version readable, replaying a batch is a no-op, and write
cost scales with the batch rather than the table. A table supports one writer at a time, and files
are never overwritten or deleted.
"""

import posixpath
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, substring_index
from pyspark.sql.types import StructType

from linkloom import folders
from linkloom.operators.sizing import in_tasks, estimate_task_count
from linkloom.operators.skew import skew_join

DELETED = "is_deleted"
# Each run of this many commits is compacted into one, so reads open O(log n) directories.
MERGE_FAN_IN = 16

_DELIVERY_NAME = r"[A-Za-z0-9_.-]+"
_COMMIT_NAME = re.compile(rf"commit=(\d+)-(\d+)-({_DELIVERY_NAME})?-[0-9a-f]+")


@dataclass(frozen=True)
class _Commit:
    """A commit directory that covers table versions ``first`` through ``last``."""

    path: str
    first: int
    last: int
    delivery: str | None


class StoredTable:
    """Base class for commit-based Parquet tables. ``schema`` is a DDL string."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._combine(self._live_commits())

    def has(self, delivery: str) -> bool:
        """Return whether the batch with ID ``delivery`` has been committed."""
        return bool(self._commits_of(delivery))

    def delivered(self, delivery: str) -> DataFrame:
        """Return the rows written by one batch, so that a restarted job can resume from them."""
        return self._combine(self._commits_of(delivery))

    def _attempts(self) -> list[_Commit]:
        """List all commits from their directory names, including failed writes, newest first."""
        attempts = []
        for commit_dir in folders.glob_paths(
            self.spark, posixpath.join(self.path, "commit=*")
        ):
            last, first, delivery = _COMMIT_NAME.fullmatch(
                posixpath.basename(commit_dir)
            ).groups()
            attempts.append(_Commit(commit_dir, int(first), int(last), delivery))
        return sorted(attempts, key=lambda commit: (-commit.last, commit.first))

    def _commits_of(self, delivery: str) -> list[_Commit]:
        matching = (
            commit for commit in self._attempts() if commit.delivery == delivery
        )
        return [
            commit
            for commit in matching
            if folders.is_complete(self.spark, commit.path)
        ]

    def _live_commits(self) -> list[_Commit]:
        """List the completed commits that have not been superseded, newest first."""
        live: list[_Commit] = []
        for commit in self._attempts():
            is_superseded = bool(live) and commit.last >= live[-1].first
            if not is_superseded and folders.is_complete(self.spark, commit.path):
                live.append(commit)
        return live

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType(list(self._schema)).add("commit", "string")
        if not commits:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(commit.path for commit in commits))

    def _combine(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._scan(commits).select(*self._schema.names)

    def _write(self, df: DataFrame, first: int, last: int, delivery: str = "") -> None:
        dir_name = f"commit={last:010d}-{first}-{delivery}-{uuid.uuid4().hex[:12]}"
        df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        writer = df.write.options(**folders.SUCCESS_MARKER_OPTIONS).partitionBy(
            *self._partition_by
        )
        writer.parquet(posixpath.join(self.path, dir_name))

    def _apply(self, df: DataFrame, delivery: str, replaces_all: bool = False) -> bool:
        if not re.fullmatch(_DELIVERY_NAME, delivery):
            raise ValueError(
                f"a delivery name must match {_DELIVERY_NAME}: {delivery!r}"
            )
        if self.has(delivery):
            return False
        version = max((commit.last for commit in self._live_commits()), default=0) + 1
        self._write(df, 1 if replaces_all else version, version, delivery)
        if not replaces_all:
            self._merge_runs_ending_at(version)
        return True

    def _merge_runs_ending_at(self, version: int) -> None:
        span = 1
        while version % (span * MERGE_FAN_IN) == 0:
            span *= MERGE_FAN_IN
        if span > 1:
            commits = [
                commit
                for commit in self._live_commits()
                if commit.first > version - span
            ]
            self._write(self._combine(commits), commits[-1].first, version)


class AppendTable(StoredTable):
    """An append-only table."""

    def append(self, df: DataFrame, delivery: str) -> bool:
        """Append the rows. Return False if the batch was already committed."""
        return self._apply(df, delivery)


class SnapshotTable(StoredTable):
    """A table whose contents are fully replaced by each batch."""

    def replace(self, df: DataFrame, delivery: str) -> bool:
        """Replace the table's contents. Return False if the batch was already committed."""
        return self._apply(df, delivery, replaces_all=True)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Each batch stores only the keys it changes.

    The row with the highest ``precedence`` values is kept, with ties going to the latest commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        super().__init__(spark, path, f"{schema}, {DELETED} boolean")
        self._keys = keys
        self._precedence = precedence

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        return super().read().where(~col(DELETED)).drop(DELETED)

    def read_among(self, keys: DataFrame) -> DataFrame:
        """Like ``read``, but filtered to rows that match ``keys`` on some or all key columns."""
        versions_df = skew_join(
            self._scan(self._live_commits()), keys, keys.columns, "left_semi"
        )
        return self._winners(versions_df).where(~col(DELETED)).drop(DELETED)

    def upsert(self, df: DataFrame, delivery: str) -> bool:
        """Upsert one row per key; a row with ``is_deleted`` set to true deletes its key.

        Return False if the batch was already committed.
        """
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        return self._apply(df, delivery)

    def _combine(self, commits: Sequence[_Commit]) -> DataFrame:
        if len(commits) < 2:
            return super()._combine(commits)
        versions_df = self._scan(commits)
        return self._winners(
            in_tasks(versions_df, estimate_task_count(versions_df), *self._keys)
        )

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        commit_version = substring_index("commit", "-", 1).cast("long")
        order = (
            struct(*self._precedence, commit_version)
            if self._precedence
            else commit_version
        )
        value_cols = [name for name in self._schema.names if name not in self._keys]
        agg_exprs = (max_by(name, "_order").alias(name) for name in value_cols)
        df = versions_df.withColumn("_order", order)
        return df.groupBy(*self._keys).agg(*agg_exprs).select(*self._schema.names)
