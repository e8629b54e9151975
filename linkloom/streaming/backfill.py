"""Backfill a streaming job from stored tables, one batch of files at a time."""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom import folders
from linkloom.streaming.base import StreamJob
from linkloom.workspace import scratch_path

DELIVERIES = 3


class Backlog:
    """A table's unmodified rows, staged as files to be moved into a stream's input directory."""

    def __init__(
        self,
        df: DataFrame,
        open_stream: Callable[[SparkSession, str], DataFrame],
        file_format: str = "parquet",
        num_batches: int = DELIVERIES,
    ):
        self._spark = df.sparkSession
        self._inbox, staging_dir = (
            scratch_path(self._spark, name) for name in ("inbox", "backlog")
        )
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.format(file_format).option("maxRecordsPerFile", rows_per_file).save(
            staging_dir
        )
        self._files = folders.glob_paths(
            self._spark, posixpath.join(staging_dir, "part-*")
        )
        self._files_per_delivery = math.ceil(len(self._files) / num_batches)
        folders.make_dirs(self._spark, self._inbox)
        self.stream = open_stream(self._spark, self._inbox)

    @property
    def is_waiting(self) -> bool:
        """Whether any staged files are still pending."""
        return bool(self._files)

    def deliver(self) -> None:
        """Move the next batch of files, if any, into the input directory."""
        for file in self._files[: self._files_per_delivery]:
            folders.move(
                self._spark, file, posixpath.join(self._inbox, posixpath.basename(file))
            )
        del self._files[: self._files_per_delivery]


def backfill(job: StreamJob, *backlogs: Backlog) -> DataFrame:
    """Run ``job`` over the backlogs and return its result.

    The job stops after each batch of files and resumes from its checkpoint for the next, just as
    it does in scheduled runs.
    """
    while any(backlog.is_waiting for backlog in backlogs):
        for backlog in backlogs:
            backlog.deliver()
        job.catch_up(*(backlog.stream for backlog in backlogs))
    return job.result()
