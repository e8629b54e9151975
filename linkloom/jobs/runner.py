"""Run report jobs by name, individually or as a series that can resume after an interruption."""

import inspect
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import SparkSession

from linkloom import folders
from linkloom.jobs import reports

JOBS: Mapping[str, Callable[..., None]] = {
    "title_count": reports.title_count,
    "top_titles": reports.top_titles,
    "top_title_statistics": reports.top_title_statistics,
    "orphan_pages": reports.orphan_pages,
    "top_popular_links": reports.top_popular_links,
    "popularity_league": reports.popularity_league,
    "link_count": reports.link_count,
    "link_counts_merge": reports.link_counts_merge,
}

# Each lowercased option name maps to a keyword parameter. Jobs without that parameter ignore it.
OPTION_TYPES = {
    "N": int,
    "stopwords": str,
    "delimiters": str,
    "league": str,
    "quarantine": str,
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobRequest:
    """A job to run. An unknown job or invalid option raises ``ValueError`` on construction."""

    name: str
    source: str
    output: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.name not in JOBS:
            raise ValueError(
                f"unknown job {self.name!r}; choose from {', '.join(JOBS)}"
            )
        if unknown := set(self.options) - set(OPTION_TYPES):
            raise ValueError(f"unknown options: {', '.join(sorted(unknown))}")
        self.arguments()

    @classmethod
    def parse(cls, args: Sequence[str]) -> "JobRequest":
        """Build a request from ``JOB INPUT OUTPUT name=value ...``."""
        if len(args) < 3 or not all("=" in option for option in args[3:]):
            raise ValueError(
                f"expected JOB INPUT OUTPUT [name=value ...], got: {' '.join(args)}"
            )
        return cls(*args[:3], dict(option.split("=", 1) for option in args[3:]))

    def arguments(self) -> dict[str, int | str]:
        """Convert the options that this job accepts into keyword arguments."""
        parameters = inspect.signature(JOBS[self.name]).parameters
        kwargs = {}
        for option, convert in OPTION_TYPES.items():
            parameter = parameters.get(option.lower())
            if parameter and option in self.options:
                kwargs[parameter.name] = convert(self.options[option])
            elif parameter and parameter.default is parameter.empty:
                raise ValueError(f"{self.name} needs the option {option}")
        return kwargs


@dataclass(frozen=True)
class JobOutcome:
    """The result of a job. ``kept`` means it was skipped as its output was already complete."""

    name: str
    status: Literal["succeeded", "kept", "failed"]
    error: Exception | None = None

    def raise_on_failure(self) -> None:
        """Raise the error that failed the job, if any."""
        if self.error:
            raise self.error


def run_job(spark: SparkSession, request: JobRequest) -> JobOutcome:
    """Run one job. The job fails if its output folder already exists."""
    try:
        JOBS[request.name](spark, request.source, request.output, **request.arguments())
    except Exception as error:
        logger.debug("%s failed", request.name, exc_info=True)
        return JobOutcome(request.name, "failed", error)
    return JobOutcome(request.name, "succeeded")


def run_series(
    spark: SparkSession, requests: Sequence[JobRequest]
) -> Iterator[JobOutcome]:
    """Run the jobs whose output is not yet complete, yielding each outcome as it becomes available.

    A failed job does not block the remaining jobs. An incomplete output folder is renamed to a
    hidden name, which readers of the parent folder skip.
    """
    for request in requests:
        if folders.is_complete(spark, request.output):
            yield JobOutcome(request.name, "kept")
            continue
        if folders.exists(spark, request.output):
            parent, name = posixpath.split(request.output.rstrip("/"))
            backup_path = posixpath.join(
                parent, f"_{name}.unfinished-{uuid.uuid4().hex[:8]}"
            )
            logger.warning(
                "keeping the unfinished folder %s as %s", request.output, backup_path
            )
            folders.move(spark, request.output, backup_path)
        yield run_job(spark, request)
