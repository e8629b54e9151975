"""CLI entry point: run ``python -m linkloom`` or pass this file to ``spark-submit``."""

import argparse
import inspect
import shlex
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from linkloom import workspace
from linkloom.folders import require_absent
from linkloom.jobs.runner import JOBS, JobOutcome, JobRequest, run_job, run_series
from linkloom.plans import analyses
from linkloom.session import build_session
from linkloom.sources.writers import write_table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Title and link analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run one report job from text files to a new folder"
    )
    run_parser.add_argument("job", choices=JOBS)
    run_parser.add_argument("input", help="a text file, a folder or a glob")
    run_parser.add_argument("output", help="a folder that does not exist yet")
    run_parser.add_argument(
        "options", nargs="*", metavar="name=value", help="options of the job"
    )
    run_parser.add_argument(
        "-D",
        action="append",
        default=[],
        metavar="name=value",
        help="an option, in Hadoop's style",
    )
    run_parser.set_defaults(command=_run_command)

    series_parser = subparsers.add_parser(
        "series", help="run several jobs, keeping those already complete"
    )
    series_parser.add_argument(
        "plan", type=Path, help="a file of lines: JOB INPUT OUTPUT name=value ..."
    )
    series_parser.set_defaults(command=_series_command)

    analyze_parser = subparsers.add_parser(
        "analyze", help="save one analysis of a collection as Parquet"
    )
    analyze_parser.add_argument("analysis", choices=analyses(), metavar="analysis")
    analyze_parser.add_argument(
        "collection", help="the folder of the collection's tables"
    )
    analyze_parser.add_argument("output", help="a folder that does not exist yet")
    analyze_parser.set_defaults(command=_analyze_command)

    subparsers.add_parser("list", help="describe all jobs and analyses").set_defaults(
        command=_list_command
    )
    return parser


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    spark = build_session()
    try:
        yield spark
    finally:
        workspace.clear(spark)


def _parse_job_requests(arg_lists: Iterable[Sequence[str]]) -> list[JobRequest]:
    """Parse and validate all requests before any job writes output."""
    try:
        return [JobRequest.parse(job_args) for job_args in arg_lists if job_args]
    except ValueError as error:
        raise SystemExit(f"linkloom: {error}") from error


def _report_outcomes(outcomes: Iterable[JobOutcome]) -> int:
    exit_code = 0
    for outcome in outcomes:
        print(f"{outcome.name}: {outcome.status}")
        if outcome.error:
            print(outcome.error, file=sys.stderr)
            exit_code = 1
    return exit_code


def _run_command(arguments: argparse.Namespace) -> int:
    options = [*arguments.D, *arguments.options]
    (request,) = _parse_job_requests(
        [[arguments.job, arguments.input, arguments.output, *options]]
    )
    with _spark_session() as spark:
        return _report_outcomes([run_job(spark, request)])


def _series_command(arguments: argparse.Namespace) -> int:
    lines = arguments.plan.read_text(encoding="utf-8").splitlines()
    requests = _parse_job_requests(shlex.split(line, comments=True) for line in lines)
    with _spark_session() as spark:
        return _report_outcomes(run_series(spark, requests))


def _analyze_command(arguments: argparse.Namespace) -> int:
    with _spark_session() as spark:
        require_absent(spark, arguments.output)
        write_table(
            analyses()[arguments.analysis](spark, arguments.collection),
            arguments.output,
        )
    return 0


def _list_command(arguments: argparse.Namespace) -> int:
    lines = []
    for heading, registry in (("Jobs", JOBS), ("Analyses", analyses())):
        lines.append(f"{heading}:\n")
        for name, function in registry.items():
            summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
            lines.append(f"  {name:<26}{summary}\n")
    sys.stdout.write("".join(lines))
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 only if everything succeeded."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


if __name__ == "__main__":
    sys.exit(main())
