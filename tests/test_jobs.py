"""End-to-end tests for the report jobs and CLI, checking output byte for byte."""

import pytest
from pyspark.errors import PySparkException

from linkloom import read_adjacency, read_counts, read_lines, write_key_values
from linkloom.__main__ import main
from linkloom.jobs import reports
from linkloom.jobs.runner import JobRequest, run_job, run_series
from linkloom.operators.statistics import (
    statistics_rows,
    top_n_statistics,
    top_statistics_by_size,
)
from linkloom.sources.readers import read_count_runs, read_numbered_lines
from linkloom.sources.writers import write_adjacency
from tests.support import (
    collect_multiset,
    read_part_files,
    frame,
    settings,
    collect_tuples,
)

FILES = {
    "titles/a.txt": "The_History_of_Spark\nSpark_(software)\r\nHistory-of-the_Web\n",
    "titles/b.txt": "A_Web,_a_Graph\rSPARK:Graph;spark\n\nZebra",
    "stopwords.txt": "the\nof\na\n",
    "delimiters.txt": " \t,;.?!-:\n@[](){}_*/\n",
    "links.txt": "1: 2 3 3\n2: 3\n3: 1 9\n4: 2\t3\n5: 5\n6: \n7: 9\n10:\n",
    "league.txt": "1\n2\n3\n3\n4\n6\n9\n42\n07\n",
    # Synthetic input with a deliberately malformed line.
    "broken.txt": "1: 2\nnot a line\n3: 1\n",
}
REPORTS = {
    "title_count": "graph\t2\nhistory\t2\nsoftware\t1\nspark\t4\nweb\t2\nzebra\t1\n",
    "top_titles": "history\t2\nweb\t2\nspark\t4\n",
    "top_title_statistics": "Mean\t2\nSum\t8\nMin\t2\nMax\t4\nVar\t1\n",
    "orphan_pages": "4\n6\n7\n10\n",
    "top_popular_links": "2\t2\n9\t2\n3\t4\n",
    "popularity_league": "4\t0\n6\t0\n1\t2\n2\t3\n9\t3\n3\t5\n",
    "link_count": "1\t1\n2\t2\n3\t4\n4\t0\n5\t1\n6\t0\n7\t0\n9\t2\n10\t0\n",
}


@pytest.fixture
def home(tmp_path):
    (tmp_path / "titles").mkdir()
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def build_job_args(base_dir, job):
    source = base_dir / ("titles/*.txt" if "title" in job else "links.txt")
    options = [
        f"{name}={base_dir}/{name}.txt"
        for name in ("stopwords", "delimiters", "league")
    ]
    return [job, str(source), str(base_dir / "out" / job), "N=3", *options]


@pytest.mark.parametrize("job", REPORTS)
def test_job_writes_report_and_does_not_overwrite(spark, home, job):
    request = JobRequest.parse(build_job_args(home, job))
    assert run_job(spark, request).status == "succeeded"
    assert isinstance(run_job(spark, request).error, FileExistsError)
    assert read_part_files(home / "out" / job) == REPORTS[job]


def test_malformed_line_fails_job_without_partial_output(spark, home):
    source = str(home / "broken.txt")
    output = home / "out" / "orphans"
    outcome = run_job(spark, JobRequest("orphan_pages", source, str(output)))
    assert outcome.status == "failed"
    assert "not a line" in str(outcome.error) and "broken.txt" in str(outcome.error)
    assert list(home.glob("out/*")) == []

    reports.orphan_pages(spark, source, str(output), quarantine=str(home / "rejects"))
    assert read_part_files(output) == "3\n"
    rejects = spark.read.parquet(str(home / "rejects"))
    assert collect_tuples(rejects.select("line", "reason")) == [
        ("not a line", "no_colon")
    ]


@pytest.mark.parametrize(
    "words, message",
    [
        (["nonesuch", "in", "out"], "unknown job"),
        (["popularity_league", "in", "out"], "needs the option league"),
        (["top_popular_links", "in", "out", "n=3"], "unknown options: n"),
        (["top_popular_links", "in", "out", "N=many"], "many"),
        (["orphan_pages", "in"], "expected JOB INPUT OUTPUT"),
    ],
)
def test_invalid_requests_are_rejected(words, message):
    with pytest.raises(ValueError, match=message):
        JobRequest.parse(words)


def test_series_skips_completed_jobs_and_reruns_incomplete_jobs(spark, home):
    jobs = ["orphan_pages", "top_popular_links", "link_count"]
    requests = [JobRequest.parse(build_job_args(home, job)) for job in jobs]
    next(run_series(spark, requests))
    incomplete_dir = home / "out" / "top_popular_links"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0").write_text("half a report")

    statuses = [outcome.status for outcome in run_series(spark, requests)]
    assert statuses == ["kept", "succeeded", "succeeded"]
    assert all(read_part_files(home / "out" / job) == REPORTS[job] for job in jobs)
    assert [read_part_files(backup) for backup in home.glob("out/*.unfinished-*")] == [
        "half a report"
    ]


@pytest.mark.usefixtures("spark")
def test_command_line(home, data_root, capsys):
    assert main(["run", *build_job_args(home, "orphan_pages")]) == 0
    assert main(["run", *build_job_args(home, "orphan_pages")]) == 1
    paths = [str(home / "links.txt"), str(home / "top")]
    assert main(["run", "top_popular_links", "-D", "N=1", *paths]) == 0
    assert read_part_files(home / "top") == "3\t4\n"

    plan = home / "plan.txt"
    lines = [
        " ".join(build_job_args(home, job)) for job in ("orphan_pages", "link_count")
    ]
    plan.write_text("\n".join([*lines, "top_titles in out"]))
    with pytest.raises(SystemExit, match="needs the option stopwords"):
        main(["series", str(plan)])
    assert not (home / "out" / "link_count").exists()
    plan.write_text("\n".join(["# nightly", *lines]))
    assert main(["series", str(plan)]) == 0

    assert (
        main(
            ["analyze", "graph_summary", str(data_root / "sf0.001"), str(home / "sum")]
        )
        == 0
    )
    assert (home / "sum" / "_SUCCESS").exists()
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "orphan_pages: kept\nlink_count: succeeded" in stdout and "page_rank" in stdout
    )


def test_keys_round_trip_without_quoting(spark, tmp_path):
    df = frame(
        spark, [("", 1), ('"q', 2), ("a\tb", 3)], "key string, cnt long"
    ).orderBy("cnt")
    write_key_values(df, str(tmp_path / "counts"))
    assert read_part_files(tmp_path / "counts") == '\t1\n"q\t2\na\tb\t3\n'
    assert collect_multiset(
        read_counts(spark, str(tmp_path / "counts"))
    ) == collect_multiset(df)


def test_adjacency_text_round_trips(spark, tmp_path):
    df = frame(spark, [(1, [2, 2, -3]), (4, [])], "page_links")
    write_adjacency(df, str(tmp_path / "graph"))
    assert collect_multiset(
        read_adjacency(spark, str(tmp_path / "graph"))
    ) == collect_multiset(df)


def test_read_lines_accepts_file_directory_or_glob(spark, home):
    paths = ["titles/a.txt", "titles", "titles/b*"]
    assert [read_lines(spark, str(home / path)).count() for path in paths] == [3, 7, 4]


def test_run_names_match_directory_names(spark, tmp_path):
    for run in ("007", "a b+c%"):
        (tmp_path / run).mkdir()
        (tmp_path / run / "part-0").write_text("word\t1\nword\t+1\n")
    entries = sorted(collect_tuples(read_count_runs(spark, str(tmp_path))))
    assert entries == [("007", "word", 1), ("a b+c%", "word", 1)]


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    for part, numbers in enumerate(
        [range(1, 20), range(0), range(20, 900), range(900, 1_000)]
    ):
        (tmp_path / f"part-{part}").write_text(
            "".join(f"{number}\n" for number in numbers)
        )
    small_splits = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_splits):
        numbered_lines = sorted(
            collect_tuples(read_numbered_lines(spark, str(tmp_path)))
        )
    assert numbered_lines == [(number, str(number)) for number in range(1, 1_000)]


@pytest.mark.parametrize("source", ["runs", "runs/*/out*"])
def test_merge_sums_runs_with_same_basename_and_ignores_incomplete_output(
    spark, tmp_path, source
):
    for run in (
        "jan/out",
        "feb/out",
        "feb/out.unfinished-12ab",
        "feb/_a=b.unfinished-34cd",
    ):
        (tmp_path / "runs" / run).mkdir(parents=True)
        (tmp_path / "runs" / run / "part-0").write_text("7\t5\n")
    reports.link_counts_merge(spark, str(tmp_path / source), str(tmp_path / "merged"))
    assert read_part_files(tmp_path / "merged") == "7\t10\n"


@pytest.mark.parametrize("is_ansi", [True, False])
def test_large_variance_is_exact_and_bigint_overflow_raises(spark, tmp_path, is_ansi):
    counts = frame(spark, [(2 * 10**10,), (1,)], "cnt long")
    with settings(spark, {"spark.sql.ansi.enabled": is_ansi}):
        write_key_values(
            statistics_rows(top_n_statistics(counts)), str(tmp_path / "report")
        )
        assert read_part_files(tmp_path / "report").endswith(
            "Var\t35999999999600000000\n"
        )
        large_sum_df = top_n_statistics(
            frame(spark, [(2**62,)] * 2, "cnt long")
        ).select("Sum")
        for overflow_df in (top_statistics_by_size(counts, [10], "cnt"), large_sum_df):
            with pytest.raises(PySparkException, match="does not fit BIGINT"):
                overflow_df.collect()
