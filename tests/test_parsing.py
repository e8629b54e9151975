"""Test parsing of adjacency lines, count lines and league entries. Malformed input is synthetic."""

import pytest
from pyspark.errors import PySparkException

from linkloom.operators.leagues import parse_page_ids
from linkloom.operators.parsing import parse_adjacency, parse_counts
from tests.made_up import BIGGEST, SMALLEST
from tests.support import collect_by_key, frame, settings, collect_tuples


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def make_lines_df(spark, lines):
    return frame(
        spark, [(line, line) for line in lines], "original string, line string"
    )


def test_valid_adjacency_lines(spark):
    expected = {
        " 007 : +8 -9": (7, (8, -9)),
        "1: 2:3": (1, (2,)),
        "1:2\t2  1:x": (1, (2, 2, 1)),
        "\x0c1\x01: \x022\x1f 3": (1, (2, 3)),
        **dict.fromkeys(["5: ", "5:", "5::", "5::7"], (5, ())),
    }
    assert (
        collect_by_key(parse_adjacency(make_lines_df(spark, expected)).strict())
        == expected
    )


def test_adjacency_rejection_reasons(spark):
    expected = {
        **dict.fromkeys([None, "", " \t\x01"], "blank"),
        **dict.fromkeys(["5", " "], "no_colon"),
        **dict.fromkeys([": 1", "x: 1", "1 2: 3", "٣: x"], "bad_source"),
        **dict.fromkeys(
            ["1: 2,3", "1: 4.0", "1: 2\x013", "1: \x01", "1: 2-3"], "bad_target"
        ),
    }
    assert (
        collect_by_key(
            parse_adjacency(make_lines_df(spark, expected)).rejects().drop("line")
        )
        == expected
    )


def test_ids_are_valid_only_within_bigint_range(spark):
    offsets = [0, *(sign * 10**power for power in range(20) for sign in (1, -1))]
    numbers = {bound + offset for bound in (BIGGEST, SMALLEST) for offset in offsets}
    lines = make_lines_df(spark, [f"{number}: {number:+030d}" for number in numbers])
    parsed = collect_by_key(parse_adjacency(lines).valid().drop("original"))
    assert parsed == {
        number: (number,) for number in numbers if SMALLEST <= number <= BIGGEST
    }


def test_parses_very_long_line(spark):
    line = f"1: {' '.join(map(str, range(200_000)))}"
    parsed = parse_adjacency(make_lines_df(spark, [line, f"{line} x"])).valid()
    assert collect_tuples(parsed.selectExpr("size(links)")) == [(200_000,)]


def test_strict_parsing_reports_malformed_line_despite_column_pruning(spark):
    with pytest.raises(PySparkException, match=r"bad_target.*1: 2,3"):
        parse_adjacency(make_lines_df(spark, ["1: 2", "1: 2,3"])).strict().count()


def test_count_lines_split_on_last_tab(spark):
    valid = {
        "a\tb\t3": ("a\tb", 3),
        "\t+01": ("", 1),
        '"Q \t-2': ('"Q ', -2),
        "007\t0": ("007", 0),
    }
    lines = make_lines_df(
        spark, [*valid, None, "", "5", "a\t", "a\t1 ", f"a\t{BIGGEST + 1}"]
    )
    assert collect_by_key(parse_counts(lines).valid()) == valid
    assert collect_by_key(parse_counts(lines, "long").valid()) == {"007\t0": (7, 0)}
    assert parse_counts(lines).rejects().count() == 6


def test_parse_page_ids_accepts_only_canonical_integers(spark):
    entries = make_lines_df(
        spark, ["7", "-7", "0", "07", "+7", "7 ", "7.0", "-0", "", None]
    )
    assert collect_by_key(parse_page_ids(entries, "line")) == {"7": 7, "-7": -7, "0": 0}
