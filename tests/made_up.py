"""Synthetic test data. The malformed lines and unusual characters are intentional."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from linkloom.sources.collection import SCHEMAS
from tests.support import to_arrow_table

BIGGEST, SMALLEST = 2**63 - 1, -(2**63)
HUB = 1
START = datetime(2024, 11, 29, tzinfo=UTC)

Adjacency = list[tuple[int, list[int | None] | None]]


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def edge_case_graph(seed: int = 0, num_pages: int = 40) -> Adjacency:
    """Generate a random graph with a hub and index pages, plus cycles, a chain and edge-case rows."""
    rng = random.Random(seed)
    random_rows = [
        (
            src,
            [
                rng.choice([HUB, *rng.sample(range(num_pages), 2)])
                for _ in range(rng.randrange(5))
            ],
        )
        for src in range(num_pages)
    ]
    index_pages = [
        (page, rng.sample(range(num_pages), num_pages * 3 // 4)) for page in (2, 3, 100)
    ]
    edge_cases = [
        (101, None),
        (102, []),
        (103, [None]),
        (104, [104]),
        (105, [5, None, 5, 105, 106]),
        (BIGGEST, [SMALLEST, HUB]),
        (SMALLEST, [BIGGEST, BIGGEST - 1]),
        (-7, [-3]),
    ]
    chain = [(page, [page + 1]) for page in range(200, 204)] + [(204, [300])]
    cycles = [
        (300, [301]),
        (301, [302]),
        (302, [300, 310]),
        (310, [311]),
        (311, [310]),
        (4, [310]),
    ]
    return [*random_rows, *random_rows[:3], *index_pages, *edge_cases, *chain, *cycles]


def _titles(rng: random.Random) -> list[tuple]:
    words = ["Spark"] * 6 + [
        "web",
        "Web",
        "graph",
        "The",
        "of",
        "Éa",
        "Éa",
        "жук",
        "ニト",
        "z",
    ]
    texts = [
        rng.choice("_ ,^").join(rng.choices(words, k=rng.randrange(1, 6)))
        for _ in range(36)
    ]
    texts += [None, "", "__,", "the of", "\x01", "\x01a\x02 \x1f", "a b", "x\r\ny\rz\n"]
    texts += ['"q" it\'s', "😀 ￮", "tab\there", "p^q]r\\s&&t-u", "aXbxc", "long " * 300]
    ids = [*range(40), 100, 101, 102, 105, 106, 200, 999, -7, BIGGEST, SMALLEST]
    timestamps = [
        None,
        timestamp_at(days=-70),
        timestamp_at(days=2, microseconds=-1),
        timestamp_at(days=2),
        timestamp_at(days=35),
    ]
    timestamps += [timestamp_at(hours=hour) for hour in range(0, 48, 6)]
    editions = ["aa", "aa", "AA", "", None]
    topics = ["arts", "sport", None]
    random_rows = [
        (page, text, rng.choice(editions), rng.choice(timestamps), rng.choice(topics))
        for page, text in zip(ids, rng.sample(texts, len(texts)), strict=True)
    ]
    duplicate_titles = ["Sparkling_of the😀s, water", "sparkling OF  the😀s water"] * 6
    misspelled = ["sparkling of th😀s waters", "wafer ater watre 2water Xwater wat"]
    similar_titles = enumerate([*duplicate_titles, *misspelled], 299)
    return random_rows + [
        (page, text, None, timestamp_at(), None) for page, text in similar_titles
    ]


def _link_lines(rng: random.Random) -> list[tuple]:
    lines = [
        f"{page}: {' '.join(str(target) for target in links or [] if target is not None)}"
        for page, links in edge_case_graph(seed=1)[5:]
    ]
    lines += [
        " 007 : +8 -9",
        "7: 2:3",
        "5:",
        "5::7",
        "\x0c6:\t\x011\x1f 2",
        f"8: {'0' * 30}9",
    ]
    lines += ["400: 101", "106:", "401: 400", "402:"]
    lines += [None, "", " \t", "5", "x: 1", ": 1", "1: 2,3", "1: 4.0", "1: 2 3", "1: ٣"]
    lines += [
        f"{BIGGEST + 1}: 1",
        f"1: {SMALLEST - 1}",
        "1: 2 \x0c 3",
        "1 2: 3",
        "1: -",
        "1: 2-3",
    ]
    return [
        (line_no, line, rng.choice([None, timestamp_at(), timestamp_at(days=1)]))
        for line_no, line in enumerate(lines)
    ]


def edge_case_events(rng: random.Random, count: int = 200) -> list[tuple]:
    """Generate shuffled link events on a 30-minute grid, with a hot key, ties, invalid rows and duplicates."""
    events = []
    for event_id in rng.sample(range(10 * count), count):
        src, dst = rng.choice([(2, HUB), (rng.randrange(4), rng.randrange(40))])
        event_at = timestamp_at(
            minutes=30 * rng.randrange(150), microseconds=rng.choice([0, 0, 0, 1])
        )
        delay = rng.choice([-1, 5, 3600, 3601, 200_000])
        event = [event_id, src, dst, rng.choice(["add", "add", "remove"]), event_at]
        if rng.random() < 0.1:
            event[rng.randrange(1, 5)] = None
        events.append((*event, event_at + timedelta(seconds=delay)))
    events += [
        (-1, 777, 777, "add", timestamp_at(), timestamp_at()),
        (-2, 5, 888, "ADD", timestamp_at(), timestamp_at()),
    ]
    events += rng.sample(events, count // 5) + events[:1] * 20
    return rng.sample(events, len(events))


def _saved_run_lines(keys: list[str], rng: random.Random) -> list[tuple]:
    runs = ["run_a", "run_a", "007", "b c+%2F=/:", "_x", ""]
    counts = ["1", "+1", "007", "0", "-4", "12", "3000000000"]
    lines = [f"{rng.choice(keys)}\t{rng.choice(counts)}" for _ in range(90)]
    lines += [
        None,
        "",
        "7",
        "7\t",
        "7\t1 ",
        "7\t1.0",
        "7\t1\t2",
        "7\t٣",
        f"7\t{BIGGEST + 1}",
    ]
    return [(rng.choice(runs), line) for line in lines] + [("bad", "nothing valid")]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    entries = [
        str(page)
        for page in [*range(14), 1, 101, 106, 777, 888, 999, -7, BIGGEST, 4242]
    ]
    entries += [None, "", "020", "+21", "22 ", "23.0", "-0", "# note", str(BIGGEST + 1)]
    small_leagues = [
        (f"league_{i % 9}", str(rng.choice([HUB, i, i + 1]))) for i in range(40)
    ]
    return {
        "titles": _titles(rng),
        "documents": [
            (1, None),
            (2, "The cat,\r\nthe \x01 CAT"),
            (3, "a cat"),
            (4, "a cat"),
        ],
        "stop_words": [
            (word,) for word in ["the", "of", "of", None, "Web", "z ", "unused"]
        ],
        "delimiter_lines": [(" ,_",), ("^]\\&&-X",), ("",), ("、😈",)],
        "page_links": edge_case_graph(),
        "link_lines": _link_lines(rng),
        "link_events": edge_case_events(rng),
        "league_lines": [("main", entry) for entry in entries]
        + small_leagues
        + [("Main", "nobody")],
        "saved_word_lines": _saved_run_lines(
            ["spark", "Spark", "", "a\tb", '"q', "the", "😀", "￮"], rng
        ),
        "saved_link_lines": _saved_run_lines(
            ["7", "007", "+7", "-7", "x", " 7", str(BIGGEST), "0"], rng
        ),
    }


def write_collection(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write a collection as Parquet files. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(tables.get(name, []), name), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
