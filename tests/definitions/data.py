"""In-memory dataset and shared helpers for the pure-Python reference implementations."""

import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq

from linkloom.sources.collection import SCHEMAS
from tests.support import collect_tuples

DEFINITIONS = {}
WHITESPACE = "".join(map(chr, range(0x21)))


def reference_implementation(columns: str, *aliases: str):
    def register(function):
        for name in (function.__name__, *aliases):
            DEFINITIONS[name] = (columns.split(), function)
        return function

    return register


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def top_n_counts(counts, n=None):
    """Return the top ``n`` (key, count) pairs, sorted by count and then key, both descending."""
    return sorted(counts.items(), key=lambda item: item[::-1], reverse=True)[:n]


def report(counts, n=10):
    return [
        (*item, pos) for pos, item in enumerate(reversed(top_n_counts(counts, n)), 1)
    ]


def ranks(counts):
    return {
        key: sum(other < count for other in counts.values())
        for key, count in counts.items()
    }


def statistics(counts, n=10):
    top = sorted(counts, reverse=True)[:n]
    mean = sum(top) // n if sum(top) >= 0 else -(-sum(top) // n)
    variance = sum((count - mean) ** 2 for count in top + [0] * (n - len(top))) // n
    return {
        "Mean": mean,
        "Sum": sum(top),
        "Min": top[-1],
        "Max": top[0],
        "Var": variance,
    }


def blocks(values):
    ordered = tuple(sorted(values))
    return enumerate(
        (ordered[i : i + 1000] for i in range(0, len(ordered) or 1, 1000)), 1
    )


def bigint(text):
    is_valid = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_valid else None


def parse_canonical_id(entry):
    return bigint(entry) if entry and str(bigint(entry)) == entry else None


def tokens(text, delimiters):
    return re.findall(f"[^\r\n{re.escape(delimiters)}]+", text or "")


def word_of(token):
    return token.strip(WHITESPACE).lower()


def parse_line(line):
    """Parse an adjacency line into a tuple of ids, or return the rejection reason."""
    if not (line or "").strip(WHITESPACE):
        return "blank"
    if ":" not in line:
        return "no_colon"
    source, targets = line.split(":")[:2]
    ids = tuple(
        bigint(text.strip(WHITESPACE))
        for text in [source, *re.findall("[^ \t]+", targets)]
    )
    return "bad_source" if ids[0] is None else "bad_target" if None in ids else ids


def parse_saved_entries(lines, parse_key):
    split_lines = (
        (run, *line.rsplit("\t", 1)) for run, line in lines if "\t" in (line or "")
    )
    entries = ((run, parse_key(key), bigint(count)) for run, key, count in split_lines)
    return [entry for entry in entries if None not in entry]


class Crawl:
    def __init__(self, rows):
        self.rows = rows
        self.links = [
            (src, dst) for src, dsts in rows for dst in dsts or () if dst is not None
        ]
        self.sources = {src for src, _ in rows}
        self.linkers = {page: [] for page in self.sources} | group_by_key(
            map(reversed, self.links)
        )
        self.targets = {page: [] for page in self.linkers} | group_by_key(self.links)
        self.degrees = Counter(
            {page: len(linkers) for page, linkers in self.linkers.items()}
        )
        self.orphans = sorted(
            page for page, degree in self.degrees.items() if not degree
        )

    def degrees_of(self, pages):
        return {page: self.degrees[page] for page in pages if page in self.degrees}


class Data:
    def __init__(self, data_dir):
        rows = {
            name: collect_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))
            for name in SCHEMAS
        }
        self.rows = rows
        self.stop_list = Counter(
            word for (word,) in rows["stop_words"] if word is not None
        )
        self.titles = [self._title(*row[:4]) for row in rows["titles"]]
        self.word_counts = Counter(
            word for title in self.titles for word in title.words
        )
        parsed = [
            (line_id, fetched_at, parse_line(line))
            for line_id, line, fetched_at in rows["link_lines"]
        ]
        self.valid_lines = [line for line in parsed if isinstance(line[2], tuple)]
        self.old = Crawl(rows["page_links"])
        self.new = Crawl([(ids[0], ids[1:]) for _, _, ids in self.valid_lines])
        entries = group_by_key(
            (league, parse_canonical_id(entry))
            for league, entry in rows["league_lines"]
        )
        self.leagues = {
            league: set(pages) - {None} for league, pages in entries.items()
        }
        # Deduplicated valid events as (event_at, event_id, src, dst, op), in replay order.
        self.edits = sorted(
            (event_at, event_id, src, dst, op)
            for event_id, src, dst, op, event_at, _ in set(rows["link_events"])
            if op in ("add", "remove") and None not in (src, dst, event_at)
        )
        self.saved_words = parse_saved_entries(rows["saved_word_lines"], str)
        self.saved_links = parse_saved_entries(rows["saved_link_lines"], bigint)

    def _title(self, page, text, edition, created_at):
        raw_tokens = tokens(
            text, "".join(chars for (chars,) in self.rows["delimiter_lines"])
        )
        normalized_tokens = list(map(word_of, raw_tokens))
        day = created_at and created_at.date()
        return SimpleNamespace(
            page=page,
            text=text,
            edition=edition,
            created_at=created_at,
            day=day,
            month=day and day.replace(day=1),
            tokens=raw_tokens,
            pieces=normalized_tokens,
            form=" ".join(filter(None, normalized_tokens)),
            words=[word for word in normalized_tokens if word not in self.stop_list],
        )

    def word_counts_by(self, field):
        pairs = (
            (getattr(title, field), word)
            for title in self.titles
            for word in title.words
        )
        return {key: Counter(words) for key, words in group_by_key(pairs).items()}

    def pages_by_word(self):
        return group_by_key(
            (word, title.page) for title in self.titles for word in set(title.words)
        )
