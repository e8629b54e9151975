"""Reference implementations for batch and streaming queries over the link event feed."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

from tests.definitions.data import (
    top_n_counts,
    reference_implementation,
    group_by_key,
    ranks,
)

HOUR = timedelta(hours=1)


@reference_implementation("src dst added_at")
def link_events_apply(data):
    latest_events = dict.fromkeys(data.old.links, ("add", None))
    latest_events |= {
        (src, dst): (op, event_at) for event_at, _, src, dst, op in data.edits
    }
    return [
        (*link, event_at)
        for link, (op, event_at) in latest_events.items()
        if op == "add"
    ]


@reference_implementation("src dst period_no valid_from valid_to")
def link_history(data):
    transitions = defaultdict(list, {link: [None] for link in data.old.links})
    for event_at, _, src, dst, op in data.edits:
        if (op == "remove") == len(transitions[src, dst]) % 2:
            transitions[src, dst].append(event_at)
    for link, timestamps in transitions.items():
        periods = zip(timestamps[::2], [*timestamps[1::2], None], strict=False)
        yield from (
            (*link, period_no, *period) for period_no, period in enumerate(periods, 1)
        )


@reference_implementation("src dst valid_from valid_to")
def links_as_of(data):
    as_of = datetime(2024, 12, 15, 12, tzinfo=UTC)
    for src, dst, _, start, end in link_history(data):
        if (start is None or start <= as_of) and (end is None or end > as_of):
            yield src, dst, start, end


@reference_implementation("age_hours at_risk removed_cnt open_cnt survival")
def link_survival(data):
    periods = [row[3:] for row in link_history(data) if row[3]]
    cutoff = data.edits[-1][0]
    flags_by_age = group_by_key(
        (((end or cutoff) - start) // HOUR, bool(end)) for start, end in periods
    )
    at_risk, survival = len(periods), 1.0
    for age, removed_flags in sorted(flags_by_age.items()):
        survival *= 1 - sum(removed_flags) / at_risk
        yield age, at_risk, sum(removed_flags), removed_flags.count(False), survival
        at_risk -= len(removed_flags)


def _members(data, known_pages=()):
    return data.leagues["main"] & {
        *known_pages,
        *(page for edit in data.edits for page in edit[2:4]),
    }


@reference_implementation("event_day page_id net_links league_rank")
def league_daily_ranks(data):
    net_links = dict.fromkeys(_members(data), 0)
    for day, edits in group_by_key(
        (edit[0].date(), edit[3:]) for edit in data.edits
    ).items():
        for dst, op in edits:
            if dst in net_links:
                net_links[dst] += 1 if op == "add" else -1
        yield from [
            (day, page, net_links[page], rank)
            for page, rank in ranks(net_links).items()
        ]


@reference_implementation("page_id in_degree league_rank")
def stream_popularity_league(data):
    link_counts = Counter(dst for _, dst, _ in link_events_apply(data))
    degrees = {page: link_counts[page] for page in _members(data, data.old.degrees)}
    return [(page, degrees[page], rank) for page, rank in ranks(degrees).items()]


@reference_implementation(
    "arrival_day row_cnt landed_cnt rejected_cnt copy_cnt late_cnt"
)
def stream_link_feed_ingest(data):
    valid_ids = {edit[1] for edit in data.edits}
    for day, rows in group_by_key(
        (row[5].date(), row) for row in data.rows["link_events"]
    ).items():
        distinct_events = set(rows)
        is_late = [
            row[5] - row[4] > HOUR for row in distinct_events if row[0] in valid_ids
        ]
        dropped_counts = len(distinct_events) - len(is_late), len(rows) - len(
            distinct_events
        )
        yield day, len(rows), len(is_late), *dropped_counts, sum(is_late)


@reference_implementation("window_start page_id add_cnt")
def stream_trending_pages(data):
    windows = group_by_key(
        (
            event_at.replace(minute=0, second=0, microsecond=0)
            - (event_at.hour % 6 + offset) * HOUR,
            dst,
        )
        for event_at, _, _, dst, op in data.edits
        for offset in (0, 6, 12, 18)
        if op == "add"
    )
    return [
        (start, *row)
        for start, pages in windows.items()
        for row in top_n_counts(Counter(pages), 10)
    ]


@reference_implementation("src first_at last_at add_cnt remove_cnt")
def stream_link_bursts(data):
    sessions = defaultdict(list)
    for event_at, _, src, _, op in data.edits:
        if not sessions[src] or event_at - sessions[src][-1][-1][0] > HOUR / 2:
            sessions[src].append([])
        sessions[src][-1].append((event_at, op))
    for src, src_sessions in sessions.items():
        for timestamps, ops in (zip(*session, strict=True) for session in src_sessions):
            yield src, timestamps[0], timestamps[-1], ops.count("add"), ops.count(
                "remove"
            )


@reference_implementation("page_id created_at first_link_at linker_cnt")
def stream_new_page_adoption(data):
    adds = group_by_key(
        (dst, (event_at, src))
        for event_at, _, src, dst, op in data.edits
        if op == "add"
    )
    for page, created_at in (
        (title.page, title.created_at) for title in data.titles if title.created_at
    ):
        end = created_at + 24 * HOUR
        if window_adds := [
            add for add in adds[page] if add[1] != page and created_at <= add[0] <= end
        ]:
            yield page, created_at, window_adds[0][0], len(
                {src for _, src in window_adds}
            )
