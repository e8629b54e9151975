"""Reference implementations for queries over the old and new crawls and the leagues."""

from collections import Counter
from itertools import combinations

from tests.brute_force import Graph
from tests.definitions.data import (
    top_n_counts,
    blocks,
    parse_canonical_id,
    reference_implementation,
    group_by_key,
    parse_line,
    ranks,
    report,
    statistics,
)


@reference_implementation("page_id")
def zero_in_degree(data):
    return zip(data.old.orphans)


@reference_implementation("page_id", "stream_orphan_pages")
def orphan_pages(data):
    return zip(data.new.orphans)


@reference_implementation("page_id in_degree")
def in_degree(data):
    return data.old.degrees.items()


@reference_implementation("page_id in_degree")
def link_count(data):
    return data.new.degrees.items()


@reference_implementation("page_id in_degree is_top")
def stream_link_count(data):
    top_pages = top_n_counts(data.new.degrees, 10)
    return [(*row, row in top_pages) for row in link_count(data)]


@reference_implementation("page_id in_degree")
def top_n(data):
    return top_n_counts(data.old.degrees, 10)


@reference_implementation("page_id in_degree pos")
def top_popular_links(data):
    return report(data.new.degrees)


@reference_implementation("page_id league_rank pos")
def popularity_league(data):
    return report(ranks(data.new.degrees_of(data.leagues["main"])), None)


@reference_implementation("job pos line")
def all_reports_run(data):
    reports = {
        "title_count": sorted(data.word_counts.items()),
        "top_titles": report(data.word_counts, 100),
        "top_title_statistics": statistics(data.word_counts.values(), 100).items(),
        "orphan_pages": orphan_pages(data),
        "top_popular_links": report(data.new.degrees, 100),
        "popularity_league": popularity_league(data),
    }
    for job, rows in reports.items():
        yield from (
            (job, pos, "\t".join(map(str, row[:2]))) for pos, row in enumerate(rows, 1)
        )


@reference_implementation("text")
def read_lines(data):
    return [(line or "",) for _, line, _ in data.rows["link_lines"]]


@reference_implementation("page_id links")
def read_adjacency(data):
    return data.new.rows


@reference_implementation("page_id")
def read_lookup(data):
    pages = (parse_canonical_id(entry) for _, entry in data.rows["league_lines"])
    return [(page,) for page in pages if page is not None]


@reference_implementation("text")
def write_key_values(data):
    return [(f"{page}\t{degree}",) for page, degree in in_degree(data)]


@reference_implementation("text")
def write_keys(data):
    return zip(map(str, data.old.orphans))


@reference_implementation("page_id w")
def link_weights(data):
    return [(src, 0) for src, _ in data.old.rows] + [
        (dst, 1) for _, dst in data.old.links
    ]


@reference_implementation("page_id in_degree")
def restrict_to_league(data):
    return data.old.degrees_of(set().union(*data.leagues.values())).items()


@reference_implementation("page_id league_rank")
def popularity_rank(data):
    return ranks(dict(restrict_to_league(data))).items()


@reference_implementation("line_id page_id links")
def adjacency_load(data):
    return [(line_id, ids[0], ids[1:]) for line_id, _, ids in data.valid_lines]


@reference_implementation("line_id line reason")
def link_line_rejects(data):
    parsed = (
        (line_id, line, parse_line(line))
        for line_id, line, _ in data.rows["link_lines"]
    )
    return [row for row in parsed if isinstance(row[2], str)]


@reference_implementation("src dst")
def link_edges(data):
    return data.old.links


@reference_implementation("page_id in_degree league_rank")
def page_popularity_rank(data):
    return [
        (page, data.old.degrees[page], rank)
        for page, rank in ranks(data.old.degrees).items()
    ]


@reference_implementation(
    "page_id in_degree out_degree self_links linker_cnt target_cnt"
)
def page_link_profile(data):
    for page in data.old.degrees:
        neighbour_lists = data.old.linkers[page], data.old.targets[page]
        distinct_counts = (
            len(set(neighbours) - {page}) for neighbours in neighbour_lists
        )
        yield page, *map(len, neighbour_lists), neighbour_lists[0].count(
            page
        ), *distinct_counts


@reference_implementation(
    "page_cnt link_cnt distinct_links self_links orphan_cnt target_only_cnt isolated_cnt"
    " max_in_degree max_out_degree"
)
def graph_summary(data):
    pages, in_degs, out_degs, self_links, *_ = zip(
        *page_link_profile(data), strict=True
    )
    totals = len(pages), sum(in_degs), len(set(data.old.links)), sum(self_links)
    isolated = list(zip(in_degs, out_degs, strict=True)).count((0, 0))
    yield *totals, in_degs.count(0), len(pages) - len(data.old.sources), isolated, max(
        in_degs
    ), max(out_degs)


@reference_implementation("in_degree page_cnt pages_at_least link_share")
def in_degree_distribution(data):
    for degree, page_count in Counter(data.old.degrees.values()).items():
        tail_degrees = [other for other in data.old.degrees.values() if other >= degree]
        yield degree, page_count, len(tail_degrees), sum(tail_degrees) / len(
            data.old.links
        )


@reference_implementation("n stat value")
def top_link_statistics(data):
    sizes = (10, 100, 1_000, 10_000)
    return [
        (n, *row)
        for n in sizes
        for row in statistics(data.old.degrees.values(), n).items()
    ]


@reference_implementation("page_id in_degree linker_cnt is_listed")
def wanted_pages(data):
    listed_pages = {title.page for title in data.titles}
    for page in data.old.degrees.keys() - data.old.sources:
        yield page, data.old.degrees[page], len(
            set(data.old.linkers[page])
        ), page in listed_pages


@reference_implementation("page_id in_degree")
def dead_end_pages(data):
    pages = (page for page in data.old.sources if set(data.old.targets[page]) <= {page})
    return data.old.degrees_of(pages).items()


@reference_implementation("page_id block_no sources")
def backlink_lists(data):
    return [
        (page, *block)
        for page, sources in data.old.linkers.items()
        for block in blocks(sources)
    ]


@reference_implementation("page_a page_b a_to_b b_to_a")
def mutual_links(data):
    counts = Counter(data.old.links)
    return [
        (a, b, n, counts[b, a])
        for (a, b), n in counts.items()
        if a < b and counts[b, a]
    ]


@reference_implementation("league entry copies page_id status")
def league_entry_audit(data):
    entry_counts = Counter(
        (league, entry or "") for league, entry in data.rows["league_lines"]
    )
    for (league, entry), count in entry_counts.items():
        page = parse_canonical_id(entry)
        status = "member" if page in data.old.degrees else "absent"
        yield league, entry, count, page, "not_canonical" if page is None else status


@reference_implementation("league page_id in_degree league_rank")
def all_league_ranks(data):
    for league, pages in data.leagues.items():
        degrees = data.old.degrees_of(pages)
        yield from (
            (league, page, degrees[page], rank) for page, rank in ranks(degrees).items()
        )


@reference_implementation("league page_id old_rank new_rank rank_change")
def league_rank_movement(data):
    for league, pages in data.leagues.items():
        old, new = (ranks(crawl.degrees_of(pages)) for crawl in (data.old, data.new))
        for page in old | new:
            rank_change = new[page] - old[page] if page in old and page in new else None
            yield league, page, old.get(page), new.get(page), rank_change


@reference_implementation("league member_cnt inside_links inbound_links outbound_links")
def league_link_balance(data):
    for league, pages in data.leagues.items():
        if members := data.old.degrees_of(pages):
            counts = Counter(
                (src in members, dst in members) for src, dst in data.old.links
            )
            yield league, len(members), counts[True, True], counts[False, True], counts[
                True, False
            ]


@reference_implementation("page_id in_degree")
def link_counts_merge(data):
    counts_by_page = group_by_key(entry[1:] for entry in set(data.saved_links))
    return [(page, sum(counts)) for page, counts in counts_by_page.items()]


@reference_implementation("page_id links outcome")
def adjacency_upsert(data):
    adjacency = {page: (data.old.targets[page], "kept") for page in data.old.sources}
    for _, _, ids in sorted(
        data.valid_lines, key=lambda line: (bool(line[1]), line[1], line[0])
    ):
        adjacency[ids[0]] = ids[1:], (
            "replaced" if ids[0] in data.old.sources else "inserted"
        )
    return [
        (page, tuple(sorted(links)), outcome)
        for page, (links, outcome) in adjacency.items()
    ]


@reference_implementation("src dst change_kind")
def crawl_link_changes(data):
    old_links = set(data.old.links)
    new_links = set(data.new.links)
    changed_links = (
        link for link in old_links ^ new_links if link[0] in data.new.sources
    )
    return [
        (*link, "added" if link in new_links else "removed") for link in changed_links
    ]


@reference_implementation("page_id old_status new_status")
def orphan_changes(data):
    statuses = {None: "absent", 0: "orphan"}
    for page in set(data.old.orphans) ^ set(data.new.orphans):
        yield page, *(
            statuses.get(crawl.degrees.get(page), "linked")
            for crawl in (data.old, data.new)
        )


@reference_implementation("page_id related_id shared_cnt place")
def co_cited_pages(data):
    graph = Graph(data.old.rows)
    for page, linkers in graph.linkers.items():
        counts = Counter(
            other for src in linkers for other in graph.targets[src] - {page}
        )
        yield from (
            (page, *row, rank)
            for rank, row in enumerate(top_n_counts(counts, 10), 1)
            if row[1] > 1
        )


@reference_implementation("page_id neighbour_cnt triangle_cnt clustering")
def page_triangles(data):
    adjacency = Graph(data.old.rows).neighbours
    for page, neighbours in adjacency.items():
        is_triangle = [b in adjacency[a] for a, b in combinations(neighbours, 2)]
        yield page, len(neighbours), sum(is_triangle), sum(is_triangle) / (
            len(is_triangle) or 1
        )
