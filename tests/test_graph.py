"""Test graph algorithms against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from linkloom.graph.cocitation import find_candidate_pairs, most_co_cited
from linkloom.graph.cohesion import core_numbers
from linkloom.graph.communities import find_communities
from linkloom.graph.components import strong_components_and_bow_tie, weak_components
from linkloom.graph.paths import distances_from, estimate_reach, peel_orphans
from linkloom.graph.scores import hub_and_authority_scores, page_rank_scores
from linkloom.plans import graph as plans
from linkloom.sources.collection import Collection
from tests.brute_force import Graph, shortest_distances
from tests.made_up import BIGGEST, edge_case_graph
from tests.support import collect_by_key, frame, shuffled_bytes, collect_tuples

EDGE_CASE_GRAPH = edge_case_graph()
EDGELESS_GRAPH = [(1, None), (2, [2]), (3, [None])]
LEAGUE = {5, 6, 101, 200, BIGGEST, 4242}


@pytest.fixture(params=[EDGE_CASE_GRAPH, EDGELESS_GRAPH], ids=["awkward", "linkless"])
def small(request, spark, as_if_large):
    return frame(spark, request.param, "page_links"), Graph(request.param)


@pytest.fixture
def league(spark):
    return frame(spark, [(page,) for page in [*LEAGUE, 5]], "page_id long")


@pytest.fixture(scope="module")
def sample(data_root):
    data_dir = str(data_root / "sf0.001")
    return data_dir, Graph.of_collection(data_dir)


def close_to(expected):
    return pytest.approx(expected, rel=1e-9, abs=0)


def test_page_rank(small):
    adjacency, graph = small
    scores = collect_by_key(page_rank_scores(adjacency, iterations=7))
    assert scores == close_to(graph.page_rank(graph.pages, iterations=7))


def test_personalized_page_rank(small, league):
    adjacency, graph = small
    members = LEAGUE & graph.pages
    scores = collect_by_key(page_rank_scores(adjacency, league, iterations=3))
    assert scores == close_to(graph.page_rank(members, iterations=3) if members else {})


def test_hubs_and_authorities(small):
    adjacency, graph = small
    scores = hub_and_authority_scores(adjacency, iterations=3)
    hubs, authorities = graph.hits(iterations=3)
    assert collect_by_key(scores.drop("authority")) == close_to(hubs)
    assert collect_by_key(scores.drop("hub")) == close_to(authorities)


def test_scores_on_sample_collection(spark, sample):
    data_dir, graph = sample
    members = {
        page for (page,) in collect_tuples(Collection(spark, data_dir).league())
    } & graph.pages
    assert collect_by_key(plans.page_rank(spark, data_dir)) == close_to(
        graph.page_rank(graph.pages)
    )
    assert collect_by_key(plans.league_page_rank(spark, data_dir)) == close_to(
        graph.page_rank(members)
    )
    assert collect_by_key(
        plans.hubs_and_authorities(spark, data_dir).drop("hub")
    ) == close_to(graph.hits()[1])


def test_weak_components(small):
    adjacency, graph = small
    assert collect_by_key(weak_components(adjacency)) == graph.islands()


def test_long_chain_is_single_weak_component(spark):
    chain = frame(spark, [(page, [page + 1]) for page in range(2_000)], "page_links")
    assert set(collect_by_key(weak_components(chain)).values()) == {(0, 2_001)}


def test_strong_components(small):
    adjacency, graph = small
    assert (
        collect_by_key(strong_components_and_bow_tie(adjacency))
        == graph.strong_components()
    )


def test_bow_tie_core_can_exclude_highest_degree_page(spark):
    star = [(1, [9]), (2, [9]), (3, [9]), (9, [4, 5, 20])]
    equal_cycles = [(20, [21]), (21, [20, 30]), (30, [31]), (31, [30, 40])]
    components = collect_by_key(
        strong_components_and_bow_tie(frame(spark, star + equal_cycles, "page_links"))
    )
    assert components == Graph(star + equal_cycles).strong_components()
    assert components[31] == (30, 2, "core")


def test_distances(small, league):
    adjacency, graph = small
    assert collect_by_key(distances_from(adjacency, league)) == graph.nearest_members(
        LEAGUE
    )


def test_orphan_cascade(small):
    adjacency, graph = small
    assert collect_by_key(peel_orphans(adjacency)) == graph.orphan_waves()


def test_core_numbers(small):
    adjacency, graph = small
    assert collect_by_key(core_numbers(adjacency)) == graph.core_numbers()


def test_core_numbers_with_multiple_passes(spark):
    cliques = [range(500, 504), range(510, 517), range(520, 533)]
    rows = [(a, [b]) for clique in cliques for a, b in combinations(clique, 2)]
    rows += [(500, [510, 520]), (540, list(range(520, 528))), (541, [540, 542])]
    cores = core_numbers(frame(spark, rows, "page_links"), radix=4)
    assert collect_by_key(cores) == Graph(rows).core_numbers()


@pytest.mark.parametrize(
    "analysis, definition",
    [
        (plans.link_islands, Graph.islands),
        (plans.strong_components, Graph.strong_components),
        (plans.orphan_cascade, Graph.orphan_waves),
        (plans.page_core_numbers, Graph.core_numbers),
    ],
)
def test_graph_structure_on_sample_collection(spark, sample, analysis, definition):
    data_dir, graph = sample
    assert collect_by_key(analysis(spark, data_dir)) == definition(graph)


def test_reach_estimate_is_exact_on_small_graph(small):
    adjacency, graph = small
    exact = {
        page: len(shortest_distances(page, graph.linkers, limit=3))
        for page in graph.pages
    }
    assert collect_by_key(estimate_reach(adjacency, lg_registers=12)) == exact


@pytest.mark.usefixtures("as_if_large")
def test_communities_match_planted_cliques_regardless_of_order_and_partitioning(spark):
    cliques = [
        (a, [b])
        for base in (0, 10, 20)
        for a, b in combinations(range(base, base + 8), 2)
    ]
    rows = [*cliques, (0, [10, 10, None]), (10, [20]), (98, [98]), (99, None)]
    expected = {
        page: page // 10 * 10 if page < 30 else page for page in Graph(rows).pages
    }
    adjacency = frame(spark, rows[::-1] + rows[:5], "page_links").repartition(3)
    assert collect_by_key(find_communities(adjacency)) == expected


def test_sample_communities_meet_min_modularity_and_are_deterministic(spark, sample):
    data_dir, graph = sample
    communities = collect_by_key(plans.link_communities(spark, data_dir))
    assert graph.modularity(communities) >= 0.25
    repartitioned_df = Collection(spark, data_dir).stored_crawl().repartition(5)
    assert collect_by_key(find_communities(repartitioned_df)) == communities


@pytest.mark.parametrize("long_list", [0, 5, 1_000])
def test_co_citation_is_independent_of_long_list_threshold(spark, long_list):
    rng = random.Random(long_list)
    identical_lists = [(source, list(range(500, 530))) for source in (900, 901, 902)]
    random_lists = [
        (src, rng.sample(range(500, 540), rng.randrange(9))) for src in range(700, 730)
    ]
    rows = EDGE_CASE_GRAPH + identical_lists + random_lists
    pair_counts = Counter(
        pair
        for targets in Graph(rows).targets.values()
        for pair in permutations(targets, 2)
    )
    expected = set()
    for page in Graph(rows).pages:
        ranked = sorted(
            (n, b) for (a, b), n in pair_counts.items() if a == page and n > 1
        )[::-1]
        expected |= {(page, b, n, rank) for rank, (n, b) in enumerate(ranked[:3], 1)}
    result_df = most_co_cited(
        frame(spark, rows, "page_links"), n=3, long_list=long_list
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


@pytest.mark.parametrize("lists, pages", [(24, 500), (150, 200)])
def test_co_citation_with_many_overlapping_long_lists(spark, lists, pages):
    rng = random.Random(0)
    rows = [(-1 - i, rng.sample(range(pages), pages // 3)) for i in range(lists)]
    predecessors, expected = Graph(rows).linkers, []
    for page in range(pages):
        counts = [
            (len(predecessors[page] & predecessors[b]), b)
            for b in range(pages)
            if b != page
        ]
        top_ranked = enumerate(sorted(counts, reverse=True)[:10], 1)
        expected += [(page, other, n, rank) for rank, (n, other) in top_ranked if n > 1]
    result_df = most_co_cited(frame(spark, rows, "page_links"), long_list=8)
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_overlapping_long_lists_produce_few_candidate_pairs(spark):
    rng, num_pages = random.Random(0), 4_000
    rows = [
        (src, page)
        for src in range(24)
        for page in rng.sample(range(num_pages), num_pages // 3)
    ]
    pairs = find_candidate_pairs(frame(spark, rows, "src long, page_id long"), 11)
    assert pairs.count() < 60 * num_pages


@pytest.mark.parametrize(
    "algorithm, definition",
    [
        (peel_orphans, Graph.orphan_waves),
        (core_numbers, Graph.core_numbers),
        (strong_components_and_bow_tie, Graph.strong_components),
    ],
)
def test_long_chains_and_cycles_avoid_one_iteration_per_link(
    spark, algorithm, definition
):
    rng, length = random.Random(0), 2_000
    random_graph = [(page, rng.sample(range(length), 4)) for page in range(length)]
    chain = [(10_000 + i, [10_001 + i if i < length else 5]) for i in range(length + 1)]
    cycle = [(20_000 + i, [20_000 + (i + 1) % length]) for i in range(length)]
    bidirectional_chain = [
        (30_000 + i, [29_999 + i, 30_001 + i]) for i in range(length)
    ]
    rows = [*random_graph, *chain, *cycle, *bidirectional_chain, (6, [30_000])]
    actual = {}
    adjacency = frame(spark, rows, "page_links")
    bytes_written = shuffled_bytes(
        spark, lambda: actual.update(collect_by_key(algorithm(adjacency)))
    )
    assert actual == definition(Graph(rows))
    # With one iteration per chain link, each would shuffle several bytes per link in the graph.
    assert 0 < bytes_written < len(Graph(rows).links) * length


def test_distances_on_sample_collection(spark, sample):
    data_dir, graph = sample
    members = {page for (page,) in collect_tuples(Collection(spark, data_dir).league())}
    assert collect_by_key(
        plans.league_link_distance(spark, data_dir)
    ) == graph.nearest_members(members)


def test_communities_grow_while_modularity_improves(spark):
    cycle = [(page, [(page + 1) % 2_000]) for page in range(2_000)]
    communities = collect_by_key(find_communities(frame(spark, cycle, "page_links")))
    assert Graph(cycle).modularity(communities) > 0.94
