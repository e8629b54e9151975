"""Brute-force reference implementations of the graph metrics, for graphs that fit in memory."""

from collections import Counter, deque

import pyarrow.parquet as pq

from tests.made_up import Adjacency
from tests.support import collect_tuples


def shortest_distances(
    start: int, adjacency: dict[int, set[int]], limit: int | None = None
) -> dict[int, int]:
    distances, queue = {start: 0}, deque([start])
    while queue and distances[queue[0]] != limit:
        page = queue.popleft()
        for neighbour in adjacency[page]:
            if neighbour not in distances:
                distances[neighbour] = distances[page] + 1
                queue.append(neighbour)
    return distances


class Graph:
    def __init__(self, adjacency: Adjacency):
        edges = {
            (src, dst)
            for src, links in adjacency
            for dst in links or []
            if dst is not None
        }
        self.pages = {page for page, _ in adjacency} | {dst for _, dst in edges}
        self.looping = {src for src, dst in edges if src == dst}
        self.links = {(src, dst) for src, dst in edges if src != dst}
        self.targets = {page: set() for page in self.pages}
        self.linkers = {page: set() for page in self.pages}
        for src, dst in self.links:
            self.targets[src].add(dst)
            self.linkers[dst].add(src)
        self.neighbours = {
            page: self.targets[page] | self.linkers[page] for page in self.pages
        }

    @classmethod
    def of_collection(cls, data_dir: str) -> "Graph":
        return cls(collect_tuples(pq.read_table(f"{data_dir}/page_links.parquet")))

    def page_rank(self, seeds: set[int], iterations: int = 20) -> dict[int, float]:
        teleport_prob = {page: (page in seeds) / len(seeds) for page in self.pages}
        scores = teleport_prob
        for _ in range(iterations):
            dangling_mass = sum(
                scores[page] for page in self.pages if not self.targets[page]
            )
            scores = {
                page: (0.15 + 0.85 * dangling_mass) * teleport_prob[page]
                + 0.85
                * sum(
                    scores[src] / len(self.targets[src]) for src in self.linkers[page]
                )
                for page in self.pages
            }
        return scores

    def hits(self, iterations: int = 10) -> tuple[dict[int, float], dict[int, float]]:
        def propagate_scores(scores, neighbours):
            sums = {
                page: sum(scores[other] for other in neighbours[page])
                for page in self.pages
            }
            total = sum(sums.values()) or 1
            return {page: value / total for page, value in sums.items()}

        hubs = dict.fromkeys(self.pages, 1.0)
        for _ in range(iterations):
            authorities = propagate_scores(hubs, self.linkers)
            hubs = propagate_scores(authorities, self.targets)
        return hubs, authorities

    def _partition(self, find_component) -> dict[int, tuple[int, int]]:
        components = {}
        for page in self.pages:
            if page not in components:
                members = find_component(page)
                components.update(dict.fromkeys(members, (min(members), len(members))))
        return components

    def islands(self) -> dict[int, tuple[int, int]]:
        return self._partition(lambda page: shortest_distances(page, self.neighbours))

    def strong_components(self) -> dict[int, tuple[int, int, str]]:
        components = self._partition(
            lambda page: shortest_distances(page, self.targets).keys()
            & shortest_distances(page, self.linkers).keys()
        )
        core, _ = max(components.values(), key=lambda component: component[::-1])
        ancestors = shortest_distances(core, self.linkers)
        descendants = shortest_distances(core, self.targets)
        regions = {(True, True): "core", (True, False): "in", (False, True): "out"}
        return {
            page: (
                *components[page],
                regions.get((page in ancestors, page in descendants), "other"),
            )
            for page in self.pages
        }

    def nearest_members(
        self, league: set[int]
    ) -> dict[int, tuple[int | None, int | None]]:
        nearest = dict.fromkeys(self.pages, (None, None))
        for member in sorted(league & self.pages):
            for page, distance in shortest_distances(member, self.targets).items():
                if nearest[page][0] is None or distance <= nearest[page][0]:
                    nearest[page] = (distance, member)
        return nearest

    def orphan_waves(self) -> dict[int, int]:
        remaining, removal_rounds = set(self.pages), {}
        while orphans := {
            page
            for page in remaining - self.looping
            if not self.linkers[page] & remaining
        }:
            removal_rounds.update(
                dict.fromkeys(orphans, max(removal_rounds.values(), default=0) + 1)
            )
            remaining -= orphans
        return removal_rounds

    def core_numbers(self) -> dict[int, int]:
        remaining, cores, k = set(self.pages), {}, 0
        while remaining:
            low_degree = {
                page
                for page in remaining
                if len(self.neighbours[page] & remaining) <= k
            }
            cores.update(dict.fromkeys(low_degree, k))
            remaining -= low_degree
            k += not low_degree
        return cores

    def modularity(self, community: dict[int, int]) -> float:
        volumes, internal_degree = Counter(), 0
        for page, neighbours in self.neighbours.items():
            volumes[community[page]] += len(neighbours)
            internal_degree += sum(
                community[other] == community[page] for other in neighbours
            )
        total_degree = volumes.total()
        return internal_degree / total_degree - sum(
            (volume / total_degree) ** 2 for volume in volumes.values()
        )

    def betweenness(self) -> dict[int, float]:
        totals = dict.fromkeys(self.pages, 0.0)
        for source in self.pages:
            distances = shortest_distances(source, self.targets)
            path_counts, via_counts = {source: 1}, {source: Counter()}
            for page in list(distances)[1:]:
                parents = [
                    p
                    for p in self.linkers[page]
                    if distances.get(p) == distances[page] - 1
                ]
                path_counts[page] = sum(path_counts[parent] for parent in parents)
                via_counts[page] = Counter(
                    {p: path_counts[p] for p in parents if p != source}
                )
                for parent in parents:
                    via_counts[page].update(via_counts[parent])
                for intermediate, count in via_counts[page].items():
                    totals[intermediate] += count / path_counts[page]
        num_pairs = max((len(self.pages) - 1) * (len(self.pages) - 2), 1)
        return {page: total / num_pairs for page, total in totals.items()}
