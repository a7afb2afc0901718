"""Brute-force reference implementations of the graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from tests.compare import collect_rows, run_duckdb_sql


class SmallGraph:
    """An in-memory directed graph for computing expected test results."""

    def __init__(self, edges: Iterable[tuple], listed: Iterable[int] = ()):
        self.edges = [edge for edge in edges if None not in edge]
        self.vertices = sorted(
            {vertex for edge in self.edges for vertex in edge} | set(listed)
        )
        self.targets = defaultdict(set)
        self.sources = defaultdict(set)
        for src, dst in self.edges:
            self.targets[src].add(dst)
            self.sources[dst].add(src)

    @classmethod
    def of_crawl(cls, data_dir: str) -> "SmallGraph":
        vertex_ids = run_duckdb_sql(data_dir, "SELECT id FROM graph_vertices")[
            "id"
        ].to_pylist()
        return cls(
            collect_rows(run_duckdb_sql(data_dir, "SELECT src, dst FROM graph_edges")),
            vertex_ids,
        )

    def ranks(
        self, iterations: int, teleport: float = 0.15, home: int | None = None
    ) -> dict[int, float]:
        """Compute PageRank, or personalised PageRank with ``home`` as the only teleport target."""
        num_vertices = len(self.vertices)
        src, dst = np.searchsorted(
            self.vertices, np.array(self.edges, dtype=np.int64).reshape(-1, 2)
        ).T
        out_degree = np.bincount(src, minlength=num_vertices)
        reset_probs = np.array(
            [
                1 / num_vertices if home is None else float(vertex == home)
                for vertex in self.vertices
            ]
        )
        rank = reset_probs
        for _ in range(iterations):
            contributions = np.bincount(dst, rank[src] / out_degree[src], num_vertices)
            rank = (1 - teleport) * (
                contributions + rank[out_degree == 0].sum() * reset_probs
            ) + teleport * reset_probs
        return dict(zip(self.vertices, rank.tolist(), strict=True))

    def core_numbers(self) -> list[tuple]:
        adjacency = {
            vertex: (self.targets[vertex] | self.sources[vertex]) - {vertex}
            for vertex in self.vertices
        }
        remaining_degrees = {
            vertex: len(neighbours)
            for vertex, neighbours in adjacency.items()
            if neighbours
        }
        rows = []
        while remaining_degrees:
            core = min(remaining_degrees.values())
            to_remove = [
                vertex for vertex, degree in remaining_degrees.items() if degree == core
            ]
            for vertex in to_remove:
                del remaining_degrees[vertex]
                rows.append((vertex, len(adjacency[vertex]), core))
                for neighbour in adjacency[vertex] & remaining_degrees.keys():
                    remaining_degrees[neighbour] -= 1
                    if remaining_degrees[neighbour] == core:
                        to_remove.append(neighbour)
        return rows

    def weak_components(self) -> list[tuple]:
        rows = {}
        for vertex in self.vertices:
            if vertex not in rows:
                members = reach(vertex, self.targets, self.sources)
                rows.update(
                    {member: (member, vertex, len(members)) for member in members}
                )
        return list(rows.values())

    def strong_components(self) -> list[tuple]:
        components, unassigned = [], set(self.vertices)
        for vertex in sorted(
            self.vertices, key=lambda vertex: -len(self.sources[vertex])
        ):
            if vertex in unassigned:
                components.append(
                    reach(
                        vertex,
                        self.sources,
                        among=reach(vertex, self.targets, among=unassigned),
                    )
                )
                unassigned -= components[-1]
        if not components:
            return []
        core = min(components, key=lambda component: (-len(component), min(component)))
        region = dict.fromkeys(reach(min(core), self.targets), "out")
        region |= dict.fromkeys(reach(min(core), self.sources), "in") | dict.fromkeys(
            core, "core"
        )
        rows = []
        for component in components:
            successors = set().union(*(self.targets[vertex] for vertex in component))
            attributes = (
                min(component),
                len(component),
                bool(successors) and successors <= component,
            )
            rows += [
                (vertex, *attributes, region.get(vertex, "other"))
                for vertex in component
            ]
        return rows

    def depths(self, seeds: Iterable[int]) -> list[tuple]:
        visited, hops = {}, 0
        frontier = {seed: seed for seed in set(seeds) & set(self.vertices)}
        while frontier:
            visited |= {vertex: (hops, seed) for vertex, seed in frontier.items()}
            candidates = [
                (seed, target)
                for vertex, seed in frontier.items()
                for target in self.targets[vertex]
            ]
            frontier = {
                target: seed
                for seed, target in sorted(candidates, reverse=True)
                if target not in visited
            }
            hops += 1
        return [
            (vertex, *visited.get(vertex, (None, None))) for vertex in self.vertices
        ]

    def peeled(self) -> list[tuple]:
        remaining, removed_in, iteration = set(self.vertices), {}, 0
        while dangling := {
            vertex for vertex in remaining if self.targets[vertex].isdisjoint(remaining)
        }:
            iteration += 1
            removed_in |= dict.fromkeys(dangling, iteration)
            remaining -= dangling
        out_degree = Counter(src for src, dst in self.edges if dst in remaining)
        return [
            (vertex, removed_in.get(vertex), out_degree[vertex])
            for vertex in self.vertices
        ]

    def chains(self) -> list[tuple]:
        successor = {
            src: dst
            for src, dst in self.edges
            if len(self.targets[src]) == len(self.sources[dst]) == 1
        }
        rows = {}
        for head in sorted(set(successor) - set(successor.values())) + sorted(
            successor
        ):
            if head not in rows:
                chain = [head]
                while successor.get(chain[-1], head) != head:
                    chain.append(successor[chain[-1]])
                rows |= {
                    v: (v, head, pos, len(chain), chain[-1] in successor)
                    for pos, v in enumerate(chain, 1)
                }
        return list(rows.values())

    def supporters(self, vertex: int, max_hops: int) -> int:
        visited = {vertex}
        for _ in range(max_hops):
            visited = visited.union(*(self.sources[member] for member in visited))
        return len(visited) - 1

    def modularity(self, community: dict[int, int]) -> float:
        pairs = {(min(edge), max(edge)) for edge in self.edges if edge[0] != edge[1]}
        volumes = Counter(community[vertex] for pair in pairs for vertex in pair)
        internal_edge_count = sum(community[u] == community[v] for u, v in pairs)
        return internal_edge_count / len(pairs) - sum(
            (volume / (2 * len(pairs))) ** 2 for volume in volumes.values()
        )


def reach(
    start: int, *adjacency_maps: dict[int, set[int]], among: set[int] | None = None
) -> set[int]:
    """Return ``start`` and all vertices reachable from it, optionally restricting traversal to ``among``."""
    visited, stack = {start}, [start]
    while stack:
        vertex = stack.pop()
        for neighbour in (
            neighbour for adjacency in adjacency_maps for neighbour in adjacency[vertex]
        ):
            if neighbour not in visited and (among is None or neighbour in among):
                visited.add(neighbour)
                stack.append(neighbour)
    return visited
