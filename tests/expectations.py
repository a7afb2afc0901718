"""Assertions for queries that have no reference SQL, checked against brute-force results for a crawl.

Each check is named after its query and takes the query's result rows and the crawl's data directory.
"""

import bisect
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from linkrank.plans.common_sql import LINKS, MERGED_PAIRS, VALID_SCORES
from linkrank.plans.files_sql import DELIVERED_EDGES
from tests.brute_force import SmallGraph
from tests.compare import assert_same_rows, collect_rows, run_duckdb_sql

Rows = list[tuple]


def edge_range_layout(rows: Rows, data_dir: str) -> None:
    assert_same_rows([row[:2] for row in rows], SmallGraph.of_crawl(data_dir).edges)
    shards = defaultdict(Counter)
    for src, _, shard in rows:
        shards[shard][src] += 1
    assert set(shards) <= set(range(100))
    assert all(
        max(shards[lower]) < min(shards[higher])
        for lower, higher in pairwise(sorted(shards))
    )
    assert all(
        shard.total() <= math.ceil(len(rows) / 100) + max(shard.values())
        for shard in shards.values()
    )


def resume_pagerank(rows: Rows, data_dir: str) -> None:
    expected_ranks = SmallGraph.of_crawl(data_dir).ranks(10)
    assert_same_rows(
        rows,
        [
            (vertex, 0, 1 / len(expected_ranks), rank)
            for vertex, rank in expected_ranks.items()
        ],
    )


def weak_components(rows: Rows, data_dir: str) -> None:
    assert_same_rows(rows, SmallGraph.of_crawl(data_dir).weak_components())


def strong_components(rows: Rows, data_dir: str) -> None:
    assert_same_rows(rows, SmallGraph.of_crawl(data_dir).strong_components())


def link_depth(rows: Rows, data_dir: str) -> None:
    assert_same_rows(
        rows,
        SmallGraph.of_crawl(data_dir).depths(
            _query_column(data_dir, "SELECT id FROM topic_pages")
        ),
    )


def dangling_peel(rows: Rows, data_dir: str) -> None:
    assert_same_rows(rows, SmallGraph.of_crawl(data_dir).peeled())


def core_numbers(rows: Rows, data_dir: str) -> None:
    assert_same_rows(rows, SmallGraph.of_crawl(data_dir).core_numbers())


def chain_discovery(rows: Rows, data_dir: str) -> None:
    assert_same_rows(
        rows,
        SmallGraph(
            _query_rows(data_dir, f"SELECT src, dst FROM ({DELIVERED_EDGES})")
        ).chains(),
    )


def stream_hot_targets_approx(rows: Rows, data_dir: str) -> None:
    counts = Counter(
        _query_column(data_dir, "SELECT dst FROM edge_changes WHERE dst IS NOT NULL")
    )
    total = counts.total()
    assert {dst for dst, count in counts.items() if count > 0.002 * total} <= {
        row[0] for row in rows
    }
    for dst, feed_rows, total_rows in rows:
        assert total_rows == total
        assert counts[dst] >= 0.001 * total
        assert abs(feed_rows - counts[dst]) <= 0.0005 * total


def stream_pagerank(rows: Rows, data_dir: str) -> None:
    pairs = _query_rows(
        data_dir, f"WITH {MERGED_PAIRS} SELECT src, dst, copies FROM merged"
    )
    edges = [(src, dst) for src, dst, copies in pairs for _ in range(copies)]
    expected_ranks = SmallGraph(
        edges, _query_column(data_dir, "SELECT id FROM graph_vertices")
    ).ranks(150)
    assert sorted(vertex for vertex, _ in rows) == sorted(expected_ranks)
    assert all(rank > 0 for _, rank in rows)
    assert sum(abs(rank - expected_ranks[vertex]) for vertex, rank in rows) <= 0.01


def random_walk_pagerank(rows: Rows, data_dir: str) -> None:
    expected_ranks = SmallGraph.of_crawl(data_dir).ranks(150)
    total_visits = sum(visits for _, visits, _ in rows)
    assert sorted(row[0] for row in rows) == sorted(expected_ranks)
    assert all(
        visits >= 10 and math.isclose(rank, visits / total_visits)
        for _, visits, rank in rows
    )
    if len(expected_ranks) >= 1000:
        assert (
            sum(abs(rank - expected_ranks[vertex]) for vertex, _, rank in rows) <= 0.12
        )


def related_pages_approx(rows: Rows, data_dir: str) -> None:
    graph = SmallGraph.of_crawl(data_dir)
    sources = set(_query_column(data_dir, "SELECT id FROM topic_pages")) & set(
        graph.vertices
    )
    scores = defaultdict(dict)
    for source, vertex, score in rows:
        assert score >= 0.03
        scores[source][vertex] = score
    assert set(scores) == sources and all(
        source in scores[source] for source in sources
    )
    within_tolerance, recall_hits = [], []
    for source in _some(sources, 60):
        expected_ranks = graph.ranks(60, home=source)
        within_tolerance += [
            abs(score - expected_ranks[vertex]) <= 0.02
            for vertex, score in scores[source].items()
        ]
        recall_hits += [
            vertex in scores[source]
            for vertex, score in expected_ranks.items()
            if score >= 0.05
        ]
    assert (
        _fraction_true(within_tolerance) >= 0.9 and _fraction_true(recall_hits) >= 0.95
    )


def site_linkers_approx(rows: Rows, data_dir: str) -> None:
    exact_sql = """
        SELECT b.site_id, count(*), count(DISTINCT src), count(DISTINCT a.site_id)
        FROM graph_edges JOIN graph_vertices b ON b.id = dst LEFT JOIN graph_vertices a ON a.id = src
        WHERE src IS NOT NULL AND b.site_id IS NOT NULL AND a.site_id IS DISTINCT FROM b.site_id GROUP BY 1"""
    row_pairs = list(
        zip(sorted(rows), sorted(_query_rows(data_dir, exact_sql)), strict=True)
    )
    assert all(approx[:2] == exact[:2] for approx, exact in row_pairs)
    for column in (2, 3):
        errors = [
            (abs(approx[column] - exact[column]), exact[column])
            for approx, exact in row_pairs
        ]
        assert all(error <= max(0.2 * exact, 3) for error, exact in errors)
        assert (
            _fraction_true([error <= max(0.05 * exact, 2) for error, exact in errors])
            >= 0.99
        )


def supporters_approx(rows: Rows, data_dir: str) -> None:
    graph = _load_link_graph(data_dir)
    assert sorted(row[0] for row in rows) == graph.vertices
    for vertex, one_hop, two_hop, three_hop in rows:
        assert graph.supporters(vertex, 1) == one_hop <= two_hop <= three_hop and (
            one_hop or not three_hop
        )
    for hops in (2, 3):
        count_pairs = [
            (row[hops], graph.supporters(row[0], hops)) for row in _some(rows, 1500)
        ]
        assert (
            _fraction_true(
                [
                    abs(approx - exact) <= max(0.2 * exact, 2)
                    for approx, exact in count_pairs
                ]
            )
            >= 0.95
        )


def rank_quantiles_approx(rows: Rows, data_dir: str) -> None:
    scores = sorted(
        _query_column(data_dir, f"WITH {VALID_SCORES} SELECT score FROM usable")
    )
    assert sorted(row[0] for row in rows) == (
        [100, 250, 500, 750, 900, 990, 999] if scores else []
    )
    assert [row[2] for row in sorted(rows)] == sorted(row[2] for row in rows)
    for per_mille, count, cutoff in rows:
        assert count == len(scores) and cutoff in scores
        assert (
            bisect.bisect_left(scores, cutoff)
            <= (per_mille / 1000 + 0.0005) * count + 1
        )
        assert (
            bisect.bisect_right(scores, cutoff)
            >= (per_mille / 1000 - 0.0005) * count - 1
        )


def spam_classifier(rows: Rows, data_dir: str) -> None:
    majority_sql = "SELECT id, avg(is_spam::INT) > 0.5 FROM spam_labels GROUP BY id HAVING avg(is_spam::INT) <> 0.5"
    _check_split(rows, data_dir, dict(_query_rows(data_dir, majority_sql)))
    assert all(0 <= row[3] <= 1 for row in rows)
    spam_scores, ham_scores = (
        [row[3] for row in rows if row[1:3] == (label, "test")]
        for label in (True, False)
    )
    minority_class_size = min(len(spam_scores), len(ham_scores))
    if minority_class_size >= 20:
        assert area_under_curve(spam_scores, ham_scores) >= (
            0.8 if minority_class_size >= 100 else 0.65
        )


def topic_classifier(rows: Rows, data_dir: str) -> None:
    single_topic_sql = "SELECT id, min(topic) FROM topic_pages GROUP BY id HAVING count(DISTINCT topic) = 1"
    _check_split(rows, data_dir, dict(_query_rows(data_dir, single_topic_sql)))
    assert {row[3] for row in rows} <= (
        {label for _, label, split, _ in rows if split == "train"} or {None}
    )
    is_correct = [
        label == predicted for _, label, split, predicted in rows if split == "test"
    ]
    assert len(is_correct) < 50 or _fraction_true(is_correct) >= 0.7


def link_prediction(rows: Rows, data_dir: str) -> None:
    graph = _load_link_graph(data_dir)
    vertices = set(graph.vertices)
    predictions = defaultdict(list)
    baseline = set()
    for src, position, dst, score in sorted(rows):
        predictions[src].append((position, dst, score))
    by_popularity = sorted(
        graph.vertices, key=lambda vertex: (-len(graph.sources[vertex]), vertex)
    )
    for src in graph.vertices:
        excluded = graph.targets[src] | {src}
        expected_count = (
            min(5, len(vertices) - len(excluded)) if graph.targets[src] else 0
        )
        positions, targets, scores = (
            [row[column] for row in predictions[src]] for column in range(3)
        )
        assert positions == list(range(1, expected_count + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(targets) & vertices) == expected_count and excluded.isdisjoint(
            targets
        )
        popular_targets = [
            dst for dst in by_popularity[: len(excluded) + 5] if dst not in excluded
        ]
        baseline.update((src, dst) for dst in popular_targets[:expected_count])
    added_edges = set(
        _query_rows(data_dir, "SELECT src, dst FROM edge_changes WHERE op = 'add'")
    )
    if len(baseline & added_edges) >= 100:
        assert len({(src, dst) for src, _, dst, _ in rows} & added_edges) >= 1.2 * len(
            baseline & added_edges
        )


def link_communities(rows: Rows, data_dir: str) -> None:
    graph = _load_link_graph(data_dir)
    community = {vertex: label for vertex, label, _ in rows}
    component = {vertex: label for vertex, label, _ in graph.weak_components()}
    sizes = Counter(community.values())
    assert sorted(row[0] for row in rows) == graph.vertices
    for vertex, label, size in rows:
        assert (
            community[label] == label <= vertex
            and size == sizes[label]
            and component[vertex] == component[label]
        )
    assert len(rows) < 900 or graph.modularity(community) >= 0.3


def page_embeddings(rows: Rows, data_dir: str) -> None:
    graph = SmallGraph(_query_rows(data_dir, "SELECT src, dst FROM graph_edges"))
    assert sorted(vertex for vertex, _ in rows) == graph.vertices
    assert all(
        len(vector) == 32 and math.isclose(math.hypot(*vector), 1, rel_tol=1e-5)
        for _, vector in rows
    )


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    """Compute ROC AUC: the probability that a positive scores above a negative, with ties counting as half."""
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)


def _check_split(rows: Rows, data_dir: str, labels: dict) -> None:
    expected = [
        (
            vertex,
            labels.get(vertex),
            "unlabelled" if vertex not in labels else "train" if vertex % 5 else "test",
        )
        for vertex in SmallGraph.of_crawl(data_dir).vertices
    ]
    assert_same_rows([row[:3] for row in rows], expected)


def _load_link_graph(data_dir: str) -> SmallGraph:
    return SmallGraph(_query_rows(data_dir, f"WITH {LINKS} SELECT src, dst FROM links"))


def _query_rows(data_dir: str, sql: str) -> Rows:
    return collect_rows(run_duckdb_sql(data_dir, sql))


def _query_column(data_dir: str, sql: str) -> list:
    return [value for (value,) in _query_rows(data_dir, sql)]


def _some(values, sample_size: int) -> list:
    """Return a deterministic sample of up to ``sample_size`` values to keep brute-force checks fast."""
    return random.Random(0).sample(sorted(values), min(sample_size, len(values)))


def _fraction_true(outcomes: list[bool]) -> float:
    return sum(outcomes) / len(outcomes) if outcomes else 1.0
