"""Tests for held-out model quality, label leakage and determinism on a graph with planted structure."""

import random
from collections import Counter

import numpy as np
import pytest

from linkrank.learning import spam, topics
from linkrank.learning.communities import detect_communities
from linkrank.learning.link_prediction import LinkMixtureModel, predict_links
from linkrank.operators.graph import Graph
from tests.brute_force import SmallGraph
from tests.compare import assert_same_rows, collect_rows
from tests.crawls import make_edges_df, make_df

PAGES_PER_SITE = 20
PAGES = range(12 * PAGES_PER_SITE)


def site(page):
    return page // PAGES_PER_SITE


def is_link_farm_page(page):
    return site(page) % 3 == 0


def make_link_farm_edges():
    """Generate mostly intra-site edges for synthetic sites. In link farms, every intra-site edge is reciprocated."""
    rng = random.Random(7)
    intra_site = [
        (page, site(page) * PAGES_PER_SITE + rng.randrange(PAGES_PER_SITE))
        for page in PAGES
        for _ in range(4)
    ]
    reciprocal = [(dst, src) for src, dst in intra_site if is_link_farm_page(src)]
    return (
        intra_site
        + reciprocal
        + [(page, rng.choice(PAGES)) for page in PAGES[::3]]
        + [(None, 1), (2, -1)]
    )


@pytest.fixture(scope="module")
def edges(spark):
    return make_edges_df(spark, make_link_farm_edges())


@pytest.fixture(scope="module")
def pages(spark):
    return make_df(
        spark,
        "graph_vertices",
        [(page, site(page), None) for page in PAGES] + [(999, None, None)],
    )


def test_classifies_spam_without_label_leakage(spark, edges, pages, tmp_path):
    graph = Graph.build(edges, pages)
    labels = [(page, is_link_farm_page(page)) for page in PAGES[::2]]
    flipped_labels = [(page, is_spam != (page % 5 == 0)) for page, is_spam in labels]
    scored_df = spam.classify_spam(
        graph, pages, make_df(spark, "spam_labels", labels), f"{tmp_path}/first"
    )
    rescored_df = spam.classify_spam(
        graph,
        pages,
        make_df(spark, "spam_labels", flipped_labels),
        f"{tmp_path}/second",
    )
    assert spam.compute_test_auc(scored_df) > 0.95
    assert dict(collect_rows(rescored_df.select("id", "spam_score"))) == dict(
        collect_rows(scored_df.select("id", "spam_score"))
    )


def test_propagates_topics_without_label_leakage(spark, edges, pages):
    labels = [(page, f"topic {site(page) % 4}", None) for page in PAGES[::7]]
    corrupted_labels = [
        (page, topic if page % 5 else "other", None) for page, topic, _ in labels
    ]
    predictions_df = topics.classify_topics(
        edges, pages, make_df(spark, "topic_pages", labels)
    )
    rerun_df = topics.classify_topics(
        edges, pages, make_df(spark, "topic_pages", corrupted_labels)
    )
    assert topics.compute_test_accuracy(predictions_df) == 1
    assert_same_rows(
        rerun_df.select("id", "predicted_topic"),
        predictions_df.select("id", "predicted_topic"),
    )


def test_predicted_links_match_brute_force_top_k(spark, edges, pages, tmp_path):
    predictions = collect_rows(predict_links(edges, pages, f"{tmp_path}/model")[0])
    model = LinkMixtureModel.load(spark, f"{tmp_path}/model")
    assert model.local > model.popular and sum(model) == pytest.approx(1, abs=1e-3)

    graph = SmallGraph({edge for edge in make_link_farm_edges() if edge[0] != edge[1]})
    intra_site_counts = Counter(
        dst for src, dst in graph.edges if site(src) == site(dst)
    ) + Counter(PAGES)
    site_totals = Counter(map(site, intra_site_counts.elements()))

    def score_link(src, dst):
        local_prob = (
            intra_site_counts[dst] / site_totals[site(dst)]
            if site(src) == site(dst)
            else 0
        )
        reciprocal_prob = (
            1 / len(graph.sources[src]) if dst in graph.sources[src] else 0
        )
        return float(
            np.dot(
                model,
                [
                    len(graph.sources[dst]) / len(graph.edges),
                    local_prob,
                    reciprocal_prob,
                ],
            )
        )

    expected = []
    for src in {src for src, _ in graph.edges}:
        scores = sorted(
            score_link(src, dst)
            for dst in set(graph.vertices) - graph.targets[src] - {src}
        )
        expected += [(src, position, scores[-position]) for position in range(1, 6)]
    assert_same_rows(
        [
            (src, position, score_link(src, dst))
            for src, position, dst, _ in predictions
        ],
        expected,
    )
    assert_same_rows(
        [(src, position, score) for src, position, _, score in predictions], expected
    )


def test_communities_approach_planted_modularity_and_are_deterministic(spark, edges):
    members_df, modularity = detect_communities(edges, seed=3)
    graph = SmallGraph(make_link_farm_edges())
    assert modularity == pytest.approx(
        graph.modularity(
            {page: community for page, community, _ in collect_rows(members_df)}
        )
    )
    assert modularity > 0.9 * graph.modularity(
        {page: site(page) for page in graph.vertices}
    )
    assert_same_rows(
        detect_communities(
            make_edges_df(spark, make_link_farm_edges()[::-1]).repartition(3), seed=3
        )[0],
        members_df,
    )
