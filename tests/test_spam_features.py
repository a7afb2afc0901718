"""Tests for building spam features on large graphs."""

from unittest.mock import Mock

from linkrank.learning.spam import build_spam_features
from linkrank.operators import edges
from linkrank.operators import graph as graph_module
from linkrank.operators.graph import Graph
from tests.compare import assert_same_rows, collect_rows
from tests.crawls import make_edges_df, make_df, random_edges


def test_packed_link_counts_produce_identical_features(spark, monkeypatch):
    pages_df = make_df(
        spark,
        "graph_vertices",
        [(page, page % 4 or None, None) for page in range(5, 35)],
    )
    labels_df = make_df(
        spark,
        "id BIGINT, label BOOLEAN",
        [(page, page % 2 == 0) for page in range(0, 30, 3)],
    )
    graph = Graph.build(make_edges_df(spark, random_edges(1, 30, 120)), pages_df)
    expected = collect_rows(build_spam_features(graph, pages_df, labels_df))
    monkeypatch.setattr(graph_module, "SITE_LAYOUT_EDGES", 0)
    monkeypatch.setattr(edges, "packed_totals", Mock(wraps=edges.packed_totals))
    assert_same_rows(build_spam_features(graph, pages_df, labels_df), expected)
    assert "spam_sources" in edges.packed_totals.call_args.args[0].columns
