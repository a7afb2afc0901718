"""Tests for strongly connected components when one component contains most of the edges."""

from itertools import pairwise
from unittest.mock import Mock

from linkrank.operators import components
from tests.brute_force import SmallGraph
from tests.compare import assert_same_rows
from tests.crawls import make_edges_df


def test_label_propagation_skips_dense_core_edges(spark, monkeypatch):
    core_edges = [
        (page, (page + offset) % 200)
        for page in range(200)
        for offset in (1, 3, 9, 27, 81)
    ]
    edges = [*core_edges, *pairwise([-2, -1, 50, 300, 301, 302, 300]), (400, 401)]
    label_spy = Mock(wraps=components._label)
    monkeypatch.setattr(components, "_label", label_spy)
    assert_same_rows(
        components.strong_components(make_edges_df(spark, edges)),
        SmallGraph(edges).strong_components(),
    )
    assert (
        max(call.args[0].rows for call in label_spy.call_args_list)
        < len(core_edges) / 10
    )
