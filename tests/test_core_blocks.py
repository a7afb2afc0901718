"""Tests for k-core decomposition of graphs partitioned into multiple blocks."""

import random
from itertools import pairwise
from unittest.mock import Mock

import pytest

from linkrank.operators import cores
from tests.brute_force import SmallGraph
from tests.compare import assert_same_rows
from tests.crawls import make_edges_df, random_edges


@pytest.fixture
def passes(monkeypatch, as_if_large):
    check_bounds_spy = Mock(wraps=cores._check_bounds)
    monkeypatch.setattr(cores, "_check_bounds", check_bounds_spy)
    return check_bounds_spy


def test_banded_graph_converges_in_few_passes(spark, passes):
    edges = [(page, page + offset) for page in range(100) for offset in (1, 2, 3)]
    assert_same_rows(
        cores.core_numbers(make_edges_df(spark, edges)),
        SmallGraph(edges).core_numbers(),
    )
    assert passes.call_count < 12


def test_handles_interconnected_hubs_and_extreme_ids(spark, passes):
    hubs = [-(2**63), 2**63 - 1, 2**63 - 3, 70]
    edges = [
        (hub, page)
        for step, hub in enumerate(hubs, 1)
        for page in [*range(0, 150, step), *hubs]
    ]
    edges += [*random_edges(9, 150, 400), (2**63 - 2, 5)]
    assert_same_rows(
        cores.core_numbers(make_edges_df(spark, edges)),
        SmallGraph(edges).core_numbers(),
    )
    assert set(passes.call_args.args[-1]) >= set(hubs)


def test_chain_spanning_blocks_converges_in_few_passes(spark, passes):
    pages = random.Random(3).sample(range(200), 200)
    edges = [*pairwise(pages), *((-1, page) for page in pages)]
    assert_same_rows(
        cores.core_numbers(make_edges_df(spark, edges), patience=3),
        SmallGraph(edges).core_numbers(),
    )
    assert passes.call_count < 12
