"""Tests for ranking a graph partitioned by site."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from linkrank.operators import graph as graph_module
from linkrank.operators import pagerank
from linkrank.operators.graph import Graph
from linkrank.operators.pagerank import Surfer, rank_graph
from linkrank.operators.site_index import HOME_PARTITION_COL
from linkrank.scratch import checkpointed
from tests.brute_force import SmallGraph
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.crawls import make_edges_df, make_df

# Page IDs within a site are not contiguous.
PAGES, SITES = range(400), 40
INTRA_SITE_EDGES = [
    (page, (page + step * SITES) % len(PAGES))
    for page in PAGES
    for step in (0, 1, 1, 3)
    if page % 7
]
CROSS_SITE_EDGES = [(page, page + 1) for page in PAGES[::20]] + [
    (-5, 3),
    (3, 2**63 - 1),
]
VERTEX_ROWS = [(page, page % SITES, None) for page in PAGES] + [
    (1, 2, None),
    (900, None, None),
    (None, 3, None),
]


@pytest.fixture(autouse=True)
def by_site(monkeypatch, as_if_large):
    monkeypatch.setattr(graph_module, "SITE_LAYOUT_EDGES", 0)


def count_shuffled_rows(plan):
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_weighted_ranks_match_brute_force_with_missing_and_duplicate_sites(spark):
    weighted_edges = [
        (*edge, copies)
        for edge, copies in Counter(INTRA_SITE_EDGES + CROSS_SITE_EDGES).items()
    ]
    edges_df = make_df(spark, "src BIGINT, dst BIGINT, copies BIGINT", weighted_edges)
    graph = Graph.build(
        edges_df, make_df(spark, "graph_vertices", VERTEX_ROWS), ["copies"]
    )
    ranks_df = rank_graph(graph, 11, [Surfer(weight="copies")]).ranks
    assert_same_rows(
        ranks_df,
        SmallGraph(INTRA_SITE_EDGES + CROSS_SITE_EDGES, [*PAGES, 900])
        .ranks(11)
        .items(),
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_only_cross_site_contributions_are_shuffled(spark):
    graph = Graph.build(
        make_edges_df(spark, INTRA_SITE_EDGES + CROSS_SITE_EDGES),
        make_df(spark, "graph_vertices", VERTEX_ROWS),
    )
    with graph.sum_index() as index:
        state_df, _ = checkpointed(index.at_home(index.vertices))
        inflow_df = index.with_inflow(
            state_df, state_df.select(HOME_PARTITION_COL, "id"), {"inflow": lit(1)}
        )
        assert all(row.inflow == row.in_degree for row in inflow_df.collect())
        assert (
            0
            < count_shuffled_rows(inflow_df._jdf.queryExecution().executedPlan())
            <= len(CROSS_SITE_EDGES)
        )


def test_iteration_preserves_partitioning(spark, monkeypatch):
    plans = []

    def checkpoint_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return checkpointed(df, *args, **kwargs)

    monkeypatch.setattr(pagerank, "checkpointed", checkpoint_spy)
    rank_graph(
        Graph.build(
            make_edges_df(spark, INTRA_SITE_EDGES + CROSS_SITE_EDGES),
            make_df(spark, "graph_vertices", VERTEX_ROWS),
        ),
        3,
    )
    assert len({plan.count("Exchange") for plan in plans[1:]}) == 1
    assert (
        HOME_PARTITION_COL in plans[-1]
        and f"hashpartitioning({HOME_PARTITION_COL}" not in plans[-1]
    )


@pytest.mark.parametrize("site", [1, None])
def test_single_site_graph_does_not_skew_partitions(spark, site):
    pages_df = make_df(spark, "graph_vertices", [(page, site, None) for page in PAGES])
    with Graph.build(
        make_edges_df(spark, INTRA_SITE_EDGES), pages_df
    ).sum_index() as index:
        assert (
            max(
                dict(
                    collect_rows(index.vertices.groupBy(HOME_PARTITION_COL).count())
                ).values()
            )
            < len(PAGES) / 3
        )
