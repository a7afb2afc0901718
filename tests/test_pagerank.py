"""Tests for the PageRank iteration loop and its variants."""

import logging
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from linkrank.operators import order_graph
from linkrank.operators import pagerank as pagerank_module
from linkrank.operators.graph import Graph
from linkrank.operators.pagerank import pagerank, rank_graph
from linkrank.operators.rank_reports import compute_rank_agreement
from linkrank.plans import ranking, ranking_sql
from linkrank.scratch import checkpointed
from tests.brute_force import SmallGraph
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.crawls import make_edges_df, make_df, make_ids_df, write_crawl

# Covers vertex ID 0, a duplicate edge, a cycle, a self-loop and a dangling vertex; vertex 5 is isolated.
IRREGULAR_EDGES = [(0, 1), (0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 4), (4, 2)]

# Expected ranks of vertices 0 to 5 and final dangling mass by iteration count, computed with exact fractions.
IRREGULAR_RANKS = {
    1: (
        [0.143055555555556, 0.166666666666667, 0.331944444444444]
        + [0.143055555555556, 0.143055555555556, 0.0722222222222222],
        0.333333333333333,
    ),
    10: (
        [0.186219632302665, 0.165474589732883, 0.298018911350698]
        + [0.186219632302665, 0.104176927809369, 0.0598903065017197],
        0.246284516482727,
    ),
}


@pytest.fixture(scope="module")
def irregular(spark):
    return Graph.build(
        make_edges_df(spark, IRREGULAR_EDGES), make_ids_df(spark, [5, 5, None])
    )


@pytest.mark.parametrize("iterations", IRREGULAR_RANKS)
def test_ranks_match_known_values(irregular, iterations):
    expected_ranks, expected_mass = IRREGULAR_RANKS[iterations]
    result = rank_graph(irregular, iterations)
    assert_same_rows(result.ranks, enumerate(expected_ranks))
    assert result.dangling_mass == pytest.approx(expected_mass, rel=1e-12)


def test_zero_iterations_return_uniform_ranks(irregular):
    result = rank_graph(irregular, 0)
    assert_same_rows(result.ranks, [(vertex, 1 / 6) for vertex in range(6)])
    assert result.dangling_mass == 0 and result.trace().isEmpty()


def test_cycle_has_no_dangling_mass(spark):
    result = rank_graph(Graph.build(make_edges_df(spark, [(1, 2), (2, 3), (3, 1)])), 2)
    assert [step.dangling_mass for step in result.steps] == [0, 0]


vertex_id_strategy = st.sampled_from([None, -(2**63), -1, 0, 1, 2, 2**63 - 1])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(vertex_id_strategy, vertex_id_strategy), min_size=4, max_size=20
    ),
    st.sampled_from([0, 0.15, 0.6, 1]),
)
def test_ranks_match_brute_force_on_random_graphs(spark, edges, teleport):
    ranks = collect_rows(
        pagerank(make_edges_df(spark, edges), make_ids_df(spark, [0]), 2, teleport)
    )
    assert_same_rows(ranks, SmallGraph(edges, [0]).ranks(2, teleport).items())
    assert math.fsum(rank for _, rank in ranks) == pytest.approx(1)


def test_iteration_shuffles_once_and_plan_does_not_grow(spark, monkeypatch):
    plans = []

    def checkpoint_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return checkpointed(df, *args, **kwargs)

    monkeypatch.setattr(pagerank_module, "checkpointed", checkpoint_spy)
    pagerank(
        spark.range(120_000).selectExpr("id % 1000 AS src", "id % 1237 AS dst"),
        iterations=4,
    )
    second_plan, last_plan = (
        plan.partition("InMemoryRelation")[0] for plan in (plans[2], plans[-1])
    )
    assert second_plan.count("Exchange") == last_plan.count("Exchange") == 1
    assert (
        plans[2].count("Exchange") == 2
    ), "besides that one, only the cached links were ever shuffled"
    assert len(plans[2].splitlines()) == len(plans[-1].splitlines())


def test_hub_edges_do_not_skew_partitions(spark, as_if_large):
    edges = [(1, target) for target in range(400)] + [
        (source, 0) for source in range(400)
    ]
    graph = Graph.build(make_edges_df(spark, edges))
    with graph.link_index() as index:
        partition_sizes = dict(
            collect_rows(
                index.send(graph.vertices).groupBy(spark_partition_id()).count()
            )
        )
    assert (
        sum(partition_sizes.values()) == len(edges)
        and max(partition_sizes.values()) < len(edges) / 5
    )


def test_ranks_are_correct_after_cache_eviction(spark, irregular):
    result = rank_graph(
        irregular, 3, after_step=lambda step, ranks: spark.catalog.clearCache()
    )
    assert_same_rows(result.ranks, SmallGraph(IRREGULAR_EDGES, [5]).ranks(3).items())


def test_ranking_restores_session_config_and_releases_cache(spark, irregular):
    original_conf = spark.conf.getAll
    rank_graph(irregular, 1)
    assert spark.conf.getAll == original_conf
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("name", ["iterations", "teleport"])
@pytest.mark.parametrize("value", [-1, 1.5, math.nan])
def test_invalid_parameters_are_rejected(spark, name, value):
    with pytest.raises(ValueError, match=name):
        pagerank(make_edges_df(spark, IRREGULAR_EDGES), **{name: value})


@pytest.mark.parametrize(
    "schema",
    ["src BIGINT, target BIGINT", "src BIGINT, dst STRING", "src INT, dst DOUBLE"],
)
def test_missing_or_mistyped_columns_are_rejected(spark, schema):
    with pytest.raises(ValueError, match="dst"):
        pagerank(make_df(spark, schema, []))


def test_rank_agreement_has_null_correlation_for_constant_scores(spark, irregular):
    scores_df = make_df(spark, "stored_ranks", [(vertex, 1.0) for vertex in range(6)])
    assert_same_rows(
        compute_rank_agreement(rank_graph(irregular, 1), scores_df), [(6, 5.0, None, 6)]
    )


def test_ranks_for_skewed_order_lines_match_all_pairs_sql(spark, tmp_path):
    hot_key_rows = range(3 * order_graph.HOT_LINE_ROWS)
    line_items = [
        (1, row % 50 + 30 * line, line, "RN"[row % 2])
        for row in hot_key_rows
        for line in (1, 2)
    ]
    line_items += [
        (1, 7, 0, "R"),
        (1, 200, 3, "R"),
        (1, 201, 4, "N"),
        (2, 7, 1, "R"),
        (2, 60, 2, "N"),
    ]
    line_items += [(3, 300 + row, 1, "R") for row in hot_key_rows]
    data_dir = write_crawl(tmp_path, {"lineitem": line_items})
    assert_matches_sql(
        ranking.bought_next_pagerank(spark, data_dir),
        data_dir,
        ranking_sql.BOUGHT_NEXT_RANKS,
    )
