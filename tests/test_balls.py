"""Tests for supporter HLL sketches, which large graphs propagate along edges in compressed batches."""

import random

import pytest
from pyspark.sql.functions import hll_sketch_estimate, hll_union

from linkrank.operators import balls
from linkrank.operators.sketches import supporters
from linkrank.scratch import checkpointed
from tests.brute_force import SmallGraph
from tests.compare import assert_same_rows, collect_rows
from tests.crawls import make_edges_df
from tests.shuffles import BYTES, measure_shuffles

EDGE_CASE_EDGES = [
    (-(2**63), 2**63 - 1),
    (2**63 - 1, 0),
    (1, 2),
    (1, 2),
    (2, 1),
    (2, 3),
]
HUB_OUT_EDGES = [(0, page) for page in range(1, 300)]


@pytest.mark.parametrize("links", [EDGE_CASE_EDGES + HUB_OUT_EDGES * 2, []])
def test_small_supporter_counts_are_exact_with_hubs_duplicates_and_nulls(
    spark, as_if_large, monkeypatch, links
):
    monkeypatch.setattr(balls, "PACKED_EDGES", 0)
    graph = SmallGraph(links)
    expected = [
        (page, *(graph.supporters(page, hops) for hops in (1, 2, 3)))
        for page in graph.vertices
    ]
    assert_same_rows(
        supporters(make_edges_df(spark, [*links, (900, 900), (None, 1), (901, None)])),
        expected,
    )


def test_packed_propagation_matches_unpacked_with_one_smaller_shuffle(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(1)
    edges = [
        (rng.randrange(1_000), page)
        for page in range(1_000)
        for _ in range(rng.choice([0, 1, 3, 15]))
    ]
    edges_df = make_edges_df(spark, edges + HUB_OUT_EDGES)

    def propagate_once(packing_threshold):
        monkeypatch.setattr(balls, "PACKED_EDGES", packing_threshold)
        with balls.ball_index(edges_df, 9) as index:
            result_df = index.with_received(checkpointed(index.first)[0])
            # Union each sketch with itself so its estimate is independent of merge order.
            estimates = (
                hll_sketch_estimate(hll_union(col_name, col_name))
                for col_name in ("ball", "received")
            )
            return sorted(
                collect_rows(result_df.select("id", "within_1", *estimates))
            ), measure_shuffles(result_df, BYTES)

    (packed_rows, (packed_bytes,)), (unpacked_rows, unpacked_bytes) = propagate_once(
        0
    ), propagate_once(10**9)
    assert packed_rows == unpacked_rows
    assert packed_bytes < sum(unpacked_bytes) / 2
