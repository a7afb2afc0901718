"""Tests for the large-graph layout, where edges are packed and each task processes many blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from linkrank.operators import graph as graph_module
from linkrank.operators import packed_rows, site_index
from linkrank.operators.edges import build_vertex_table
from linkrank.operators.graph import Graph
from linkrank.operators.site_index import HOME_PARTITION_COL
from linkrank.scratch import checkpointed
from linkrank.session import SHUFFLE_PARTITIONS_SETTING, sql_settings
from tests.compare import assert_same_rows, collect_rows
from tests.crawls import make_edges_df, make_df, make_ids_df
from tests.shuffles import BYTES, measure_shuffles


@pytest.fixture(autouse=True)
def by_site(monkeypatch, as_if_large):
    monkeypatch.setattr(graph_module, "SITE_LAYOUT_EDGES", 0)


def test_pack_unpack_round_trip_is_lossless():
    keys = np.array([-(2**63), -1, 0, 2**63 - 1])
    cols = [np.array([0.1, -0.0, np.inf, 5e-324]), keys[::-1].copy()]
    unpacked_keys, unpacked_cols = packed_rows.unpack(packed_rows.pack_rows(keys, cols))
    assert [col.tobytes() for col in (unpacked_keys, *unpacked_cols)] == [
        col.tobytes() for col in (keys, *cols)
    ]


def test_packed_vertex_table_matches_unpacked(spark):
    rows = [
        (-(2**63), 2**63 - 1, 3, 0.5),
        (1, 1, 0, 0.25),
        (1, 2, 2, 1.0),
        (1, 2, 2, 1.0),
        (None, 5, 1, 1.0),
    ]
    edges_df = make_df(spark, "src BIGINT, dst BIGINT, copies INT, share DOUBLE", rows)
    ids_df = make_ids_df(spark, [2, 2, 9])
    unpacked_df, packed_df = (
        build_vertex_table(edges_df, ids_df, ["copies", "share"], partitions)
        for partitions in (None, 3)
    )
    assert packed_df.dtypes == unpacked_df.dtypes
    assert_same_rows(packed_df, collect_rows(unpacked_df))


def test_target_receives_one_partial_sum_per_core_regardless_of_shuffle_partitions(
    spark,
):
    num_cores = spark.sparkContext.defaultParallelism
    sources = range(-20 * num_cores, 0)
    targets = range(40 * num_cores)
    edges_df = spark.range(sources.start, 0).selectExpr(
        "id AS src", f"explode(sequence(0L, {targets[-1]})) AS dst"
    )
    pages_df = make_df(
        spark, "graph_vertices", [(page, page, None) for page in [*sources, *targets]]
    )
    with sql_settings(spark, {SHUFFLE_PARTITIONS_SETTING: 4 * num_cores}), Graph.build(
        edges_df, pages_df
    ).sum_index() as index:
        state_df, _ = checkpointed(index.at_home(index.vertices))
        inflow_df = index.with_inflow(
            state_df, state_df.select(HOME_PARTITION_COL, "id"), {"inflow": lit(1)}
        )
        assert all(row.inflow == row.in_degree for row in inflow_df.collect())
        assert sum(measure_shuffles(inflow_df, BYTES)) <= 12 * num_cores * len(targets)


def test_hubs_and_multi_chunk_blocks_preserve_all_edges(spark, monkeypatch):
    monkeypatch.setattr(site_index, "BLOCK_ROWS", 100)
    monkeypatch.setattr(packed_rows, "CHUNK_ROWS", 20)
    rows = [
        (*edge, page % 3)
        for page in range(1, 300)
        for edge in ((0, page), (page, 0), (page, page // 2))
    ]
    edges_df = make_df(spark, "src BIGINT, dst BIGINT, copies INT", rows)
    pages_df = make_df(
        spark, "graph_vertices", [(page, page // 10, None) for page in range(301)]
    )
    with Graph.build(edges_df, pages_df, ["copies"]).sum_index() as index:
        state_df, _ = checkpointed(index.at_home(index.vertices))
        inflow_df = index.with_inflow(
            state_df,
            state_df.select(HOME_PARTITION_COL, "id"),
            {"inflow": F.col("src") + 1},
            {"inflow": "copies"},
        )
        expected = [
            (page, sum((src + 1) * copies for src, dst, copies in rows if dst == page))
            for page in range(301)
        ]
        assert_same_rows(inflow_df.select("id", "inflow"), expected)
