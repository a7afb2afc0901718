"""Tests for shuffling values between sites without their vertex IDs."""

from pyspark.sql.functions import col

from linkrank.operators import graph as graph_module
from linkrank.operators.graph import Graph
from linkrank.operators.site_index import HOME_PARTITION_COL
from linkrank.scratch import checkpointed
from tests.compare import assert_same_rows
from tests.crawls import make_edges_df, make_df
from tests.shuffles import BYTES, measure_shuffles

PAGES, STEPS = range(2_000), (1, 7, 50, 333)


def test_cross_site_inflow_shuffles_at_most_eight_bytes_per_edge(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(graph_module, "SITE_LAYOUT_EDGES", 0)
    edges = [((page + step) % len(PAGES), page) for page in PAGES for step in STEPS]
    pages_df = make_df(spark, "graph_vertices", [(page, page, None) for page in PAGES])
    with Graph.build(make_edges_df(spark, edges), pages_df).sum_index() as index:
        state_df, _ = checkpointed(index.at_home(index.vertices))
        inflow_df = index.with_inflow(
            state_df, state_df.select(HOME_PARTITION_COL, "id"), {"inflow": col("src")}
        ).select("id", "inflow")
        assert_same_rows(
            inflow_df,
            [
                (page, sum((page + step) % len(PAGES) for step in STEPS))
                for page in PAGES
            ],
        )
        assert sum(measure_shuffles(inflow_df, BYTES)) <= 8 * len(edges)
