"""Tests for link prediction candidate generation, before the top targets per source are selected."""

from unittest.mock import Mock

from linkrank.learning import link_prediction
from tests.compare import assert_same_rows
from tests.crawls import make_edges_df, make_df, make_skewed_tables


def test_candidate_list_yields_five_unlinked_targets_regardless_of_out_degree(
    spark, tmp_path, monkeypatch
):
    tables = make_skewed_tables()
    edges_df = make_edges_df(spark, tables["graph_edges"])
    pages_df = make_df(spark, "graph_vertices", tables["graph_vertices"])
    baseline_df, _ = link_prediction.predict_links(
        edges_df, pages_df, f"{tmp_path}/rows"
    )

    original_list_heads = link_prediction._list_heads
    monkeypatch.setattr(
        link_prediction,
        "_list_heads",
        list_heads_spy := Mock(wraps=original_list_heads),
    )
    monkeypatch.setattr(link_prediction, "_TARGETS_IN_A_ROW", 2)
    assert_same_rows(
        link_prediction.predict_links(edges_df, pages_df, f"{tmp_path}/mixed")[0],
        baseline_df,
    )

    candidates_df = original_list_heads(*list_heads_spy.call_args_list[0].args)
    assert {row["count"] for row in candidates_df.groupBy("src").count().collect()} == {
        5
    }
    assert candidates_df.join(edges_df, ["src", "dst"]).isEmpty()
