"""Tests for pruning intermediate co-citation candidate pairs."""

from unittest.mock import Mock

from linkrank.operators import cocitation
from linkrank.plans import structure_sql
from tests.compare import assert_matches_sql, collect_rows
from tests.crawls import make_edges_df, write_crawl


def test_prunes_pairs_that_cannot_reach_threshold_even_with_hubs(
    spark, tmp_path, monkeypatch
):
    # Each grid page has one source for its row and one for its column, so any two pages share at most one of them.
    grid_edges = [
        (src, page) for page in range(36) for src in (100 + page // 6, 200 + page % 6)
    ]
    edges = (
        grid_edges
        + [(300, page) for page in (0, 1, *range(50, 60))]
        + [(301, 20), (301, 21)]
    )
    with_hubs_spy = Mock(wraps=cocitation._with_hubs)
    monkeypatch.setattr(cocitation, "_with_hubs", with_hubs_spy)
    result_df = cocitation.find_cocited_pages(
        make_edges_df(spark, edges), hub_targets=10
    )
    assert_matches_sql(
        result_df,
        write_crawl(tmp_path, {"graph_edges": edges}),
        structure_sql.COCITED_PAGES,
    )
    assert sorted(
        collect_rows(with_hubs_spy.call_args.args[0].select("src", "dst"))
    ) == [(0, 1), (20, 21)]
