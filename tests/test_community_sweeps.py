"""Tests for the community detection sweeps that reassign vertices to communities."""

from linkrank.learning import communities
from linkrank.operators import joins
from linkrank.scratch import checkpointed
from tests.compare import assert_same_rows
from tests.crawls import make_edges_df, make_skewed_tables
from tests.shuffles import measure_shuffles


def test_sweep_shuffles_neighbour_messages_once(spark, as_if_large, monkeypatch):
    shuffle_row_counts = []

    def measure_and_checkpoint(df, replacing):
        shuffle_row_counts.append(measure_shuffles(df))
        return checkpointed(df, replacing)

    monkeypatch.setattr(communities, "checkpointed", measure_and_checkpoint)
    ring_edges = [
        (page, (page + offset) % 100) for page in range(100) for offset in range(1, 7)
    ]
    communities.detect_communities(make_edges_df(spark, ring_edges), levels=1, sweeps=2)
    # Over two sweeps, each vertex is eligible to move once and receives one message per neighbour.
    (first_sweep_rows,), (second_sweep_rows,) = shuffle_row_counts[1::2]
    assert first_sweep_rows + second_sweep_rows == 2 * len(ring_edges)


def test_hot_key_handling_does_not_change_community_assignments(
    spark, as_if_large, monkeypatch
):
    edges_df = make_edges_df(spark, make_skewed_tables()["graph_edges"])
    skew_aware_df, _ = communities.detect_communities(edges_df, levels=1, sweeps=2)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10_000)
    assert_same_rows(
        communities.detect_communities(edges_df, levels=1, sweeps=2)[0], skew_aware_df
    )
