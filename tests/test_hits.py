"""Tests for the shuffle volume of a HITS (hubs and authorities) iteration."""

from linkrank.operators import hits
from linkrank.scratch import checkpointed
from tests.compare import assert_same_rows
from tests.crawls import make_edges_df
from tests.shuffles import BYTES, measure_shuffles


def test_iteration_shuffles_at_most_two_values_per_edge(
    spark, as_if_large, monkeypatch
):
    shuffle_bytes = []

    def measure_and_checkpoint(df, *args, **kwargs):
        shuffle_bytes.append(sum(measure_shuffles(df, BYTES)))
        return checkpointed(df, *args, **kwargs)

    monkeypatch.setattr(hits, "checkpointed", measure_and_checkpoint)
    pages = range(2_000)
    ring_edges = [
        (page, (page + offset) % len(pages))
        for page in pages
        for offset in (1, 7, 50, 333)
    ]
    scores_df = hits.compute_hits_scores(make_edges_df(spark, ring_edges), 3)
    assert_same_rows(
        scores_df, [(page, 1 / len(pages), 1 / len(pages)) for page in pages]
    )
    assert 0 < max(shuffle_bytes) <= 2 * 8 * len(ring_edges)
