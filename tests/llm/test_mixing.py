"""Tests for data mixing: per-source targets and balanced, unbiased sampling."""

import random
from collections import defaultdict

import numpy as np
import pytest

from linkrank.llm import cube, mixing, queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_stored_rows


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if weights[name] * budget_per_weight > 2 * sizes[name]
        ]
        if not capped:
            return targets | {
                name: weight * budget_per_weight for name, weight in weights.items()
            }
        for name in capped:
            targets[name] = 2 * sizes[name]
            del weights[name]


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    targets = reference_targets(
        {name: sum(row.size for row in rows) for name, rows in rows_by_source.items()}
    )
    for name, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert all(row.target == pytest.approx(targets[name]) for row in rows)
        assert all(
            row.copies in (0, 1, 2) and row.taken == row.copies * row.size
            for row in rows
        )
    return rows_by_source


def test_corpus_sources_meet_targets(spark, corpus):
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text")
    }
    rows_by_source = group_by_source(queries.source_mix(spark, corpus))
    assert {
        row.doc_id: row.size for rows in rows_by_source.values() for row in rows
    } == sizes
    for rows in rows_by_source.values():
        assert sum(row.taken for row in rows) == pytest.approx(
            rows[0].target, rel=0.005
        )


def test_blockwise_sampling_of_large_source_is_balanced_and_deterministic(spark):
    rng = random.Random(1)
    names = ["Z", "a", "hot", "hot", "hot", "é", "😀", "￿", None]
    texts = ("w " * int(rng.lognormvariate(3, 1) + 1) for _ in range(3_000))
    rows = [
        (doc_id, text, None, rng.choice(names)) for doc_id, text in enumerate(texts)
    ]
    plans = [
        mixing.plan_mix(
            make_documents_df(spark, input_rows),
            mixing.round_robin_weights([5, 2, 1]),
            1.5,
            2,
            block_size=100,
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert_same_rows(*plans)
    for rows in group_by_source(plans[0]).values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, abs=30)
        assert sum(row.copies for row in rows) == pytest.approx(
            len(rows) * rows[0].target / rows[0].source_size, abs=3
        )


def test_plan_includes_edge_case_rows(spark):
    [rows] = group_by_source(
        mixing.plan_mix(
            make_documents_df(spark, make_edge_case_rows()),
            mixing.round_robin_weights([5]),
            1.5,
            2,
        )
    ).values()
    assert len(rows) == len(make_edge_case_rows())
    assert sorted(row.doc_id for row in rows if row.copies == 0) == [0, 1, 2]


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b", "en", "web"),
            (1, "a b", "en", "web"),
            (2, "c d", "en", "ads"),
            (None, "e"),
        ],
    )
    mixed_df = mixing.mix_documents(
        docs_df, mixing.weights_by_source({"web": 1}), budget=5, max_epochs=3
    )
    assert (
        mixed_df.columns == docs_df.columns
        and collect_rows(mixed_df) == collect_rows(docs_df)[:1] * 3
    )


@pytest.mark.parametrize(
    "sizes", [np.arange(1.0, 121) ** 2, np.full(120, 7.0), np.append(np.ones(119), 50)]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng = np.random.default_rng(1)
    inclusion_probs = rng.uniform(0.1, 0.9, len(sizes))
    samples = np.array(
        [cube.run_flight_phase(inclusion_probs, sizes, rng, rest=2) for _ in range(150)]
    )
    assert cube.is_undecided(samples).sum(axis=1).max() <= 2
    assert samples.sum(axis=1) == pytest.approx(
        inclusion_probs.sum()
    ) and samples @ sizes == pytest.approx(inclusion_probs @ sizes)
    assert samples.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.15)
