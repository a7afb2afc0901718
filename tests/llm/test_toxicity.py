"""Tests for toxicity scoring. Made-up words stand in for toxic terms."""

import random
import zlib

import numpy as np
import pytest

from linkrank.llm import queries
from linkrank.llm.kneser_ney import estimate_models
from linkrank.llm.toxicity import score_toxicity, train_toxicity_model
from tests.compare import collect_rows
from tests.expectations import area_under_curve
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    make_edge_case_rows,
    read_stored_rows,
    table,
    write_corpus,
)

RNG = random.Random(1)
WORDS = [*random_text(RNG, 60).split(), "go", "boil"]


def ordinary(num_words):
    return " ".join(RNG.choices(WORDS, k=num_words)).replace("go boil", "boil go")


@pytest.fixture(scope="module")
def model(spark):
    insult_generators = [
        lambda: "blarg",
        lambda: "go boil",
        lambda: f"snorf{random_text(RNG, 1)}",
    ]
    toxic_texts = [
        f"{ordinary(40)} {insult_generators[i % 3]()} {ordinary(40)}"
        for i in range(300)
    ]
    texts = [
        *toxic_texts,
        *(ordinary(80) for _ in range(900)),
        *[f"blarg bystander {ordinary(40)}"] * 200,
    ]
    labels = [(doc_id, int(not 300 <= doc_id < 1200)) for doc_id in range(len(texts))]
    labels += [(0, 0), (None, 1), (301, None)]
    return train_toxicity_model(
        make_documents_df(spark, [*enumerate(texts), (5, None)]),
        table(spark, "labels", labels),
    )


def test_class_models_are_normalized_and_use_kneser_ney_smoothing():
    prev_tokens = np.array([0, 0, 1, 2])
    tokens = np.array([0, 1, 0, 0])
    toxic_model, non_toxic_model = estimate_models(
        prev_tokens, tokens, np.array([[6, 9], [2, 0], [2, 0], [0, 1]]), 4
    )
    for model in (toxic_model, non_toxic_model):
        for context in range(4):
            assert model.probabilities(
                np.full(4, context), np.arange(4)
            ).sum() == pytest.approx(1)
    continuation = 0.25 / 3 + 1.5 / 3 * 2 / 8
    assert toxic_model.probabilities(prev_tokens[1:2], tokens[1:2]) == pytest.approx(
        1.25 / 8 + 1.5 / 8 * continuation
    )


def test_flags_toxic_words_phrases_and_unseen_inflections_but_not_cooccurring_words(
    spark, model
):
    cases = {
        "BLARG!": 1,
        "go boil": 1,
        "snorfzzzzzz": 1,
        "boil": 0,
        "bystander": 0,
        "unheard": 0,
    }
    texts = [f"{ordinary(30)} and {phrase} and {ordinary(30)}" for phrase in cases]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    assert dict(collect_rows(scored_df.select("doc_id", "predicted"))) == dict(
        enumerate(cases.values())
    )


def test_detects_toxicity_at_end_of_long_document(spark, model):
    prefix = ordinary(50_000)
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate([prefix, prefix + " blarg and" * 2_000])),
        model,
    )
    assert sorted(collect_rows(scored_df.select("doc_id", "predicted"))) == [
        (0, 0),
        (1, 1),
    ]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    rows = collect_rows(
        score_toxicity(make_documents_df(spark, make_edge_case_rows()), model)
    )
    assert [row[0] for row in rows] == [doc_id for doc_id, _ in make_edge_case_rows()]
    assert all(0 <= score < 0.5 and predicted == 0 for _, score, predicted, _ in rows)
    assert [margin for *_, margin in rows[:4]] == [0] * 4


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    labels = dict(read_stored_rows(corpus, "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=read_stored_rows(corpus, "documents", "doc_id", "text"),
        labels=flipped_labels,
    )
    rows = [
        row
        for row in collect_rows(queries.toxicity_scores(spark, data_dir))
        if row[0] in labels
    ]
    assert {row[0] for row in rows if row[1]} == held_out_ids
    toxic_scores, clean_scores = (
        [row[2] for row in rows if row[1] and labels[row[0]] == label]
        for label in (1, 0)
    )
    assert (
        len(toxic_scores) >= 5
        and area_under_curve(toxic_scores, clean_scores) >= 0.95
        and max(clean_scores) < 0.5
    )
