"""Tests for the end-to-end pipeline and for every query on an empty corpus. All texts are synthetic."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from linkrank.llm import batches, queries
from linkrank.llm.tables import TABLE_COLUMNS
from tests.compare import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    make_edge_case_rows,
    perturb_text,
    write_corpus,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    footer = random_text(rng, 60)
    bodies = {doc_id: random_text(rng, 80) for doc_id in range(100, 130)}
    texts = {
        doc_id: f"{text}\n{perturb_text(rng, footer, 1)}"
        for doc_id, text in bodies.items()
    }
    texts |= {200: texts[100], 201: bodies[101].upper(), 202: "αβγ"}
    rows = [
        (doc_id, text, "en", f"source {doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs_df, sf_dir):
            assert docs_df.columns == TABLE_COLUMNS["documents"]
            stage_inputs.append(collect_rows(docs_df))
            return stage(spark, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = collect_rows(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=rows + make_edge_case_rows())
        )
    )

    raw_ids, identified_ids, cleaned_ids, deduped_ids, mixed_ids = (
        Counter(row[0] for row in rows) for rows in stage_inputs
    )
    assert raw_ids - identified_ids == Counter([0, 1, 2, 3, 202])
    assert identified_ids - cleaned_ids == Counter([4, None, 200])
    assert {
        row[0]: row[1] for row in stage_inputs[2] if 100 <= row[0] < 200
    } == bodies | {100: texts[100]}
    assert all(row[2] == "en" and row[4] == len(row[1]) for row in stage_inputs[2])
    assert cleaned_ids - deduped_ids == Counter([201])
    assert set(mixed_ids) <= set(deduped_ids) and max(mixed_ids.values()) == 2
    digests = Counter(
        (row[0], hashlib.sha256(row[1].encode()).hexdigest()) for row in stage_inputs[4]
    )
    assert Counter((row[0], row[3]) for row in encoded) == digests


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = corpus_pipeline.identify_language(
        spark, make_documents_df(spark, make_edge_case_rows()), ""
    )
    assert [row[0] for row in collect_rows(filtered_df)] == [
        doc_id for doc_id, _ in make_edge_case_rows()[4:]
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.document_licenses,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.document_languages,
        queries.main_texts,
        queries.deduplicated_lines,
        queries.source_mix,
        queries.token_digests,
        queries.nearest_vectors,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(tmp_path))) == []


def test_slice_batches_preserves_rows_and_bounds_slice_size(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 10)
    texts = ["abc", None, "x" * 50, "", "abcd", "abcd", "abcd", "y" * 11]
    input_batches = [
        pa.record_batch({"text": pa.array(rows, pa.string())}) for rows in ([], texts)
    ]
    slices = [
        part["text"].to_pylist()
        for part in batches.slice_batches(input_batches, "text")
    ]
    assert sum(slices, []) == texts and all(
        len("".join(filter(None, part[1:]))) <= 10 for part in slices
    )
