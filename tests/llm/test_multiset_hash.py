"""Tests for multiset fingerprints: equality, incremental updates and similarity."""

import random

import pytest

from linkrank.llm.multiset_hash import (
    apply_edits,
    fingerprint_documents,
    fingerprint_versions,
)
from tests.compare import collect_rows
from tests.llm.corpora import make_documents_df, random_text, make_edge_case_rows


def compute_fingerprints(spark, texts):
    rows = collect_rows(
        fingerprint_documents(make_documents_df(spark, enumerate(texts)))
    )
    return [fingerprint for _, fingerprint in sorted(rows)]


def test_fingerprint_ignores_order_but_not_multiplicity_or_content(spark):
    texts = ["a\nbb\na", "bb\n\na\na\n", "a\nbb", "a\nbb\nbb", "a\nbB\na", "abba"]
    original, reordered, *others = compute_fingerprints(spark, texts)
    assert original == reordered and len({original, *others}) == 5


def test_incremental_update_matches_full_recomputation(spark):
    shared_text = "\n".join(map(str, range(10_000)))
    before, after, insert_only = compute_fingerprints(
        spark,
        [f"old\n{shared_text}\nold", f"{shared_text}\nold\nnew é\nnew é", "new é"],
    )
    edits = [
        (0, before, "old", "new é\nnew é"),
        (1, before, None, None),
        (2, None, "", "new é"),
    ]
    schema = "doc_id BIGINT, fingerprint BINARY, deleted STRING, inserted STRING"
    edited_df = apply_edits(spark.createDataFrame(edits, schema))
    assert sorted(collect_rows(edited_df)) == [
        (0, after),
        (1, before),
        (2, insert_only),
    ]


def test_similarity_approximates_fraction_of_shared_text(spark):
    rng = random.Random(1)
    paragraphs = [random_text(rng, 30) for _ in range(40)]
    versions = [
        "\n".join(paragraphs[start : start + 20]) for start in (0, 0, 5, 10, 20)
    ] + [None]
    versions_df = spark.createDataFrame(
        [(0, versions), (1, [None, ""]), (2, None)],
        "doc_id BIGINT, versions ARRAY<STRING>",
    )
    populated_row, empty_row, null_row = sorted(
        collect_rows(fingerprint_versions(versions_df))
    )
    assert populated_row[1] == compute_fingerprints(spark, versions)
    assert populated_row[2][:2] == [1, 1] and populated_row[2][2:] == pytest.approx(
        [0.75, 0.5, 0, 0], abs=0.2
    )
    assert empty_row[2] == [1, 1] and null_row == (2, [], [])


def test_preserves_edge_case_rows(spark):
    rows = collect_rows(
        fingerprint_documents(make_documents_df(spark, make_edge_case_rows()))
    )
    assert [doc_id for doc_id, _ in rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert [doc_id for doc_id, fingerprint in rows if not any(fingerprint)] == [0, 1]
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
