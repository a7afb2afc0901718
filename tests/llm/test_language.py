"""Tests for language identification, using synthetic languages with different alphabets."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import queries
from linkrank.llm.batches import lengths_to_offsets
from linkrank.llm.language import identify_languages, train_language_model
from linkrank.llm.viterbi import (
    viterbi_decode,
    make_penalty_transition,
    make_weighted_transition,
)
from linkrank.llm.words import letter_table, split_words
from tests.compare import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    make_edge_case_rows,
    read_stored_rows,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghxyzé", "cc": "абвгдежз", "dd": "漢字語文"}
RNG = random.Random(1)


def random_text_in_language(language, num_words):
    return random_text(RNG, num_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, random_text_in_language(language, 200), language)
        for language in ALPHABETS
        for _ in range(30)
    ]
    edge_case_rows = [(2, None, "aa"), (None, "abc", None), (3, "12", "ee")]
    return train_language_model(
        make_documents_df(spark, rows + edge_case_rows), documents_per_language=20
    )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        (language, random_text_in_language(language, num_words))
        for language, num_words in [("aa", 20), ("bb", 60), ("cc", 10), ("aa", 10)]
    ]
    text = " 😀 ".join(part for _, part in parts)
    [(_, language, score, spans)] = collect_rows(
        identify_languages(make_documents_df(spark, [(1, text)]), model)
    )
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == parts
    assert language == "bb" and score == pytest.approx(0.6, abs=0.06)


def test_switch_penalty_prevents_new_span_for_ambiguous_word(spark, model):
    docs_df = make_documents_df(spark, [(1, "bad cab faced badge ex cafe beach dab")])
    assert [
        len(identify_languages(docs_df, model, penalty).first().spans)
        for penalty in (0.1, 12)
    ] == [3, 1]


def test_long_text_is_not_truncated(spark, model):
    text = f"{random_text_in_language('aa', 10_000)} {random_text_in_language('bb', 20_000)}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_handles_edge_case_rows_and_unknown_scripts(spark, model):
    rows = collect_rows(
        identify_languages(
            make_documents_df(spark, [*make_edge_case_rows(), (20, "́"), (21, "αβγ")]),
            model,
        )
    )
    assert model.languages == list(ALPHABETS)
    assert [row[0] for row in rows if row[1] == "und"] == [0, 1, 2, 3, 20]
    assert [row[0] for row in rows if row[2] == 0] == [0, 1, 2, 3, 20, 21]
    assert len(rows) == len(make_edge_case_rows()) + 2 and all(
        0 <= row[2] <= 1 for row in rows
    )


def test_accuracy_is_high_on_held_out_documents(spark, corpus):
    labels = dict(read_stored_rows(corpus, "documents", "doc_id", "lang"))
    is_correct = [
        labels[row[0]] == row[2]
        for row in collect_rows(queries.document_languages(spark, corpus))
        if row[1]
    ]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize("uniform", [True, False])
def test_viterbi_matches_brute_force(uniform):
    rng = np.random.default_rng(2)
    offsets = lengths_to_offsets([3, 0, 6, 1, 6, 4, 0])
    scores = rng.normal(size=(20, 3))
    weights = rng.normal(size=(20, 3, 3))
    if uniform:
        weights[:] = 0.7 * (np.eye(3) - 1)
    decoded = viterbi_decode(
        scores,
        offsets,
        (
            make_penalty_transition(0.7, 3)
            if uniform
            else make_weighted_transition(weights)
        ),
    )

    def score_path(start, path):
        transition_score = sum(
            weights[start + i + 1, a, b] for i, (a, b) in enumerate(pairwise(path))
        )
        return transition_score + sum(
            scores[start + i, state] for i, state in enumerate(path)
        )

    for start, end in pairwise(offsets):
        paths = product(range(3), repeat=end - start)
        assert tuple(decoded[start:end]) == max(
            paths, key=lambda path: score_path(start, path)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aB é́漢𠀀😀1.\n\x00")))
def test_split_words_returns_runs_of_letters_and_marks(texts):
    words = split_words(pa.array(texts, pa.string()), letter_table())
    vocabulary = [
        "".join(map(chr, words.letters[start : end - 1]))
        for start, end in pairwise(words.spellings)
    ]
    for text, (first, end) in zip(texts, pairwise(words.offsets), strict=True):
        expected = [
            (*match.span(), match[0].lower())
            for match in regex.finditer(r"[\p{L}\p{M}]+", text or "")
        ]
        assert [
            (words.starts[i], words.ends[i], vocabulary[words.entries[i]])
            for i in range(first, end)
        ] == expected
