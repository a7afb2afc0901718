"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
from itertools import pairwise, product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import bpe, queries
from linkrank.llm.rank_queue import BpeMerger
from linkrank.validation import DataError
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_stored_rows


@pytest.fixture(scope="module")
def ranks():
    return queries.load_default_ranks()


@pytest.fixture(scope="module")
def encode(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, encode):
    rng = random.Random(1)
    texts = [
        "It's <|endoftext|> we'LL  go\x1c\x1f\x85\xa0᠎  　x \n\n",
        " ".join(f"a{chr(code)}1{chr(code)}" for code in range(0x800)),
        "".join(rng.choices("etaoin漢é", k=50_000)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    encoded_df = bpe.encode(make_documents_df(spark, rows), ranks)
    assert collect_rows(encoded_df) == [
        (doc_id, encode(text or "")) for doc_id, text in rows
    ]
    assert collect_rows(bpe.decode(encoded_df, ranks)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [None, [None], [-1], [ranks[b"a"], 10**6], [], [ranks[b"a"]]]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            list(enumerate(id_lists)), "doc_id BIGINT, ids ARRAY<INT>"
        ),
        ranks,
    )
    assert sorted(collect_rows(decoded_df)) == list(
        enumerate([None, None, None, None, b"", b"a"])
    )


def test_corpus_token_digests_match_reference(spark, corpus, encode):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, text, encode(text))
        for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.token_digests(spark, corpus), expected)


@settings(deadline=None, database=None, max_examples=50)
@given(st.text("ab", min_size=1, max_size=40), st.integers())
def test_merges_lowest_rank_first_and_breaks_ties_leftmost(text, seed):
    tokens = [
        bytes(letters)
        for size in (1, 2, 3, 4)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = dict(zip(tokens, random.Random(seed).sample(range(20_000), len(tokens))))
    parts = [letter.encode() for letter in text]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    expected = [ranks[part] for part in parts]
    ids, offsets = BpeMerger(ranks).merge([text.encode(), b"a", text.encode()])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        expected,
        [ranks[b"a"]],
        expected,
    ]


def test_rejects_ranks_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(DataError, match="256"):
        bpe.load_ranks(tmp_path / "ranks")
