"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import random
from unittest.mock import Mock

import pytest

from linkrank.llm import line_dedup, queries
from linkrank.llm.line_minhash import LineSimilarity, band_keys
from linkrank.llm.line_minhash_arrays import array_band_keys
from linkrank.llm.tables import read_corpus_table
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.crawls import make_df
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    make_edge_case_rows,
    perturb_text,
    brute_force_components,
    write_corpus,
)

parametrize_band_key_functions = pytest.mark.parametrize(
    "sign", [array_band_keys, band_keys]
)


def shingles(line):
    return frozenset(line[start : start + 8] for start in range(max(1, len(line) - 7)))


def jaccard(left, right):
    return len(left & right) / len(left | right)


def reference_dedup(rows):
    texts = {doc_id: text for doc_id, text in rows if doc_id is not None}
    line_shingles = {
        (doc_id, line_no): shingles(line.strip(" \t\r"))
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
        if line.strip(" \t\r")
    }
    roots = brute_force_components(
        line_shingles, lambda a, b: jaccard(line_shingles[a], line_shingles[b]) >= 0.8
    )
    for doc_id, text in texts.items():
        line_keys = [
            (doc_id, line_no) for line_no in range((text or "").count("\n") + 1)
        ]
        retained_lines = [
            line
            for key, line in zip(line_keys, (text or "").split("\n"))
            if roots.get(key, key) == key
        ]
        yield doc_id, text and "\n".join(retained_lines), sum(
            key in line_shingles for key in line_keys
        ), len(line_keys) - len(retained_lines)


def make_near_duplicate_rows():
    rng = random.Random(1)
    base_lines = [
        random_text(rng, num_words, "abcdéñ漢😀") for num_words in (3, 20, 40, 40, 80)
    ]
    edit_chain = [random_text(rng, 60)]
    for _ in range(25):
        edit_chain.append(perturb_text(rng, edit_chain[-1], 1))
    lines = [
        perturb_text(rng, rng.choice(base_lines), rng.choice([0, 1, 1, 2, 9]))
        for _ in range(150)
    ]
    lines += [*edit_chain, *(random_text(rng, 10) for _ in range(40))]
    lines += [*["Share this page"] * 100, " Share this page\r", "", ""]
    rng.shuffle(lines)
    padded_row = (200, "\tShare this page\nShare this page \n \r\né\né\t")
    return [
        *make_edge_case_rows(),
        *((100 + i, "\n".join(lines[i::60])) for i in range(60)),
        padded_row,
    ]


def test_keeps_first_line_of_each_cluster(spark, tmp_path):
    rows = make_near_duplicate_rows()
    assert_same_rows(
        queries.deduplicated_lines(spark, write_corpus(tmp_path, documents=rows)),
        reference_dedup(rows),
    )


def test_native_signatures_match_reference_without_python_udfs(
    spark, tmp_path, monkeypatch
):
    rows = make_near_duplicate_rows()
    settle_spy = Mock(wraps=line_dedup.settle)
    monkeypatch.setattr(line_dedup, "settle", settle_spy)

    docs_df = read_corpus_table(
        spark, write_corpus(tmp_path, documents=rows), "documents"
    )
    deduped_df = line_dedup.dedup_lines(docs_df, sign=band_keys)
    assert_same_rows(deduped_df, reference_dedup(rows))
    plans = "".join(
        get_physical_plan(df)
        for df in [deduped_df, *(call.args[0] for call in settle_spy.call_args_list)]
    )
    assert not any(
        operator in plans
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_query_runs_no_python_on_executors(spark, tmp_path, monkeypatch):
    settle_spy = Mock(wraps=line_dedup.settle)
    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    deduped_df = queries.deduplicated_lines(
        spark, write_corpus(tmp_path, documents=[(1, "a line"), (2, "a line")])
    )
    plans = "".join(
        get_physical_plan(df)
        for df in [deduped_df, *(call.args[0] for call in settle_spy.call_args_list)]
    )
    assert not any(operator in plans for operator in ("Python", "Arrow", "Pandas"))


def test_large_cluster_matches_reference_without_all_pairs_comparison(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(2)
    original = random_text(rng, 60)
    rows = [
        (doc_id, perturb_text(rng, original, rng.choice([1, 1, 2, 2, 4])))
        for doc_id in range(400)
    ]
    verified_spy = Mock(wraps=line_dedup._verified)
    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    assert_same_rows(
        line_dedup.dedup_lines(make_documents_df(spark, rows)), reference_dedup(rows)
    )
    assert verified_spy.call_args.args[0].count() < 400 * 399 / 2 / 20


@parametrize_band_key_functions
def test_lsh_recall_is_high_at_similarity_threshold(spark, sign):
    rng = random.Random(3)
    lines = [random_text(rng, 200)[: 7 + 5 * rng.randint(1, 100)] for _ in range(600)]
    truncated = [line[: 7 + (len(line) - 7) * 4 // 5] for line in lines]
    assert {jaccard(shingles(a), shingles(b)) for a, b in zip(lines, truncated)} == {
        0.8
    }
    bands_df = sign(
        make_df(spark, "key BIGINT, line STRING", enumerate(lines + truncated)),
        LineSimilarity(),
    )
    bands = dict(collect_rows(bands_df))
    assert (
        sum(not set(bands[key]).isdisjoint(bands[key + 600]) for key in range(600))
        >= 0.985 * 600
    )
    assert all(set(bands[key]).isdisjoint(bands[key + 1]) for key in range(599))


@parametrize_band_key_functions
def test_computes_signature_for_long_line_with_few_distinct_shingles(spark, sign):
    lines = [
        "ab " * 9_000,
        "ab " * 20,
        "a" * 30_000 + "b" * 20_000 + "c" * 20_000 + "d" * 10_000,
    ]
    bands = dict(
        collect_rows(
            sign(
                make_df(spark, "key BIGINT, line STRING", enumerate(lines)),
                LineSimilarity(),
            )
        )
    )
    assert bands[0] == bands[1] and len(bands[2]) == 10


def word_runs(words, length):
    return "".join(f"{word} " * length for word in words).strip()


def padded_columns(words, length):
    return "".join(word.ljust(6 * length, ".") for word in words)


def random_eight_words(rng):
    """Return eight random five-letter words for building repetitive test lines."""
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(8)]


@parametrize_band_key_functions
@pytest.mark.parametrize("layout", [word_runs, padded_columns])
def test_same_shingles_give_same_signature_regardless_of_line_length(
    spark, sign, layout
):
    words = random_eight_words(random.Random(5))
    lines = [layout(words, length) for length in (3, 10, 100, 1_000)]
    assert len(set(map(shingles, lines))) == 1
    bands_df = sign(
        make_df(spark, "key BIGINT, line STRING", enumerate(lines)), LineSimilarity()
    )
    assert len({tuple(bands) for _, bands in collect_rows(bands_df)}) == 1


@pytest.mark.parametrize("layout", [word_runs, padded_columns])
def test_removes_near_duplicates_of_repetitive_lines(spark, layout):
    rng = random.Random(6)
    word_lists = [random_eight_words(rng) for _ in range(100)]
    pairs = [(layout(words, 20), f"{layout(words, 50)} end") for words in word_lists]
    assert all(0.9 <= jaccard(*map(shingles, pair)) < 1 for pair in pairs)
    rows = list(enumerate(map("\n".join, pairs)))
    deduped_df = line_dedup.dedup_lines(make_documents_df(spark, rows))
    assert deduped_df.where("n_removed = 1").count() == len(pairs)
    assert_same_rows(deduped_df, reference_dedup(rows))


def test_signature_is_independent_of_row_order(spark):
    rng = random.Random(4)
    lines = list(
        enumerate(
            [
                "",
                None,
                *(
                    random_text(rng, num_words, "abcé漢😀")
                    for num_words in [1, 2, 9, 20_000] * 5
                ),
            ]
        )
    )
    dfs = [
        make_df(spark, "key BIGINT, line STRING", rows).coalesce(1)
        for rows in (lines, lines[::-1])
    ]
    forward_bands, reversed_bands = (
        dict(collect_rows(array_band_keys(df, LineSimilarity()))) for df in dfs
    )
    assert forward_bands == reversed_bands and forward_bands[0] == forward_bands[1]


@pytest.mark.parametrize("options", [{"threshold": 0}, {"shingle": 0}, {"bands": 1.5}])
def test_rejects_invalid_parameters(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        LineSimilarity(**options)
