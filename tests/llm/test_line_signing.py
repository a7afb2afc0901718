"""Tests that MinHash signature computation and candidate verification avoid unnecessary work."""

import random
import re
from unittest.mock import Mock

import pytest

from linkrank.llm import line_dedup
from linkrank.llm.line_minhash import LineSimilarity, band_keys
from tests.compare import get_physical_plan, collect_rows
from tests.crawls import make_df
from tests.llm.corpora import make_documents_df, random_text


@pytest.mark.parametrize(
    "similarity",
    [LineSimilarity(), LineSimilarity(bands=3, rows=6), LineSimilarity(rows=1)],
)
def test_passthrough_columns_are_preserved_and_do_not_affect_band_keys(
    spark, similarity
):
    rows = [
        (1, -(2**63), 0, ""),
        (2, 2**63 - 1, None, "short"),
        (3, None, -7, random_text(random.Random(1), 50)),
    ]
    lines_df = make_df(
        spark,
        "key BIGINT, doc_id BIGINT, line_no INT, line STRING",
        [*rows, (4, 4, 4, None)],
    )
    passthrough_df = band_keys(lines_df, similarity, ["doc_id", "line_no"])
    grouped_df = band_keys(lines_df, similarity)
    assert passthrough_df.dtypes == grouped_df.dtypes
    assert sorted(collect_rows(passthrough_df)) == sorted(collect_rows(grouped_df))


def test_shingles_use_two_grouping_keys_and_single_member_stores_no_differences(
    spark, monkeypatch
):
    settle_spy = Mock(wraps=line_dedup.settle)
    open_pairs_spy = Mock(wraps=line_dedup._open_pairs)
    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    monkeypatch.setattr(line_dedup, "_open_pairs", open_pairs_spy)
    line = random_text(random.Random(2), 50)
    deduped_df = line_dedup.dedup_lines(
        make_documents_df(spark, [(1, line), (2, f"{line} end")])
    )
    assert sorted(collect_rows(deduped_df)) == [(1, line, 1, 0), (2, "", 1, 1)]
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*?)\]",
        get_physical_plan(settle_spy.call_args_list[0].args[0]),
    )
    assert max(len(keys.split(",")) for keys in grouping_keys) == 2
    assert collect_rows(
        open_pairs_spy.call_args.args[0].select("alike", "differences")
    ) == [(True, None)]
