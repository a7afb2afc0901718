"""Tests for materializing scratch tables."""

from pathlib import Path
from urllib.parse import urlsplit

from linkrank.scratch import materialize
from tests.compare import assert_same_rows
from tests.crawls import make_df


def test_sorted_ids_compress_to_under_one_byte_each(spark):
    ids_df = materialize(spark.range(2**40, 2**40 + 300_000, 3, numPartitions=1))
    assert (
        sum(
            Path(urlsplit(file_uri).path).stat().st_size
            for file_uri in ids_df.inputFiles()
        )
        < ids_df.count()
    )


def test_extreme_values_and_nulls_round_trip(spark):
    rows = [
        (-(2**63), 2**31 - 1, 0.1, True),
        (2**63 - 1, -(2**31), 1e308, False),
        (None, None, None, None),
    ] * 100
    assert_same_rows(
        materialize(
            make_df(spark, "a BIGINT, b INT, c DOUBLE, d BOOLEAN", rows).coalesce(1)
        ),
        rows,
    )
