"""Tests for listing and reading folders inside Spark tasks."""

import gzip
from unittest.mock import patch

from pyspark.sql import DataFrameReader

from linkrank.sources import text_folder
from linkrank.sources.text_folder import TextFolder
from tests.compare import assert_same_rows

DATA_FILE_NAMES = ["a", "deep/er/b c+%20", "deep/_part=1/é", "odd[1]/{x}*"]
MARKER_FILE_NAMES = ["_SUCCESS", ".hidden", "_temporary/a", "deep/a._COPYING_"]


def write_files(folder, names, content):
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def test_spark_reader_lists_only_large_and_compressed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_folder, "SMALL_FILE_BYTES", 100, raising=False)
    write_files(tmp_path, DATA_FILE_NAMES + MARKER_FILE_NAMES, b"1,2\r\n")
    write_files(tmp_path, ["odd[1]/large {a,b}"], b"1,2" + b"\n" * 200)
    write_files(tmp_path, ["deep/packed.gz"], gzip.compress(b"1,2"))
    with patch.object(
        DataFrameReader, "text", autospec=True, side_effect=DataFrameReader.text
    ) as read_text_spy:
        lines_df = TextFolder(spark, str(tmp_path)).verbatim_lines()
    assert_same_rows(
        lines_df,
        [
            (name, "1,2")
            for name in [*DATA_FILE_NAMES, "odd[1]/large {a,b}", "deep/packed.gz"]
        ],
    )
    for call in read_text_spy.call_args_list:
        assert (
            len(spark.read.text(call.args[1], recursiveFileLookup=True).inputFiles())
            == 2
        )


def test_reads_same_lines_from_hadoop_only_filesystem(spark, tmp_path):
    write_files(tmp_path, DATA_FILE_NAMES + MARKER_FILE_NAMES, b"1,2\r\n")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listing.link./in", tmp_path.as_uri()
    )
    assert_same_rows(
        TextFolder(spark, "viewfs://listing/in").verbatim_lines(),
        [(name, "1,2") for name in DATA_FILE_NAMES],
    )
