"""Tests for streaming ingestion from folders tracked by a file ledger."""

import gzip

import pytest
from linkrank.sources import text_folder
from linkrank.sources.text_folder import TextFolder
from linkrank.streaming.edge_ingest import EdgeIngest
from tests.compare import assert_same_rows
from tests.test_streaming import delete_last_commit


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing" / "later").mkdir(parents=True)
    return tmp_path / "landing"


def test_split_files_are_ingested_exactly_once_across_restart(
    spark, tmp_path, landing, monkeypatch
):
    monkeypatch.setattr(text_folder, "SMALL_FILE_BYTES", 4)
    job = EdgeIngest(spark, str(tmp_path / "out"))
    folder = TextFolder(spark, str(landing))
    (landing / "a").write_text(f"1,2\n1,2 {2**64},1\r\n\n\n55,66\r55,66")
    job.take(folder, 1)
    delete_last_commit(tmp_path / "out")
    (landing / "later" / "b").write_text("\ufeff1,2\n3,4\n")
    assert_same_rows(job.take(folder, 1), [(1, 2, 3, 2), (3, 4, 1, 1), (55, 66, 2, 1)])
    assert_same_rows(job.quarantined(), [("a", f"{2**64},1")])


def test_resuming_job_started_without_ledger_creates_no_duplicates(
    spark, tmp_path, landing
):
    job = EdgeIngest(spark, str(tmp_path / "out"))
    folder = TextFolder(spark, str(landing))
    (landing / "a").write_text("1,2")
    job.run(folder.stream_lines(1))
    assert_same_rows(job.take(folder, 1), [(1, 2, 1, 1)])


def test_rejects_compressed_files(spark, tmp_path, landing):
    (landing / "a.gz").write_bytes(gzip.compress(b"1,2"))
    with pytest.raises(ValueError, match="compressed"):
        TextFolder(spark, str(landing)).stream_arrivals(str(tmp_path / "ledger"), 1)
