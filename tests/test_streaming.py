"""Tests for streaming jobs with restarts and out-of-order input."""

import datetime
import itertools
import os

import pyarrow.parquet as pq
import pytest
from linkrank.sources.text_folder import TextFolder
from linkrank.streaming.edge_ingest import EdgeIngest
from tests.compare import assert_same_rows
from tests.crawls import make_arrow_table, change


def delete_last_commit(output_dir):
    """Simulate a crash after the last micro-batch was written but before it was committed."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def deliver(landing_dir, file_name, rows):
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table("edge_changes", rows), landing_dir / file_name)


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    (landing_dir / "later").mkdir(parents=True)
    job = EdgeIngest(spark, str(output_dir))
    (landing_dir / "a").write_text(f"1,2\n1,2 {2**64},1")
    job.run(TextFolder(spark, str(landing_dir)).stream_lines(1))
    delete_last_commit(output_dir)
    (landing_dir / "later" / "b").write_text("1,2\n3,4")
    assert_same_rows(
        job.run(TextFolder(spark, str(landing_dir)).stream_lines(1)),
        [(1, 2, 3, 2), (3, 4, 1, 1)],
    )
    assert_same_rows(job.quarantined(), [("a", f"{2**64},1")])
