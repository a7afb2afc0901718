"""Streaming ingestion of edge-list files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when
from pyspark.sql.streaming import DataStreamWriter

from linkrank.operators.edge_text import (
    match_pairs,
    filter_matched_edges,
    filter_oversized_matches,
)
from linkrank.sources.storage import StoragePath
from linkrank.sources.text_folder import TextFolder
from linkrank.streaming.base import StreamJob

_SCHEMA = "file_path STRING, src BIGINT, dst BIGINT, oversized STRING, status STRING"


class EdgeIngest(StreamJob):
    """Appends the edges in a stream of ``file_path, line`` rows to ``<out>/matches``, exactly once.

    Matches that overflow BIGINT go to the ``status=quarantined`` partition of the same table, in the same commit.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        status = when(col("oversized").isNull(), "loaded").otherwise("quarantined")
        writer = match_pairs(stream, "line").withColumn("status", status).writeStream
        return {
            "matches": writer.format("parquet")
            .partitionBy("status")
            .option("path", f"{self.out}/matches")
        }

    def take(self, folder: TextFolder, files_per_batch: int) -> DataFrame:
        """Ingest new plain files from a folder of any size and return the result."""
        file_log_path = f"{self.out}/arrivals"
        checkpoint_path = f"{self.out}/checkpoints"
        if (
            StoragePath(self.spark, checkpoint_path).exists()
            and not StoragePath(self.spark, file_log_path).exists()
        ):
            # The job started on Spark's built-in file source, so only its checkpoint tracks the processed files.
            return self.run(folder.stream_lines(files_per_batch))
        return self.run(folder.stream_arrivals(file_log_path, files_per_batch))

    def edges(self) -> DataFrame:
        """Return ``file_path, src, dst`` for every edge ingested so far."""
        return filter_matched_edges(self._matches("loaded"))

    def quarantined(self) -> DataFrame:
        """Return ``file_path, pair`` for every match with an ID that overflows BIGINT."""
        return filter_oversized_matches(self._matches("quarantined"))

    def result(self) -> DataFrame:
        """Return ``src, dst, copies, files``: the occurrence count and distinct file count for each edge."""
        return (
            self.edges()
            .groupBy("src", "dst")
            .agg(count("*").alias("copies"), count_distinct("file_path").alias("files"))
        )

    def _matches(self, status: str) -> DataFrame:
        return (
            self._read_sink("matches", _SCHEMA)
            .filter(col("status") == status)
            .drop("status")
        )
