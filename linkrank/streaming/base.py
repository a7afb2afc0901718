"""Base class and shared helpers for streaming jobs.

Results must not depend on how late a row arrives, so no job sets a watermark. Unbounded state is
kept in RocksDB or in tables on shared storage, never on the heap.
"""

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linkrank.session import (
    SHUFFLE_PARTITIONS_SETTING,
    optimize_small_file_reads,
    sql_settings,
)
from linkrank.sources.keyed_table import KeyedTable
from linkrank.sources.storage import StoragePath
from linkrank.sources.versions import VersionStore, read_parquet_folders

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

_POLL_SECONDS = 1


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``out`` and resumes from them on restart.

    Snapshot tables retain their last ``retained_versions`` versions to support restarts and slow readers.
    """

    retained_versions = 3

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed micro-batch."""

    def run(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Process all available data and return the result, or trigger a micro-batch every ``interval``.

        If one of the job's queries fails, the others are stopped and the error is raised. ``partitions``
        overrides the session's number of state partitions, which Spark fixes on the first run.
        """
        writers = self.writers(stream)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        partition_settings = (
            {SHUFFLE_PARTITIONS_SETTING: partitions} if partitions else {}
        )
        with optimize_small_file_reads(self.spark), ExitStack() as cleanup:
            queries = []
            with sql_settings(self.spark, STATE_SETTINGS | partition_settings):
                for name, writer in writers.items():
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=f"{self.out}/checkpoints/{name}"
                        )
                    )
                    cleanup.callback(queries[-1].stop)
            while queries:
                queries = [
                    query
                    for query in queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        return self.result()

    def _expire(self, latest_version: int, *tables: VersionStore | KeyedTable) -> None:
        for table in tables:
            table.expire(before=latest_version + 1 - max(2, self.retained_versions))

    def _read_sink(self, name: str, schema: str) -> DataFrame:
        path = f"{self.out}/{name}"
        return read_parquet_folders(
            self.spark, [path] if StoragePath(self.spark, path).exists() else [], schema
        )


def commit_batch(store: VersionStore, batch_df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch exactly once, using its batch ID as the version number.

    A batch replayed after a restart is still evaluated, because evaluation commits its state store updates.
    """
    if batch_id in store.numbers():
        batch_df.write.format("noop").mode("append").save()
    else:
        store.write(batch_id, batch_df)
