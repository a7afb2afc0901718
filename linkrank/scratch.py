"""Materialize intermediate results on shared storage.

All data is stored under ``spark.checkpoint.dir``, so it survives executor loss. There are two ways to
truncate lineage:

* ``checkpointed`` is cheaper and preserves the DataFrame's partitioning.
* ``stage_table`` and ``materialize`` write Parquet, which enables column pruning and accurate size statistics.
  A checkpoint only inherits its plan's size estimate, which is squared by every self-join.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from linkrank.session import sql_settings
from linkrank.sources.storage import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files upstream of a checkpoint are never reread, but by default they remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

# IDs and counts use few of their 64 bits, so Parquet v2's bit-packed delta encoding stores them compactly.
_NUMERIC_PARQUET_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}
_NUMERIC_TYPES = {"boolean", "int", "bigint", "double"}

_run_folders: dict[tuple[str, str], str] = {}
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_cleanups: ContextVar[list[Callable[[], None]]] = ContextVar("scope_cleanups")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="linkrank-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    root = get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _run_folders:
        folder = f"{root.rstrip('/')}/linkrank-{uuid.uuid4().hex}"
        storage_path = StoragePath(spark, folder)
        storage_path.file_system.mkdirs(storage_path.location)
        storage_path.file_system.deleteOnExit(storage_path.location)
        _run_folders[key] = folder
    return f"{_run_folders[key]}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class StagedTable:
    """A scratch table with the row count and aggregate metrics observed during the write."""

    table: DataFrame
    rows: int
    totals: dict[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the files written by ``stage_table``. The table cannot be read afterwards."""
        _delete_folder(self.table.sparkSession, self._folder)


def stage_table(table: DataFrame, **aggregates: Column) -> StagedTable:
    """Write a scratch table, computing its row count and the given aggregates in the same pass."""
    spark = table.sparkSession
    folder = make_scratch_path(spark, "stage")
    observed_df, observation = _observe_metrics(
        table, {"rows": count("*"), **aggregates}
    )
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        # Dictionary encoding takes a third of the write time for IDs and ranks without reducing their size.
        "parquet.enable.dictionary": any(
            dtype == "string" for _, dtype in table.dtypes
        ),
    }
    if all(dtype in _NUMERIC_TYPES for _, dtype in table.dtypes):
        options |= _NUMERIC_PARQUET_OPTIONS
    observed_df.write.options(**options).parquet(folder)
    metrics = observation.get
    staged = StagedTable(
        spark.read.schema(table.schema).parquet(folder),
        metrics.pop("rows"),
        metrics,
        folder,
    )
    _scope_cleanups.get([]).append(staged.discard)
    return staged


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables and checkpoints on exit, so long-running jobs do not accumulate them."""
    token = _scope_cleanups.set([])
    try:
        yield
    finally:
        for cleanup in _scope_cleanups.get():
            cleanup()
        _scope_cleanups.reset(token)


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back to avoid recomputation."""
    return stage_table(table).table


def checkpointed(
    table: DataFrame,
    previous_checkpoint: DataFrame | None = None,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Take a reliable checkpoint, computing the given aggregates in the same pass.

    If ``previous_checkpoint`` was returned by this function, its files are deleted once the new ones are written.
    """
    spark = table.sparkSession
    get_checkpoint_root(spark)
    observed_df, observation = (
        _observe_metrics(table, aggregates) if aggregates else (table, None)
    )
    with sql_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        # A DataFrame captures this setting at creation, so create a new one with select("*").
        result = observed_df.select("*").checkpoint()
    _checkpoint_folders[result] = (
        result._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _scope_cleanups.get([]).append(
        partial(_delete_folder, spark, _checkpoint_folders[result])
    )
    if previous_checkpoint is not None:
        discard_checkpoint(previous_checkpoint)
    return result, observation.get if observation else {}


def discard_checkpoint(table: DataFrame) -> None:
    """Delete the files of a DataFrame returned by ``checkpointed``. This is a no-op for any other DataFrame."""
    if table in _checkpoint_folders:
        _delete_folder(table.sparkSession, _checkpoint_folders.pop(table))


def _delete_folder(spark: SparkSession, folder: str) -> None:
    storage_path = StoragePath(spark, folder)
    storage_path.file_system.delete(storage_path.location, True)


def _observe_metrics(
    table: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    # The aggregates run in the job's final stage, where Spark counts a retried task only once.
    observation = Observation()
    return (
        table.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )
