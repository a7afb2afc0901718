"""Spark session configuration and partition sizing based on data volume."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs run many short queries. These three settings reduce per-query driver overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MIN_PARTITION_ROWS = 50_000
TARGET_PARTITION_ROWS = 1_000_000
MAX_PARTITION_ROWS = 4_000_000
MAX_ADDED_PARTITIONS = 100_000


def build_session(
    name: str = "linkrank",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sql_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings. Do not share the session between threads while the block runs."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_fixed_partitions(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Use a fixed shuffle partition count within a block to keep DataFrames co-partitioned.

    Adaptive query execution (AQE) is disabled because it hides a checkpoint's partitioning, which would add
    two shuffles per iteration. The broadcast timeout is also disabled because, without AQE, it would include
    the time spent computing the broadcast's input.
    """
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.broadcastTimeout": -1,
        SHUFFLE_PARTITIONS_SETTING: partitions,
    }
    return sql_settings(spark, settings)


def optimize_small_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """List and read small files in bulk. By default, a task lists one path and reads at most 32 files."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            spark.sparkContext.defaultParallelism, 8
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return sql_settings(spark, settings)


def size_tasks_for_narrow_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition sizes within a block so that sorts and aggregations of narrow rows do not spill.

    Spark sizes tasks by compressed bytes, and rows of a few IDs expand more than tenfold in memory.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": 2**23,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2**24,
    }
    return sql_settings(
        spark,
        {
            key: min(limit, get_size_setting_bytes(spark, key))
            for key, limit in limits.items()
        },
    )


def get_size_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``10MB``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the configured shuffle partition count, adjusted to avoid undersized or oversized partitions."""
    partitions_for_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_PARTITION_ROWS)
    )
    target_partitions = max(
        1, partitions_for_cores, math.ceil(rows / TARGET_PARTITION_ROWS)
    )
    min_partitions = min(math.ceil(rows / MAX_PARTITION_ROWS), MAX_ADDED_PARTITIONS)
    return max(min_partitions, min(target_partitions, get_shuffle_partitions(spark)))
