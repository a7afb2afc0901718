"""Partitioning and file layout for output tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when

from linkrank.operators.joins import build_salt_hash
from linkrank.operators.ordering import with_row_number
from linkrank.session import optimize_small_file_reads, estimate_partition_count
from linkrank.sources.storage import require_writable_output, get_write_mode
from linkrank.validation import require_at_least

SHARD_BOUNDS = "bounds"
SHARD_ROWS = "rows"


def write_and_read_table(
    df: DataFrame, path: str, replace: bool = False, folders_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by the ``folders_by`` column, and read it back."""
    spark = df.sparkSession
    require_writable_output(spark, path, replace)
    df.write.mode(get_write_mode(replace)).parquet(path, partitionBy=folders_by)
    with optimize_small_file_reads(spark):
        return spark.read.schema(df.schema).parquet(path)


def write_hash_partitioned(
    df: DataFrame, key: str, buckets: int, path: str, replace: bool = False
) -> DataFrame:
    """Write rows to ``bucket=<key modulo buckets>`` partitions, so a key lookup needs only one partition.

    Rows are range-partitioned evenly across tasks, so a large bucket spans several files. Returns the written table.
    """
    require_at_least("buckets", buckets, 1)
    bucketed = df.withColumn("bucket", pmod(key, lit(buckets)).cast("int"))
    num_partitions = estimate_partition_count(df.sparkSession, df.count())
    salted = bucketed.withColumn("_scatter", build_salt_hash(df)).repartitionByRange(
        num_partitions, "bucket", "_scatter"
    )
    return write_and_read_table(
        salted.drop("_scatter"), path, replace, folders_by="bucket"
    )


def write_range_partitioned(
    df: DataFrame, key: str, num_shards: int, path: str, replace: bool = False
) -> DataFrame:
    """Range-partition rows by a non-null key into at most ``num_shards`` shards, keeping each key in one shard.

    Rows are written to ``<path>/rows/shard=<n>``, and each shard's min and max key to ``<path>/bounds``.
    Boundaries come from exact row numbers, so they handle any key distribution: a shard exceeds the target size by
    less than the row count of its first key. Hot keys are written by multiple tasks. Returns the written rows.
    """
    require_at_least("shards", num_shards, 1)
    require_writable_output(df.sparkSession, f"{path}/{SHARD_ROWS}", replace)
    numbered = with_row_number(
        df.withColumn("_scatter", build_salt_hash(df)), [key, "_scatter"], "shard"
    )
    rows_per_shard = max(1, math.ceil(numbered.count() / num_shards))
    lower_bounds = sorted(
        {
            row[key]
            for row in numbered.filter(col("shard") % rows_per_shard == 0).collect()
        }
    )
    sharded = numbered.withColumn(
        "shard", _find_range_index(col(key), lower_bounds)
    ).drop("_scatter")
    output_df = write_and_read_table(
        sharded, f"{path}/{SHARD_ROWS}", replace, folders_by="shard"
    )
    bounds = output_df.groupBy("shard").agg(
        F.min(key).alias(f"min_{key}"),
        F.max(key).alias(f"max_{key}"),
        count("*").alias("rows"),
    )
    write_and_read_table(bounds, f"{path}/{SHARD_BOUNDS}", replace)
    return output_df


def coalesce_output(df: DataFrame, max_files: int) -> DataFrame:
    """Coalesce partitions without a shuffle so that a write produces at most ``max_files`` files."""
    require_at_least("files", max_files, 1)
    return df.coalesce(max_files)


def _find_range_index(key: Column, lower_bounds: Sequence, offset: int = 0) -> Column:
    """Build a binary search expression for the index of the last lower bound less than or equal to ``key``."""
    if len(lower_bounds) <= 1:
        return lit(offset)
    mid = len(lower_bounds) // 2
    upper_index = _find_range_index(key, lower_bounds[mid:], offset + mid)
    return when(
        key < lower_bounds[mid], _find_range_index(key, lower_bounds[:mid], offset)
    ).otherwise(upper_index)
