"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections import defaultdict
from typing import Any, Self
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from linkrank.scratch import stage_table
from linkrank.session import get_shuffle_partitions, get_size_setting_bytes

HOT_KEY_ROWS = 50_000
HOT_KEY_SAMPLE = 0.001
MAX_HOT_KEYS = 1_000
PAIR_SLICE_ROWS = 256

_ROW_BYTES = 16
_VALUE_BYTES = 8
_SALTS_AT_THRESHOLD = 4

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, dict[Any, int]]] = (
    WeakKeyDictionary()
)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasting is switched off."""
    return get_size_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def fits_broadcast(table: DataFrame, rows: int | None = None) -> bool:
    """Check whether a table of scalars and numeric arrays fits within the session's broadcast threshold.

    This scans the table, unless its row count is given and all of its columns are fixed-width.
    """
    threshold = get_broadcast_threshold(table.sparkSession)
    if threshold < 0:
        return False
    fixed_bytes = _ROW_BYTES + _VALUE_BYTES * len(table.columns)
    variable_sizes = []
    for field in table.schema:
        if isinstance(field.dataType, ArrayType):
            variable_sizes.append(
                zeroifnull(array_size(field.name)).cast("bigint") * _VALUE_BYTES
            )
        elif isinstance(field.dataType, StringType | BinaryType):
            variable_sizes.append(zeroifnull(octet_length(field.name)).cast("bigint"))
    if rows is not None and (not variable_sizes or rows * fixed_bytes > threshold):
        return rows * fixed_bytes <= threshold
    return (
        table.agg(F.sum(sum(variable_sizes, lit(fixed_bytes)))).first()[0] or 0
    ) <= threshold


def find_hot_keys(rows: DataFrame, key: str) -> dict[Any, int]:
    """Return estimated row counts for the keys, including null, that are skewed enough to split across tasks.

    The result size is capped, and any omitted key holds less than one task's share of the rows. Hot keys affect
    only partitioning, never which rows are processed. Results are cached per DataFrame and key to avoid resampling.
    """
    _sample_hot_keys(rows, key)
    return _hot_key_cache[rows][key]


def _sample_hot_keys(rows: DataFrame, *keys: str) -> None:
    """Find and cache the hot values of all uncached ``keys`` in one pass. The columns must have the same type."""
    cache = _hot_key_cache.setdefault(rows, {})
    keys = [key for key in keys if key not in cache]
    if not keys:
        return
    sample = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .select(posexplode(array(*keys)))
    )
    counts = (
        sample.groupBy("pos", "col")
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
    )
    limit = len(keys) * max(MAX_HOT_KEYS, get_shuffle_partitions(rows.sparkSession))
    top_counts = counts.orderBy(desc("count")).take(limit)
    for key_index, key in enumerate(keys):
        cache[key] = {
            value: round(count / HOT_KEY_SAMPLE)
            for pos, value, count in top_counts
            if pos == key_index
        }


class LookupTable:
    """A lookup table with one row per key, for joining to tables whose keys may be heavily skewed.

    The join key is the table's first column. Its size is estimated once: the table is broadcast if it fits
    within the threshold; otherwise the join shuffles and salts the hot keys.
    """

    def __init__(self, table: DataFrame, rows: int | None = None):
        self.table = table
        self.is_small = fits_broadcast(table, rows)

    @classmethod
    def save(cls, table: DataFrame) -> Self:
        """Create a lookup from a table that is expensive to compute, staging it in scratch storage first."""
        staged = stage_table(table)
        return cls(staged.table, staged.rows)

    def attach(
        self,
        rows: DataFrame,
        key: str,
        how: str = "inner",
        prefix: str = "",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup on ``key``, adding its value columns with ``prefix`` prepended to their names.

        ``like`` is a table with a similar key distribution to ``rows`` that is cheaper to sample.
        """
        table = self.table.toDF(
            key, *(prefix + column for column in self.table.columns[1:])
        )
        if self.is_small:
            return rows.join(broadcast(table), key, how)
        return salted_join(
            rows, table, key, find_hot_keys(rows if like is None else like, key), how
        )

    def attach_to_ends(self, edges: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup columns for both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``."""
        if not self.is_small:
            _sample_hot_keys(edges, "src", "dst")
        with_source = self.attach(edges, "src", how, prefix="src_")
        return self.attach(with_source, "dst", how, prefix="dst_", like=edges)


def build_salt_hash(rows: DataFrame) -> Column:
    """Hash each row with its partition id to spread even duplicates. Unlike ``rand``, this is stable on task retry."""
    return xxhash64(*rows.columns, spark_partition_id())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_keys: dict[Any, int],
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting the ``hot_keys`` in ``rows`` and replicating their matches in ``table`` for each salt.

    A key's salt count is proportional to its row count, capped at enough to reach every task.
    """
    if not hot_keys:
        return rows.join(table, key, how)
    max_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    keys_by_salt_count = defaultdict(list)
    for value, count in hot_keys.items():
        keys_by_salt_count[
            min(
                max_salts,
                2 ** math.ceil(math.log2(_SALTS_AT_THRESHOLD * count / HOT_KEY_ROWS)),
            )
        ].append(value)
    num_salts = lit(1).cast("bigint")
    for salt_count, values in keys_by_salt_count.items():
        matches_key = col(key).isin(values) | (col(key).isNull() & lit(None in values))
        num_salts = when(matches_key, max(1, salt_count)).otherwise(num_salts)
    salted = rows.withColumn("_salt", pmod(build_salt_hash(rows), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def sliced_join(
    left: DataFrame, right: DataFrame, key: str, size: str, spread: str
) -> DataFrame:
    """Perform a many-to-many inner join, splitting large keys across tasks.

    Both tables must have the ``size`` column, the key's row count in ``left``. Left rows are hashed into slices by
    their ``spread`` column, and the matching right rows are replicated for each slice.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_slices = ceil(col(size) / PAIR_SLICE_ROWS)
    sliced = left.withColumn("_slice", pmod(xxhash64(spread), num_slices)).drop(size)
    replicated = right.withColumn(
        "_slice", explode(sequence(lit(0), num_slices - 1))
    ).drop(size)
    join_keys = [key, "_slice"]
    sliced = sliced.repartition(num_partitions, *join_keys)
    replicated = replicated.repartition(num_partitions, *join_keys)
    return sliced.join(replicated, join_keys).drop("_slice")


def repeat_rows(
    rows: DataFrame, count: Column, name: str, batch: int = 65_536
) -> DataFrame:
    """Repeat each row ``count`` times, with a zero-based index in the column ``name``.

    Indices are distributed across tasks in batches, so one input row can expand to billions of output rows.
    """
    rows = rows.withColumn("_count", count.cast("bigint")).filter(col("_count") > 0)
    rows = rows.withColumn("_step", greatest(lit(batch), ceil(sqrt("_count"))))
    batches = rows.withColumn(
        "_first", explode(expr("sequence(0L, _count - 1, _step)"))
    )
    repartitioned = batches.repartition(get_shuffle_partitions(rows.sparkSession))
    indices = expr("sequence(_first, least(_first + _step, _count) - 1)")
    return repartitioned.withColumn(name, explode(indices)).drop(
        "_count", "_step", "_first"
    )
