"""Row numbering and ranking that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from linkrank.operators.joins import LookupTable
from linkrank.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global zero-based row number in ``order_by`` order. The sort key should not have large ties.

    Each task sorts and numbers one range partition. Only one row per partition is collected, to compute
    the offsets that make the row numbers consecutive across partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Materialize to fix the range boundaries, which Spark would otherwise resample on each evaluation.
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows - min_row_id
        preceding_rows += row_count
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return partitioned.withColumn(output_col, col(output_col) + offset).drop("_range")


def with_rank_positions(df: DataFrame, value_col: str) -> DataFrame:
    """Rank rows by the non-null ``value_col`` in descending order. Requires an ``id`` column.

    Adds ``above`` and ``tied``, the counts of rows with a higher and with an equal value, and
    ``ordinal``, the zero-based row number with ties broken by ascending id.
    """
    numbered = with_row_number(df, [desc(value_col), "id"], "ordinal")
    value_stats = numbered.groupBy(value_col).agg(
        F.min("ordinal").alias("above"), count("*").alias("tied")
    )
    ties = LookupTable.save(value_stats.filter("tied > 1"))
    ranked = ties.attach(numbered, value_col, "left")
    return ranked.withColumns(
        {"above": coalesce("above", "ordinal"), "tied": coalesce("tied", lit(1))}
    )


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their one-based ``position``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent to one task in full.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_group_size(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add the row count of each row's group, without shuffling an entire group to one task."""
    group_sizes = LookupTable.save(
        df.groupBy(group_col).agg(count("*").alias(output_col))
    )
    return group_sizes.attach(df, group_col).select(*df.columns, output_col)
