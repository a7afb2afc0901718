"""Disjoint copies of a graph or its ranks, created by offsetting ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    count,
    explode,
    expr,
    lit,
    zeroifnull,
)

from linkrank.operators.edges import filter_valid_edges
from linkrank.session import estimate_partition_count
from linkrank.validation import require_at_least

MAX_ID = 2**63 - 1

# Up to this many copies of a row are generated without a shuffle. Larger counts are first split into batches
# of this size and repartitioned.
_COPIES_PER_BATCH = 256


def replicate_edges(
    edges: DataFrame, copies: int, stride: int | None = None
) -> DataFrame:
    """Return ``copy_number, src, dst`` for each edge and copy, offsetting both ids by ``copy_number * stride``.

    The default stride is the smallest for which the copies' id ranges do not overlap.
    """
    replicated = _replicate_rows(
        filter_valid_edges(edges).select("src", "dst"), ["src", "dst"], copies, stride
    )
    return replicated.select("copy_number", "src", "dst")


def replicate_ranks(
    ranks: DataFrame, copies: int, stride: int | None = None
) -> DataFrame:
    """Return ``id, copy_number, rank`` for each row and copy, with the id offset and the rank unchanged."""
    return _replicate_rows(ranks.select("id", "rank"), ["id"], copies, stride).select(
        "id", "copy_number", "rank"
    )


def union_chains(ranks: DataFrame, copies: int, stride: int | None = None) -> DataFrame:
    """Return the ``id, rank`` rows of a template and its offset copies as one rank table."""
    return replicate_ranks(ranks, copies, stride).select("id", "rank")


def _replicate_rows(
    df: DataFrame, id_cols: Sequence[str], copies: int, stride: int | None
) -> DataFrame:
    require_at_least("copies", copies, 1)
    id_bounds = F.min(array_min(array(*id_cols))), F.max(array_max(array(*id_cols)))
    row_count, min_id, max_id = df.agg(count("*"), *map(zeroifnull, id_bounds)).first()
    stride = max_id - min_id + 1 if stride is None else stride
    require_at_least("stride", stride, 1)
    max_offset = (copies - 1) * stride
    if max_id + max_offset > MAX_ID:
        raise ValueError(
            f"{copies} copies with a stride of {stride} need ids that do not fit 64 bits"
        )

    batches = df.withColumn("_first", lit(0))
    if copies > _COPIES_PER_BATCH:
        batch_starts = explode(expr(f"sequence(0, {copies - 1}, {_COPIES_PER_BATCH})"))
        partitions = estimate_partition_count(df.sparkSession, row_count * copies)
        batches = df.repartition(partitions, *id_cols).withColumn(
            "_first", batch_starts
        )
        batches = batches.repartition(partitions, *id_cols, "_first")
    copy_numbers = expr(
        f"sequence(_first, _first + least({_COPIES_PER_BATCH}, {copies} - _first) - 1)"
    )
    # With negative ids, the offset can overflow 64 bits even though the resulting id fits. Use a decimal then.
    stride_literal = (
        f"{stride}L" if max(stride, max_offset) <= MAX_ID else f"{stride}BD"
    )
    offset_ids = {
        column: expr(f"bigint({column} + copy_number * {stride_literal})")
        for column in id_cols
    }
    return batches.withColumn("copy_number", explode(copy_numbers)).withColumns(
        offset_ids
    )
