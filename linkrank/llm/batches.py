"""Apply vectorised Python functions to a column in size-bounded Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_SIZE = 3_000_000


def pickle_by_value[Function: Callable](function: Function) -> Function:
    """Register this package for pickling by value, so executors can run ``function`` without installing it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return function


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of one value plus at most ``SLICE_SIZE`` bytes or list items."""
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_SIZE
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
        ):
            yield batch.slice(start, end - start)


def map_column(
    rows: DataFrame,
    keep: Sequence[str],
    column: str,
    func: Callable[[pa.Array], Sequence],
    added_schema: str,
) -> DataFrame:
    """Return the ``keep`` columns plus those in the DDL string ``added_schema``, row for row and without a shuffle.

    ``func`` receives a slice of ``column`` and returns one array or list for each new column.
    """
    rows = rows.select(*dict.fromkeys([*keep, column]))
    passthrough_fields = [rows.schema[name] for name in keep]
    added_fields = StructType.fromDDL(added_schema).fields
    schema = StructType(passthrough_fields + added_fields)
    arrow_types = [to_arrow_type(field.dataType) for field in added_fields]

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            results = zip(func(batch.column(column)), arrow_types, strict=True)
            arrays = [batch.column(field.name) for field in passthrough_fields] + [
                pa.array(*result) for result in results
            ]
            yield pa.record_batch(arrays, names=schema.names)

    return rows.mapInArrow(pickle_by_value(map_batches), schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each item, the index of the sequence that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
