"""Pack numeric rows into compressed arrays, reducing shuffle size from a dozen or more bytes per row to a few."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

CHUNK_ROWS = 2_000_000
PACKED_SCHEMA = "block INT, packed BINARY"

# An array of 64-bit keys and a list of float64 value columns.
KeyedArrays = tuple[np.ndarray, list[np.ndarray]]

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Pickle these functions by value so that executors do not need to import the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def packed_totals(rows: DataFrame, partitions: int) -> DataFrame:
    """Group by ``id``, which must not be null, and sum every other column as a double. Null values count as 0."""
    names = [name for name in rows.columns if name != "id"]
    numeric_rows = rows.select(
        "id", *(zeroifnull(col(name).cast("double")).alias(name) for name in names)
    )
    partial_sums = numeric_rows.mapInArrow(
        partial(_partition_partial_sums, partitions=partitions), PACKED_SCHEMA
    )
    schema = ", ".join(["id BIGINT", *(f"{name} DOUBLE" for name in names)])
    return partial_sums.repartitionById(partitions, "block").mapInArrow(
        partial(_merge_partial_sums, names=names), schema
    )


def _partition_partial_sums(
    batches: Iterable[pa.RecordBatch], partitions: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_rows(map(as_rows, batches)):
        keys, sums = _sum_by_key([chunk])
        yield from pack_by_block((keys, sums), bucket(keys, partitions))


def _merge_partial_sums(
    batches: Iterable[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    if merged := totals(unpack_all(batches)):
        yield pa.record_batch([merged[0], *merged[1]], ["id", *names])


def pack_rows(keys: np.ndarray, columns: Iterable[np.ndarray]) -> bytes:
    """Losslessly compress keys and 64-bit columns.

    Keys are delta-encoded, so they compress best in ascending order. Values are split into byte planes
    to group similar bytes before zstd compression.
    """
    words = np.stack(
        [np.diff(keys, prepend=0), *(column.view(np.int64) for column in columns)]
    )
    byte_planes = words.view(np.uint8).reshape(*words.shape, 8).transpose(0, 2, 1)
    return np.array(words.shape, np.int32).tobytes() + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> KeyedArrays:
    """Decode the keys and columns encoded by ``pack_rows``."""
    num_columns, num_rows = np.frombuffer(packed, np.int32, 2).tolist()
    byte_planes = np.frombuffer(
        pa.decompress(packed[8:], 8 * num_columns * num_rows, "zstd"), np.uint8
    ).reshape(num_columns, 8, num_rows)
    key_deltas, *columns = (
        np.stack(list(column), axis=1).view(np.float64).ravel()
        for column in byte_planes
    )
    return np.cumsum(key_deltas.view(np.int64)), columns


def unpack_all(batches: Iterable[pa.RecordBatch]) -> Iterator[KeyedArrays]:
    """Lazily decode each ``PACKED_SCHEMA`` row in ``batches``."""
    return (unpack(packed.as_py()) for batch in batches for packed in batch["packed"])


def as_rows(batch: pa.RecordBatch) -> KeyedArrays:
    """Convert a batch of non-null 64-bit columns to ``KeyedArrays``, using the first column as the key."""
    keys, *columns = (column.to_numpy() for column in batch.columns)
    return keys, [column.view(np.float64) for column in columns]


def rechunk_rows(parts: Iterable[KeyedArrays]) -> Iterator[KeyedArrays]:
    """Concatenate ``parts`` into chunks of about ``CHUNK_ROWS`` rows."""
    buffer, row_count = [], 0
    for part in parts:
        buffer.append(part)
        row_count += len(part[0])
        if row_count >= CHUNK_ROWS:
            yield np.concatenate([keys for keys, _ in buffer]), list(
                _concat_and_release_columns(buffer)
            )
            buffer, row_count = [], 0
    if row_count:
        yield np.concatenate([keys for keys, _ in buffer]), list(
            _concat_and_release_columns(buffer)
        )


def bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each key to a bucket using Fibonacci hashing."""
    return (((keys.view(np.uint64) * _GOLDEN_RATIO) >> 32) * buckets >> 32).astype(
        np.int64
    )


def pack_by_block(rows: KeyedArrays, block_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Group ``rows`` by their ``block_ids`` and yield one ``PACKED_SCHEMA`` row per block."""
    keys, columns = rows
    sort_order = np.lexsort((keys, block_ids))
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids[sort_order], prepend=-1)), len(sort_order)]
    ):
        indices = sort_order[start:end]
        yield build_block_row(
            block_ids[indices[0]],
            packed=[pack_rows(keys[indices], (column[indices] for column in columns))],
        )


def build_block_row(block: int, /, **columns: pa.Array | list) -> pa.RecordBatch:
    """Build a single-row record batch tagged with its destination ``block``."""
    return pa.record_batch({"block": pa.array([block], pa.int32()), **columns})


def totals(parts: Iterable[KeyedArrays]) -> KeyedArrays | None:
    """Incrementally sum rows by key. Return the sums in ascending key order, or None if there are no parts."""
    buffer, row_count = [], 0
    for part in parts:
        buffer.append(part)
        row_count += len(part[0])
        if row_count >= CHUNK_ROWS:
            buffer, row_count = [_sum_by_key(buffer)], 0
    return _sum_by_key(buffer) if buffer else None


def _sum_by_key(parts: Sequence[KeyedArrays]) -> KeyedArrays:
    keys, group_indices = np.unique(
        np.concatenate([keys for keys, _ in parts]), return_inverse=True
    )
    return keys, [
        np.bincount(group_indices, column)
        for column in _concat_and_release_columns(parts)
    ]


def _concat_and_release_columns(parts: Sequence[KeyedArrays]) -> Iterator[np.ndarray]:
    """Concatenate one column at a time, removing it from ``parts`` in place to avoid doubling memory use."""
    while parts[0][1]:
        yield np.concatenate([columns.pop(0) for _, columns in parts])
