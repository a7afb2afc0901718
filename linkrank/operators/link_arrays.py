"""Executor-side operations on packed links: resolve endpoint addresses and sum values along links.

A vertex's *address* holds its block in the upper 32 bits and its *slot* (its index in the block, sorted by id)
in the lower 32 bits.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from linkrank.operators.packed_rows import (
    KeyedArrays,
    as_rows,
    build_block_row,
    bucket,
    pack_by_block,
    rechunk_rows,
    pack_rows,
    totals,
    unpack,
    unpack_all,
)

SLOT_BITS = 32

_SLOT_MASK = (1 << SLOT_BITS) - 1

Batches = Iterable[pa.RecordBatch]

# Pickle these functions by value so that executors do not need to import the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deal_by_id(batches: Batches, buckets: int, hubs: Mapping[int, int]) -> Batches:
    """Pack ``id, address`` rows, or ``src, dst`` rows and their weights, into buckets by their first column."""
    for rows in rechunk_rows(map(as_rows, batches)):
        yield from _partition_by_id(rows, buckets, hubs)


def address_sources(batches: Batches, buckets: int, hubs: Mapping[int, int]) -> Batches:
    """Resolve the source address of each link in a bucket, then route the link to its target's bucket."""
    for sources, (targets, *weights) in _resolve_addresses(batches, hubs):
        yield from _partition_by_id(
            (targets.view(np.int64), [sources, *weights]), buckets, hubs
        )


def address_targets(batches: Batches, hubs: Mapping[int, int]) -> Batches:
    """Resolve the target address of each link in a bucket, then route the link to its source's block."""
    for targets, (sources, *weights) in _resolve_addresses(batches, hubs):
        sources = sources.view(np.int64)
        yield from pack_by_block(
            (targets, [sources & _SLOT_MASK, *weights]), sources >> SLOT_BITS
        )


def settle_links(batches: Batches) -> Batches:
    """Yield each block's out-links as ``block, stays, packed`` rows, sorted by target and split into local and remote.

    Local links must fit in one row, so any beyond the block's first chunk are treated as remote.
    """
    for block, parts in _unpack_groups(batches, "block"):
        for chunk_index, (targets, columns) in enumerate(rechunk_rows(parts)):
            order = np.lexsort((columns[0].view(np.int64), targets))
            local_mask = (targets[order] >> SLOT_BITS == block) & (chunk_index == 0)
            for is_local, indices in (
                (True, order[local_mask]),
                (False, order[~local_mask]),
            ):
                if len(indices):
                    packed = pack_rows(
                        targets[indices], (column[indices] for column in columns)
                    )
                    yield build_block_row(block, stays=[is_local], packed=[packed])


def send(batches: Batches, weighed_by: Sequence[int | None]) -> Batches:
    """Pre-aggregate a task's ``ids, values, packed`` rows by target and yield one packed message per target block."""
    partial_sums = (
        _sum_by_target(links, _sort_by_slot(ids, values), weighed_by)
        for batch in batches
        for ids, values, links in zip(
            batch["ids"], batch["values"], unpack_all([batch]), strict=True
        )
    )
    if target_sums := totals(partial_sums):
        yield from pack_by_block(target_sums, target_sums[0] >> SLOT_BITS)


def sum_inbound_values(
    ids: pa.ListScalar,
    values: pa.ListScalar,
    local_links: pa.ListScalar,
    remote_messages: pa.ListScalar,
    weighed_by: Sequence[int | None],
) -> list[np.ndarray]:
    """Sum the contributions from a block's packed ``local_links`` and ``remote_messages`` for each flow and slot."""
    values_by_slot = _sort_by_slot(ids, values)
    inbound_sums = np.zeros((len(values_by_slot), len(ids)))
    local_sums = (
        _sum_by_target(unpack(links), values_by_slot, weighed_by)
        for links in local_links.as_py() or ()
    )
    # Sort the messages so that the floating-point sums do not depend on arrival order.
    for targets, sums in chain(
        local_sums, map(unpack, sorted(remote_messages.as_py() or ()))
    ):
        for total, column in zip(inbound_sums, sums, strict=True):
            total[targets & _SLOT_MASK] += column
    return list(inbound_sums)


def _sort_by_slot(ids: pa.ListScalar, values: pa.ListScalar) -> list[np.ndarray]:
    order = np.argsort(ids.values.to_numpy(), kind="stable")
    return [column.values.to_numpy()[order] for column in values.values]


def _partition_by_id(
    rows: KeyedArrays, buckets: int, hubs: Mapping[int, int]
) -> Batches:
    """Bucket rows by id. Hub links are bucketed by their other endpoint, since every bucket has the hub addresses."""
    ids, (other_ids, *_) = rows
    return pack_by_block(
        rows,
        bucket(
            np.where(np.isin(ids, list(hubs)), other_ids.view(np.int64), ids), buckets
        ),
    )


def _resolve_addresses(
    batches: Batches, hubs: Mapping[int, int]
) -> Iterator[KeyedArrays]:
    """Yield a bucket's links keyed by address. The packed ``id, address`` rows must precede the links."""
    ids = np.array(list(hubs), np.int64)
    addresses = np.array(list(hubs.values()), np.int64)
    for is_link, parts in _unpack_groups(batches, "is_link"):
        order = np.argsort(ids)
        for keys, columns in rechunk_rows(parts):
            if is_link:
                yield addresses[order][np.searchsorted(ids[order], keys)], columns
            else:
                ids = np.append(ids, keys)
                addresses = np.append(addresses, columns[0].view(np.int64))


def _unpack_groups(
    batches: Batches, column: str
) -> Iterator[tuple[int, Iterator[KeyedArrays]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for value, group in groupby(rows, lambda row: row[column]):
        yield value, (unpack(row["packed"]) for row in group)


def _sum_by_target(
    links: KeyedArrays, values: Sequence[np.ndarray], weighed_by: Iterable[int | None]
) -> KeyedArrays:
    targets, (sources, *weights) = links
    sources, group_offsets = sources.view(np.int64), np.flatnonzero(
        np.diff(targets, prepend=-1)
    )
    flows = (
        (
            column[sources]
            if weight_index is None
            else column[sources] * weights[weight_index]
        )
        for column, weight_index in zip(values, weighed_by, strict=True)
    )
    return targets[group_offsets], [
        np.add.reduceat(flow, group_offsets) for flow in flows
    ]
