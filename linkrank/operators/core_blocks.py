"""Refine upper bounds on core numbers within a vertex block that is known to fit in one task.

A block is a range of ids, identified by its first id. It stores a bound for each vertex in ``known``: its own vertices
and their neighbours. This module is pickled by value for the executors, so it must not import the rest of the library.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

UNKNOWN_BOUND = 2**31 - 1
LAYOUT_SCHEMA = (
    "block BIGINT, known BINARY, own BINARY, degrees BINARY, neighbours BINARY"
)
# A row holds a block's `state`, a `bound` update for an `id`, or the count of a hub's neighbours with a given `bound`.
MESSAGE_SCHEMA = "block BIGINT, id BIGINT, bound BIGINT, count BIGINT, state BINARY"
BOUNDS_SCHEMA = "id BIGINT, neighbours BIGINT, bound BIGINT, block BIGINT"

_LAYOUT_DTYPES = {
    "known": "int64",
    "own": "int32",
    "degrees": "int32",
    "neighbours": "int32",
}


def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the ``src, dst`` rows of a source range into one row, encoding vertices as indices into ``known``."""
    if batches := list(batches):
        links = pa.Table.from_batches(batches).sort_by("src")
        ids, degrees = np.unique(links["src"].to_numpy(), return_counts=True)
        known_ids, indices = np.unique(
            np.concatenate([ids, links["dst"].to_numpy()]), return_inverse=True
        )
        arrays = zip(
            _LAYOUT_DTYPES,
            [known_ids, indices[: len(ids)], degrees, indices[len(ids) :]],
            strict=True,
        )
        packed = {
            name: [values.astype(_LAYOUT_DTYPES[name]).tobytes()]
            for name, values in arrays
        }
        yield pa.record_batch({"block": ids[:1], **packed})


def tighten_bounds(
    layout: pa.Table, news: pa.Table, names: np.ndarray, hubs: dict[int, int]
) -> pa.Table:
    """Apply updates from ``news`` and ``hubs``, lower local bounds to convergence, and return outgoing messages."""
    known_ids, owned, degrees, neighbours = _unpack_layout(layout)
    previous_bounds = _load_state(news, len(known_ids))
    bounds = previous_bounds.copy()
    updates = news.select(["id", "bound"]).drop_null()
    is_hub = np.isin(known_ids, list(hubs))
    np.minimum.at(
        bounds,
        np.searchsorted(known_ids, updates["id"].to_numpy()),
        updates["bound"].to_numpy().astype(np.int32),
    )
    bounds[is_hub] = [hubs[hub] for hub in known_ids[is_hub].tolist()]
    bounds[owned] = np.minimum(bounds[owned], degrees)
    offsets = degrees.cumsum() - degrees
    local_index = np.full(len(known_ids), -1)
    local_index[owned] = np.arange(len(owned))

    def get_neighbours(vertices: np.ndarray) -> np.ndarray:
        sizes = degrees[vertices]
        return neighbours[
            np.arange(sizes.sum())
            + np.repeat(offsets[vertices] - sizes.cumsum() + sizes, sizes)
        ]

    active = np.flatnonzero(
        np.logical_or.reduceat((bounds < previous_bounds)[neighbours], offsets)
    )
    while len(active):
        old_bounds = bounds[owned[active]]
        bounds[owned[active]] = new_bounds = _compute_h_indices(
            old_bounds, degrees[active], bounds[get_neighbours(active)]
        )
        affected = local_index[get_neighbours(active[new_bounds < old_bounds])]
        active = np.unique(affected[affected >= 0])

    decreased = np.flatnonzero(bounds[owned] < previous_bounds[owned])
    recipients = get_neighbours(decreased)
    is_remote = (local_index[recipients] < 0) & ~is_hub[recipients]
    recipient_blocks = (
        np.searchsorted(names, known_ids[recipients[is_remote]], "right") - 1
    )
    target_blocks, senders, _ = _count_pairs(
        recipient_blocks, np.repeat(owned[decreased], degrees[decreased])[is_remote]
    )
    to_hub = is_hub[neighbours]
    hub_indices, neighbour_bounds, counts = _count_pairs(
        neighbours[to_hub], np.repeat(bounds[owned], degrees)[to_hub]
    )
    messages = [
        {
            "block": names[target_blocks],
            "id": known_ids[senders],
            "bound": bounds[senders].astype(np.int64),
        },
        {"id": known_ids[hub_indices], "bound": neighbour_bounds, "count": counts},
        {"block": layout["block"], "state": [bounds.tobytes()]},
    ]
    return pa.concat_tables(map(pa.table, messages), promote_options="default")


def own_bounds(layout: pa.Table, news: pa.Table) -> pa.Table:
    """Return the bounds of a block's own vertices as ``BOUNDS_SCHEMA`` rows."""
    known_ids, owned, degrees, _ = _unpack_layout(layout)
    columns = [
        known_ids[owned],
        degrees,
        _load_state(news, len(known_ids))[owned],
        np.full(len(owned), known_ids[owned[0]]),
    ]
    return pa.table(
        [column.astype(np.int64) for column in columns],
        ["id", "neighbours", "bound", "block"],
    )


def _unpack_layout(layout: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(layout[name][0].as_py(), dtype)
        for name, dtype in _LAYOUT_DTYPES.items()
    ]


def _load_state(news: pa.Table, size: int) -> np.ndarray:
    state = news["state"].drop_null()
    return (
        np.frombuffer(state[0].as_py(), np.int32)
        if len(state)
        else np.full(size, UNKNOWN_BOUND, np.int32)
    )


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return *np.divmod(pairs, 2**32), counts


def _compute_h_indices(
    bounds: np.ndarray, degrees: np.ndarray, neighbour_bounds: np.ndarray
) -> np.ndarray:
    """Return each vertex's largest ``c``, capped at its bound, such that ``c`` neighbours have a bound >= ``c``."""
    # Each vertex has a histogram bin for every value from its bound down to 0.
    num_bins = bounds + 1
    last_bins = num_bins.cumsum() - 1
    bins = np.repeat(last_bins, degrees) - np.minimum(
        neighbour_bounds, np.repeat(bounds, degrees)
    )
    cumulative_counts = np.bincount(
        bins, minlength=last_bins[-1] + 1
    ).cumsum() - np.repeat(degrees.cumsum() - degrees, num_bins)
    bin_values = np.repeat(last_bins, num_bins) - np.arange(len(cumulative_counts))
    return np.maximum.reduceat(
        bin_values * (cumulative_counts >= bin_values), last_bins - bounds
    )
