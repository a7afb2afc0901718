"""KD-tree (Friedman, Bentley and Finkel, 1977) for maximum inner product search over integer vectors."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

# Sentinel ``(score, id)`` that ranks below every real result.
NO_RESULT = (np.iinfo(np.int64).min, np.iinfo(np.int64).max)

_LEAF_SIZE = 128


@dataclass(frozen=True)
class _Node:
    """A node with the bounding box and minimum id of its points, and either two children or a leaf's point indices."""

    low: np.ndarray
    high: np.ndarray
    first_id: int
    halves: tuple
    members: np.ndarray | None


class KdTree:
    """Recursively splits points at the median of their widest dimension until each leaf has at most ``leaf_size``."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = _LEAF_SIZE
    ):
        def build_node(indices: np.ndarray) -> _Node:
            node_points = points[indices]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            if len(indices) <= leaf_size:
                return _Node(low, high, ids[indices].min(), (), indices)
            sorted_indices = indices[
                np.lexsort((ids[indices], node_points[:, (high - low).argmax()]))
            ]
            return _Node(
                low,
                high,
                ids[indices].min(),
                tuple(map(build_node, np.array_split(sorted_indices, 2))),
                None,
            )

        self._ids, self._points = ids, points
        self._root = build_node(np.arange(len(ids)))
        self.scored_pairs = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update ``scores`` and ``ids`` in place. Each row holds one query's current top-k results, best first.

        Self-matches are excluded by id. All queries share one best-first traversal: each node is enqueued with its
        active queries, and when it is popped, queries whose k-th result it can no longer beat are pruned.
        """
        positive_part = np.maximum(queries, 0)
        negative_part = np.minimum(queries, 0)
        heap, tiebreaker = [], count()

        def enqueue(node: _Node, active: np.ndarray) -> None:
            upper_bounds = (
                positive_part[active] @ node.high + negative_part[active] @ node.low
            ).astype(np.int64)
            heapq.heappush(
                heap,
                (
                    -upper_bounds.max(),
                    node.first_id,
                    next(tiebreaker),
                    node,
                    active,
                    upper_bounds,
                ),
            )

        enqueue(self._root, np.arange(len(queries)))
        while heap:
            *_, node, active, upper_bounds = heapq.heappop(heap)
            active = active[
                _outranks(
                    upper_bounds, node.first_id, scores[active, -1], ids[active, -1]
                )
            ]
            if not len(active):
                continue
            for child in node.halves:
                enqueue(child, active)
            if node.members is not None:
                products = (queries[active] @ self._points[node.members].T).astype(
                    np.int64
                )
                leaf_ids = self._ids[node.members]
                is_better = _outranks(
                    products, leaf_ids, scores[active, -1:], ids[active, -1:]
                )
                rows, columns = np.nonzero(
                    is_better & (leaf_ids != query_ids[active, None])
                )
                _merge_top_k(
                    scores,
                    ids,
                    active[rows],
                    products[rows, columns],
                    leaf_ids[columns],
                )
                self.scored_pairs += products.size


def choose_exact_dtype(points: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents all inner products of ``points`` and ``queries`` exactly."""
    max_product = (
        points.shape[1] * int(np.abs(points).max()) * int(np.abs(queries).max())
    )
    if max_product >= 2**63:
        raise OverflowError(
            "the inner products may exceed 64 bits; scale the vectors down"
        )
    return np.float64 if max_product < 2**53 else np.int64


def _outranks(
    scores: np.ndarray,
    ids: np.ndarray | int,
    kth_scores: np.ndarray,
    kth_ids: np.ndarray,
) -> np.ndarray:
    return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    updated_rows, k = np.unique(rows), scores.shape[1]
    rows = np.append(np.repeat(updated_rows, k), rows)
    new_scores = np.append(scores[updated_rows], new_scores)
    new_ids = np.append(ids[updated_rows], new_ids)
    order = np.lexsort((new_ids, ~new_scores, rows))
    top_k = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
    scores[updated_rows], ids[updated_rows] = new_scores[top_k], new_ids[top_k]
