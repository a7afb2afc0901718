"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993).

Each node partitions fingerprints into an inside and an outside subtree by their distance to its vantage point.
By the triangle inequality, a query only needs to search both subtrees if its own distance is within the search
radius of the boundary. Traversal is vectorised over arrays of fingerprints.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

ALL_BITS_MASK = (1 << 64) - 1

_VANTAGE_TRIALS = 4
_MIN_SPLIT_FRACTION = 1 / 16
_LEAF_SIZE = 192
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class HammingBound:
    """A distance bound: matching fingerprints differ in at most ``radius`` of the bits in ``mask``."""

    mask: int
    radius: int

    def distances(self, fingerprints: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((fingerprints ^ vantage) & np.uint64(self.mask)).astype(
            np.int16
        )


@dataclass(frozen=True)
class VantageSplit:
    """A node's split: fingerprints within ``boundary`` of ``vantage`` go to the inside subtree, the rest outside."""

    reach: HammingBound
    vantage: np.uint64
    boundary: int


class VantageTree:
    """A vantage-point tree whose ``leaves`` hold indices into the input fingerprints.

    Every matching pair must satisfy all ``bounds``. A node splits on the first bound that gives a sufficiently
    balanced partition. If none does, it remains a leaf, even if it exceeds ``leaf_size``.
    """

    def __init__(
        self, fingerprints: np.ndarray, bounds: Sequence[HammingBound], leaf_size: int
    ):
        self.leaves: list[np.ndarray] = []

        def build(indices: np.ndarray) -> tuple | int:
            node_fingerprints = fingerprints[indices]
            split = (
                _find_best_split(node_fingerprints, bounds)
                if len(indices) > leaf_size
                else None
            )
            if split is None:
                self.leaves.append(indices)
                return len(self.leaves) - 1
            is_inside = (
                split.reach.distances(node_fingerprints, split.vantage)
                <= split.boundary
            )
            return split, build(indices[is_inside]), build(indices[~is_inside])

        self._root = build(np.arange(len(fingerprints)))

    def visits(
        self, queries: np.ndarray, one_way: bool = False
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(leaf, query indices, is_primary)`` for each leaf that the bounds cannot prune.

        ``is_primary`` marks the queries that would be stored in that leaf. In a self-join, each pair would be
        compared twice. With ``one_way``, a query can branch off its primary path only from outside to inside,
        so the pair is compared once.
        """
        stack = [(self._root, np.arange(len(queries)), np.ones(len(queries), bool))]
        while stack:
            node, indices, is_primary = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices, is_primary
                continue
            split, inside, outside = node
            signed_distance = (
                split.reach.distances(queries[indices], split.vantage) - split.boundary
            )
            search_inside = signed_distance <= split.reach.radius
            search_outside = signed_distance > -split.reach.radius
            if one_way:
                search_outside &= (signed_distance > 0) | ~is_primary
            stack.append(
                (
                    inside,
                    indices[search_inside],
                    (is_primary & (signed_distance <= 0))[search_inside],
                )
            )
            stack.append(
                (
                    outside,
                    indices[search_outside],
                    (is_primary & (signed_distance > 0))[search_outside],
                )
            )


def union_within_radius(
    fingerprints: np.ndarray,
    is_indexed: np.ndarray,
    bounds: Sequence[HammingBound],
    radius: int,
) -> np.ndarray:
    """Union each fingerprint with the indexed fingerprints within ``radius`` bits, and return each one's root index.

    Links are merged as they are found, so memory use does not depend on the number of links.
    """
    indexed_rows = np.flatnonzero(is_indexed)
    tree = VantageTree(fingerprints[indexed_rows], bounds, _LEAF_SIZE)
    parents = np.arange(len(fingerprints))
    for leaf, query_indices, _ in tree.visits(fingerprints):
        candidates = indexed_rows[tree.leaves[leaf]]
        for batch in np.array_split(
            query_indices, 1 + len(query_indices) * len(candidates) // _PAIR_BATCH_SIZE
        ):
            rows, columns = np.nonzero(
                np.bitwise_count(fingerprints[batch, None] ^ fingerprints[candidates])
                <= radius
            )
            _union(parents, batch[rows], candidates[columns])
    return _find(parents, np.arange(len(parents)))


def _find_best_split(
    fingerprints: np.ndarray, bounds: Sequence[HammingBound]
) -> VantageSplit | None:
    """Return the balanced split that prunes the most pairs, trying a few vantage points and every boundary."""
    total = len(fingerprints)
    vantages = fingerprints[np.linspace(0, total - 1, _VANTAGE_TRIALS).astype(int)]
    for bound in bounds:
        best_split, best_gain = None, 0
        for vantage in vantages:
            cumulative_counts = np.cumsum(
                np.bincount(
                    bound.distances(fingerprints, vantage), minlength=65 + bound.radius
                )
            )
            inside_counts = cumulative_counts[:65]
            pruned_counts = total - cumulative_counts[bound.radius :]
            gains = (
                inside_counts
                * pruned_counts
                * (
                    np.minimum(inside_counts, total - inside_counts)
                    >= _MIN_SPLIT_FRACTION * total
                )
            )
            if gains.max() > best_gain:
                best_split = VantageSplit(bound, vantage, int(gains.argmax()))
                best_gain = gains.max()
        if best_split:
            return best_split
    return None


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path halving to ``parents`` in place."""
    while not np.array_equal(parents[nodes], nodes):
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
