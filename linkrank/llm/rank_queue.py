"""Byte-pair merging with a bucket queue, in near-linear time regardless of piece length."""

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from linkrank.llm.batches import lengths_to_offsets

_NULL_INDEX = -1


class RankQueue:
    """A priority queue of candidate merge positions, with one bucket per rank.

    A three-level bitmap tracks the non-empty buckets: one bit per rank, per 64 ranks, and per 4,096 ranks.
    The lowest rank is located by finding the first set bit at each level.
    """

    def __init__(self, rank_count: int):
        self._buckets: list[list[int]] = [[] for _ in range(rank_count)]
        self._low = [0] * (rank_count // 64 + 1)
        self._middle = [0] * (rank_count // 4096 + 1)
        self._top = 0
        self._lowest = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            self._low[rank >> 6] |= 1 << (rank & 63)
            self._middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self._top |= 1 << (rank >> 12)
            if rank < self._lowest:
                self._lowest = rank
        heappush(bucket, position)

    def fill(self, ranks: np.ndarray) -> None:
        """Bulk-load the empty queue with every position that has a rank. Sorted buckets are already valid heaps."""
        order = np.argsort(ranks, kind="stable")
        unique_ranks, starts = np.unique(ranks[order], return_index=True)
        positions = order.tolist()
        for rank, (start, end) in zip(
            unique_ranks.tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank != _NULL_INDEX:
                self.push(rank, positions[start])
                self._buckets[rank] += positions[start + 1 : end]

    def drain(self, pending_ranks: list[int | None]) -> Iterator[tuple[int, int]]:
        """Pop entries by lowest rank, then leftmost position, until empty, including those pushed during iteration.

        An entry is skipped as stale if its rank no longer matches ``pending_ranks`` at its position.
        """
        low, middle = self._low, self._middle
        while self._top:
            middle_index = (self._top & -self._top).bit_length() - 1
            low_index = (
                (middle_index << 6)
                + (middle[middle_index] & -middle[middle_index]).bit_length()
                - 1
            )
            self._lowest = rank = (
                (low_index << 6) + (low[low_index] & -low[low_index]).bit_length() - 1
            )
            bucket = self._buckets[rank]
            while bucket and self._lowest == rank:
                position = heappop(bucket)
                if pending_ranks[position] == rank:
                    yield rank, position
            if not bucket:
                low[low_index] ^= 1 << (rank & 63)
                if not low[low_index]:
                    middle[middle_index] ^= 1 << (low_index & 63)
                    if not middle[middle_index]:
                        self._top ^= 1 << middle_index


class BpeMerger:
    """Merges adjacent tokens within each piece, lowest rank first, with ties going to the leftmost pair."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._singles = np.array(
            [ranks.get(bytes([byte]), _NULL_INDEX) for byte in range(256)], np.int32
        )
        self._pairs = np.array(
            [ranks.get(pair.to_bytes(2), _NULL_INDEX) for pair in range(256 * 256)],
            np.int32,
        )

    def merge(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the final token ids (ranks) and each piece's offset into them. Pieces must be non-empty.

        The pieces are concatenated and share the queue, so one bitmap lookup covers all pending merges of a
        rank. Each piece's tokens form a doubly linked list, indexed by the position of each token's first byte.
        """
        data = b"".join(pieces)
        offsets = lengths_to_offsets(list(map(len, pieces)))
        byte_values = np.frombuffer(data, np.uint8).astype(np.int32)
        pair_ranks = self._pairs[256 * byte_values + np.roll(byte_values, -1)]
        initial_prev = np.arange(-1, len(data))
        initial_prev[offsets] = pair_ranks[offsets[1:] - 1] = _NULL_INDEX
        self._queue.fill(pair_ranks)

        ids = self._singles[byte_values].tolist()
        pending_ranks = pair_ranks.tolist()
        next_pos = list(range(1, len(data) + 1))
        prev_pos = initial_prev.tolist()
        get_rank, push = self._ranks.get, self._queue.push
        for merged_rank, start in self._queue.drain(pending_ranks):
            right_start = next_pos[start]
            next_pos[start] = end = next_pos[right_start]
            ids[start], ids[right_start] = merged_rank, _NULL_INDEX
            pending_ranks[right_start] = pending_ranks[start] = None
            if prev_pos[end] != _NULL_INDEX:
                prev_pos[end] = start
                pending_ranks[start] = rank = get_rank(data[start : next_pos[end]])
                if rank is not None:
                    push(rank, start)
            if (prev_start := prev_pos[start]) != _NULL_INDEX:
                pending_ranks[prev_start] = rank = get_rank(data[prev_start:end])
                if rank is not None:
                    push(rank, prev_start)

        token_ids = np.array(ids, np.int32)
        token_starts = np.flatnonzero(token_ids != _NULL_INDEX)
        return token_ids[token_starts], np.searchsorted(token_starts, offsets)
