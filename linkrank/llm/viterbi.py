"""Batched Viterbi decoding of variable-length sequences."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from linkrank.llm.batches import lengths_to_offsets, offsets_to_parent_indices

# Takes the best path scores so far (one row per sequence) and the index of each sequence's next item. Returns,
# for each state, the best score after the transition and a backpointer to the previous state.
TransitionFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Order sequence items by time step, then by descending sequence length.

    Returns the permutation and the offset of each time step within it. The sequences that continue past a step
    are always a prefix of that step, so each step of a recurrence is a single operation on slices.
    """
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_parent_indices(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(positions))
    order = np.empty(len(sequence_ids), np.int64)
    order[step_offsets[positions] + length_ranks[sequence_ids]] = np.arange(
        len(sequence_ids)
    )
    return order, step_offsets.tolist()


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, transition: TransitionFn
) -> np.ndarray:
    """Return the state of each item on the highest-scoring path through its sequence.

    ``scores`` has one row per item and one column per state; sequence ``s`` consists of the items
    ``offsets[s]:offsets[s + 1]``.
    """
    order, step_offsets = time_major_order(offsets)
    path_scores = scores[order].astype(np.float64)
    backpointers = np.zeros(path_scores.shape, np.int16)
    step_ranges = [
        (prev_start, start, end)
        for prev_start, (start, end) in zip(step_offsets, pairwise(step_offsets[1:]))
    ]
    for prev_start, start, end in step_ranges:
        incoming_scores, backpointers[start:end] = transition(
            path_scores[prev_start : prev_start + end - start], order[start:end]
        )
        path_scores[start:end] += incoming_scores

    states = path_scores.argmax(axis=1)
    row_offsets = np.arange(len(order)) * path_scores.shape[1]
    for prev_start, start, end in reversed(step_ranges):
        states[prev_start : prev_start + end - start] = backpointers.take(
            row_offsets[start:end] + states[start:end]
        )
    path = np.empty_like(states)
    path[order] = states
    return path


def make_penalty_transition(penalty: float, state_count: int) -> TransitionFn:
    """Build a transition where only state changes cost ``penalty``, making each step linear in the number of states."""
    states = np.arange(state_count)

    def transition(
        path_scores: np.ndarray, _items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        switch_scores = path_scores.max(axis=1, keepdims=True) - penalty
        backpointers = np.where(
            path_scores >= switch_scores,
            states,
            path_scores.argmax(axis=1, keepdims=True),
        )
        return np.maximum(path_scores, switch_scores), backpointers

    return transition


def make_weighted_transition(weights: np.ndarray) -> TransitionFn:
    """Build a transition where moving from state ``a`` to state ``b`` at item ``i`` scores ``weights[i, a, b]``."""

    def transition(
        path_scores: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_scores = path_scores[:, :, None] + weights[items]
        return candidate_scores.max(axis=1), candidate_scores.argmax(axis=1)

    return transition
