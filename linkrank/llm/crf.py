"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

An item's feature weights sum to its emission score for label 1. Each transition type has its own weight matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np

from linkrank.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from linkrank.llm.viterbi import (
    viterbi_decode,
    time_major_order,
    make_weighted_transition,
)

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class LinearChainCrf:
    """A fitted CRF. ``transitions[transition_type, a, b]`` is the weight of label ``b`` following label ``a``."""

    weights: dict[str, float]
    transitions: np.ndarray

    def lean(self, features: Sequence[str]) -> float:
        """Return an item's emission score for label 1, the sum of its feature weights."""
        return sum(map(self.weights.get, features, repeat(0.0)))

    def decode(
        self,
        emission_scores: Sequence[float],
        transition_types: Sequence[int],
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the most likely labels for concatenated sequences, using Viterbi decoding."""
        weights = self.transitions[np.asarray(transition_types, np.int64)]
        return viterbi_decode(
            np.outer(emission_scores, (0, 1)),
            offsets,
            make_weighted_transition(weights),
        )


def fit_crf(
    features: Sequence[Sequence[str]],
    transition_types: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    num_transition_types: int,
) -> LinearChainCrf:
    """Maximise the L2-penalised conditional likelihood of labelled sequences with Adam."""
    feature_names = sorted({name for item in features for name in item})
    name_to_id = {name: index for index, name in enumerate(feature_names)}
    feature_ids = np.array(
        [name_to_id[name] for item in features for name in sorted(item)], np.int64
    )
    item_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(item) for item in features])
    )
    non_start_indices = np.setdiff1d(np.arange(len(labels)), offsets)
    observed_counts = np.zeros((num_transition_types, 2, 2))
    np.add.at(
        observed_counts,
        (
            transition_types[non_start_indices],
            labels[non_start_indices - 1],
            labels[non_start_indices],
        ),
        1,
    )
    one_hot_types = np.eye(num_transition_types)[transition_types].T

    parameters, first_moment, second_moment = np.zeros(
        (3, len(feature_names) + observed_counts.size)
    )
    weights = parameters[: len(feature_names)]
    transitions = parameters[len(feature_names) :].reshape(observed_counts.shape)
    for step in range(1, _TRAINING_STEPS + 1):
        emission_scores = np.bincount(item_indices, weights[feature_ids], len(labels))
        node_marginals, edge_marginals = compute_marginals(
            np.outer(emission_scores, (0, 1)), transitions[transition_types], offsets
        )
        feature_gradient = np.bincount(
            feature_ids,
            (labels - node_marginals[:, 1])[item_indices],
            len(feature_names),
        )
        gradient = (
            np.append(
                feature_gradient,
                observed_counts - np.tensordot(one_hot_types, edge_marginals, 1),
            )
            - _L2_PENALTY * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1))
        parameters += (
            learning_rate
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
    return LinearChainCrf(dict(zip(feature_names, weights.tolist())), transitions)


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return each item's marginals over labels and over (previous, current) label pairs."""
    order, step_offsets = time_major_order(offsets)
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, (start, end) in zip(step_offsets, pairwise(step_offsets[1:]))
    ]
    forward = np.exp(scores[order])
    potentials = np.exp(transitions[order]) * forward[:, None, :]
    edge_marginals = np.zeros(potentials.shape)
    for prev, curr in step_slices:
        pair_weights = forward[prev, :, None] * potentials[curr]
        label_weights = pair_weights[:, 0] + pair_weights[:, 1]
        edge_marginals[curr] = pair_weights / label_weights[:, None, :]
        forward[curr] = label_weights / (label_weights[:, :1] + label_weights[:, 1:])

    # Here edge_marginals holds P(previous label | current label), and only each sequence's last item has its final marginal.
    node_marginals = forward / (forward[:, :1] + forward[:, 1:])
    for prev, curr in reversed(step_slices):
        edge_marginals[curr] *= node_marginals[curr, None, :]
        node_marginals[prev] = edge_marginals[curr, :, 0] + edge_marginals[curr, :, 1]
    inverse_order = np.argsort(order)
    return node_marginals[inverse_order], edge_marginals[inverse_order]
