"""The cube method of balanced sampling (Deville and Tillé, 2004), balanced on count and size.

The inclusion probabilities form a point in the unit cube. The flight phase is a random walk from that point
towards a vertex. It only moves in directions that preserve the expected number of units and their expected total
size, and it preserves each unit's expectation. The landing phase rounds the few remaining units.
"""

from itertools import count

import numpy as np

LANDING_UNITS = 12

_MAX_SINGLE_STEPS = 48
_TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the units that are not yet selected or rejected."""
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    rest: int = LANDING_UNITS,
) -> np.ndarray:
    """Select or reject units until at most ``rest`` (two or more) are undecided, preserving expected count and size.

    The largest units are updated first, each balanced against all the others while those can still compensate.
    Adjacent units are then grouped into triples, each with one null-space direction, and updated all at once.
    """
    probs = probs.copy()
    undecided = np.flatnonzero(is_undecided(probs))
    for step in count():
        if len(undecided) <= rest:
            return probs
        direction = (
            _project_largest_unit(sizes[undecided])
            if step < _MAX_SINGLE_STEPS
            else None
        )
        if direction is None:
            groups = undecided[
                : 3 * min(len(undecided) // 3, len(undecided) - rest)
            ].reshape(-1, 3)
            directions = np.cross(np.ones(3), sizes[groups])
            directions[~directions.any(axis=1)] = (1, -1, 0)
        else:
            groups = undecided[None]
            directions = direction[None]
        probs[groups] = _step_to_cube_face(probs[groups], directions, rng)
        undecided = undecided[is_undecided(probs[undecided])]


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the undecided units to best preserve the expected count and size, breaking ties at random.

    The search is exhaustive. A count error of one costs as much as a size error equal to the smallest unit.
    """
    undecided = np.flatnonzero(is_undecided(probs))
    if not len(undecided):
        return probs
    candidates = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = candidates - probs[undecided]
    costs = np.hypot(
        errors @ sizes[undecided], errors.sum(axis=1) * sizes[undecided].min()
    )
    rounded = probs.copy()
    rounded[undecided] = candidates[
        rng.choice(np.flatnonzero(np.isclose(costs, costs.min())))
    ]
    return rounded


def _project_largest_unit(sizes: np.ndarray) -> np.ndarray | None:
    """Project the largest unit's basis vector onto the null space. Return None if the projection is near zero."""
    centred = sizes - sizes.mean()
    largest_index = sizes.argmax()
    direction = -1 / len(sizes) - centred * centred[largest_index] / max(
        centred @ centred, _TOLERANCE
    )
    direction[largest_index] += 1
    return direction if direction[largest_index] > _TOLERANCE else None


def _step_to_cube_face(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forwards or backwards to a face of the cube, with probabilities that preserve its expectation."""
    max_forward = _max_step_size(probs, directions)
    max_backward = _max_step_size(probs, -directions)
    steps = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each row inside the cube."""
    slack = np.where(direction > 0, 1 - probs, probs)
    return np.divide(
        slack, np.abs(direction), out=np.full(slack.shape, np.inf), where=direction != 0
    ).min(axis=1)
