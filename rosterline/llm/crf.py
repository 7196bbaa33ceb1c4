"""Batched forward-backward algorithm for linear-chain conditional random fields.

Based on Lafferty, McCallum and Pereira, "Conditional random fields", 2001.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class ForwardBackwardLattice:
    """Forward and backward messages for concatenated sequences, with one row per item.

    ``first`` holds the offsets: sequence c occupies rows ``first[c]:first[c + 1]``.
    """

    first: np.ndarray
    potentials: np.ndarray
    transitions: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def run(
        cls, scores: np.ndarray, transition_scores: np.ndarray, offsets: np.ndarray
    ) -> Self:
        """Run forward-backward on per-item emission scores and label transition scores.

        Sequences are packed in time-major order, longest first, so each time step processes the
        whole batch in one matrix multiplication without padding. Messages are normalised at each
        step to prevent underflow on long sequences.
        """
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
        transitions = np.exp(transition_scores, dtype=float)
        packed_rows, steps = _index_by_step(offsets)
        packed_potentials = np.empty(potentials.shape)
        packed_potentials[packed_rows] = potentials

        ones = np.ones((len(transitions), 1))
        forward = packed_potentials.copy()
        backward = np.ones_like(packed_potentials)
        for previous, current in steps:
            message = forward[previous].dot(transitions) * packed_potentials[current]
            forward[current] = message / message.dot(ones)
        for previous, current in reversed(steps):
            message = (backward[current] * packed_potentials[current]).dot(
                transitions.T
            )
            backward[previous] = message / message.dot(ones)
        return cls(
            offsets,
            potentials,
            transitions,
            forward.take(packed_rows, 0),
            backward.take(packed_rows, 0),
        )

    def marginals(self) -> np.ndarray:
        """Return each item's marginal label probabilities, conditioned on its full sequence."""
        joint = self.forward * self.backward
        return joint / joint.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        successors = successor_indices(self.first)
        left = self.forward[successors - 1]
        right = self.potentials[successors] * self.backward[successors]
        totals = (left.dot(self.transitions) * right).sum(axis=1, keepdims=True)
        return self.transitions * (left / totals).T.dot(right)


def successor_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all items except the first of each sequence."""
    has_predecessor = np.ones(offsets[-1] + 1, bool)
    has_predecessor[offsets] = False
    return np.flatnonzero(has_predecessor)


def _index_by_step(offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return each item's time-major row index and each step's (previous, current) row slices."""
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    step_offsets = np.cumsum([0, *np.bincount(time_steps).tolist()])
    starts = step_offsets.tolist()
    step_slices = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(starts, starts[1:], starts[2:])
    ]
    return step_offsets[time_steps] + np.repeat(length_ranks, lengths), step_slices
