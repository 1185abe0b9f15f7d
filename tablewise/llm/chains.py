"""Scaled forward-backward algorithm for linear-chain models, vectorized over many sequences.

Hidden Markov models pass probabilities and conditional random fields pass potentials; the recursions are the same.
Each step is normalized to sum to 1 for numerical stability on long sequences, and the log scaling factors add up to
the sequence's log partition function.

A step costs about as much for one sequence as for hundreds, so long sequences are split into segments that are
processed as a batch. Each segment's transfer matrix propagates beliefs across it, which keeps the results exact.
Steps are computed in the precision of the evidence, and sums over steps in double precision.
"""

import math
from typing import NamedTuple

import numpy as np

from tablewise.llm.arrays import sizes_to_offsets, ranges, segment_sums

_SEQUENCES_PER_STEP = 100
_MIN_SEGMENT_LENGTH = 32


class Posterior(NamedTuple):
    """Per-position marginals, total expected transition counts, and each sequence's log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_totals: np.ndarray


class _PackedSequences:
    """Time-major layout for a batch of variable-length sequences.

    ``slots`` maps each position to its packed row, ``positions`` is the inverse, and ``steps`` holds the row offsets of
    each time step. Sequences are sorted longest first, so the active ones are always a prefix of the previous step.
    """

    def __init__(self, sizes: np.ndarray) -> None:
        time_steps = ranges(np.zeros_like(sizes), sizes)
        step_offsets = sizes_to_offsets(np.bincount(time_steps))
        self.lanes = np.argsort(np.argsort(-sizes, kind="stable"))
        self.slots = step_offsets[time_steps] + np.repeat(self.lanes, sizes)
        self.positions = np.empty_like(self.slots)
        row_offsets = step_offsets.tolist()
        self.positions[self.slots] = np.arange(len(time_steps))
        self.steps = list(zip([None, *row_offsets], row_offsets, row_offsets[1:]))


class LinearChains:
    """Sequences delimited by ``offsets``, split into segments of at most ``segment_length`` positions."""

    def __init__(self, offsets: np.ndarray, segment_length: int | None = None) -> None:
        segment_length = segment_length or max(
            offsets[-1] // _SEQUENCES_PER_STEP,
            math.isqrt(offsets[-1]),
            _MIN_SEGMENT_LENGTH,
        )
        segment_counts = -(-np.diff(offsets) // segment_length)
        segment_indices = ranges(np.zeros_like(segment_counts), segment_counts)
        self._bounds = offsets
        self._cuts = np.append(
            np.repeat(offsets[:-1], segment_counts) + segment_indices * segment_length,
            offsets[-1],
        )
        self._abreast = _PackedSequences(np.diff(self._cuts))
        self._sequels = np.flatnonzero(segment_indices)

    def log_totals(
        self, initial: np.ndarray, transitions: np.ndarray, evidence: np.ndarray
    ) -> np.ndarray:
        """Return each sequence's log partition function (sum over all paths). ``evidence`` has one row per position."""
        transitions = transitions.astype(evidence.dtype)
        priors = self._priors(
            initial, transitions, self._transfers(transitions, evidence)
        )
        return self._forward(priors, transitions, evidence)[1]

    def posterior(
        self, initial: np.ndarray, transitions: np.ndarray, evidence: np.ndarray
    ) -> Posterior:
        """Compute the posterior over the hidden states. All entries of ``transitions`` must be positive."""
        transitions = transitions.astype(evidence.dtype)
        transfers = self._transfers(transitions, evidence)
        slots = self._abreast.slots
        priors = self._priors(initial, transitions, transfers)
        beliefs, log_totals = self._forward(priors, transitions, evidence)
        rows_before_split = slots[self._cuts[self._sequels] - 1]
        rows_after_split = slots[self._cuts[self._sequels]]
        filtered_beliefs = beliefs[rows_before_split]
        backward_messages = np.ones_like(priors)
        for segment in reversed(self._sequels):
            backward_messages[segment - 1] = _normalize(
                transitions @ transfers[segment] @ backward_messages[segment]
            )
        beliefs[rows_before_split] = _normalize(
            filtered_beliefs * backward_messages[self._sequels - 1]
        )

        pair_weights = np.zeros(transitions.shape)
        transitions_t = np.ascontiguousarray(transitions.T)
        for prev_start, start, end in reversed(self._abreast.steps[1:]):
            prev_beliefs = beliefs[prev_start : prev_start + end - start]
            smoothing_ratio = beliefs[start:end] / (prev_beliefs @ transitions)
            pair_weights += prev_beliefs.T @ smoothing_ratio
            prev_beliefs *= smoothing_ratio @ transitions_t
        pair_weights += filtered_beliefs.T @ (
            beliefs[rows_after_split] / priors[self._sequels]
        )
        return Posterior(
            beliefs.take(slots, axis=0), pair_weights * transitions, log_totals
        )

    def _forward(
        self, priors: np.ndarray, transitions: np.ndarray, evidence: np.ndarray
    ) -> tuple:
        beliefs = evidence.take(self._abreast.positions, axis=0)
        ones = np.ones_like(transitions[:, :1])
        scales = np.empty((len(evidence), 1), evidence.dtype)
        beliefs[self._abreast.lanes] *= priors
        for prev_start, start, end in self._abreast.steps:
            current = beliefs[start:end]
            if prev_start is not None:
                current *= beliefs[prev_start : prev_start + end - start] @ transitions
            current /= np.matmul(current, ones, out=scales[start:end])
        return beliefs, segment_sums(
            np.log(scales.ravel())[self._abreast.slots], self._bounds, np.float64
        )

    def _priors(
        self,
        initial: np.ndarray,
        transitions: np.ndarray,
        transfers: dict[int, np.ndarray],
    ) -> np.ndarray:
        """Compute the prior over each segment's first state, given all earlier evidence in its sequence."""
        priors = np.tile(initial, (len(self._cuts) - 1, 1))
        for segment in self._sequels:
            priors[segment] = (
                _normalize(priors[segment - 1] @ transfers[segment - 1]) @ transitions
            )
        return priors

    def _transfers(
        self, transitions: np.ndarray, evidence: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Compute a transfer matrix for each segment of the sequences that were split.

        Entry (i, j) is the scaled weight of all paths through the segment from first state i to last state j.
        """
        segments = np.union1d(self._sequels - 1, self._sequels)
        num_states = len(transitions)
        sizes = np.diff(self._cuts)[segments]
        packed = _PackedSequences(sizes)
        packed_evidence = evidence.take(
            ranges(self._cuts[segments], sizes)[packed.positions], axis=0
        )[:, None]
        products = (
            np.eye(num_states, dtype=packed_evidence.dtype)
            * packed_evidence[: len(segments)]
        )
        ones = np.ones(num_states * num_states, packed_evidence.dtype)
        for _, start, end in packed.steps[1:]:
            active = products[: end - start]
            totals = active.reshape(len(active), -1) @ ones
            propagated = (active.reshape(-1, num_states) @ transitions).reshape(
                active.shape
            )
            np.multiply(
                propagated,
                packed_evidence[start:end] / totals[:, None, None],
                out=active,
            )
        return dict(zip(segments.tolist(), products[packed.lanes]))


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
