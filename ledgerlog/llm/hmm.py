"""Forward-backward recursions for a hidden Markov model, vectorized across symbol sequences.

Long sequences are split into segments so that they can be batched too. Results remain exact: each
segment's transfer matrix propagates the forward and backward vectors across segment boundaries.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from ledgerlog.llm.arrays import concat_ranges

SEGMENT_SYMBOLS = 512

_SEGMENTS_PER_BATCH = 1024
_MATRICES_PER_BATCH = 512

# Number of probabilities that can be multiplied without underflow, if none is below 1e-35.
_STEPS_PER_SCALING = 8


def _iter_time_steps(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the active segments' symbols at each time step. Lengths must be in descending order."""
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for step, n_active in enumerate(active_counts.tolist()):
        yield symbols[step:].take(starts[:n_active])


class _Segments(NamedTuple):
    """Per-segment metadata: sequence, index within it, has-next flag, start offset and length."""

    sequences: np.ndarray
    numbers: np.ndarray
    goes_on: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, lengths: np.ndarray, segment_size: int) -> Self:
        counts = -(-lengths // segment_size)
        sequence_ids = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(0, counts)
        remaining = lengths[sequence_ids] - segment_size * positions
        offsets = starts[sequence_ids] + segment_size * positions
        return cls(
            sequence_ids,
            positions,
            remaining > segment_size,
            offsets,
            np.minimum(remaining, segment_size),
        )

    def longest_first(
        self, indices: np.ndarray, batch_size: int
    ) -> Iterator[np.ndarray]:
        order = indices[np.argsort(-self.lengths[indices], kind="stable")]
        return (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        )

    def followed(self) -> list[np.ndarray]:
        """Return the indices of non-final segments, grouped by ascending position in a sequence."""
        indices = np.flatnonzero(self.goes_on)
        indices = indices[np.argsort(self.numbers[indices], kind="stable")]
        return np.split(indices, np.flatnonzero(np.diff(self.numbers[indices])) + 1)


class HiddenMarkov(NamedTuple):
    """HMM probabilities or expected counts. Both matrices have one row per current state."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def _forward(
        self, predicted: np.ndarray, steps: Iterable[np.ndarray]
    ) -> Iterator[tuple]:
        """Run the scaled forward recursion, given one column of state probabilities per segment.

        Each step yields the state probabilities before and after observing the symbol, and the
        scaling factor, which is the symbol's probability given all previous symbols.
        """
        transitions_t = self.transitions.T.copy()
        for symbols in steps:
            predicted = predicted[:, : len(symbols)]
            filtered = self.emissions.take(symbols, axis=1, mode="wrap")
            filtered *= predicted
            scale = np.add.reduce(filtered)
            filtered /= scale
            yield predicted, filtered, scale
            predicted = transitions_t @ filtered

    def _transfers(self, symbols: np.ndarray, segments: _Segments) -> np.ndarray:
        """Compute the transfer matrix for each segment of a multi-segment sequence.

        The matrix holds the weights from the segment's first state to the next segment's.
        """
        n_states = len(self.initial)
        transitions_t = self.transitions.T.copy()
        transfers = np.empty((len(segments.starts), n_states, n_states))
        is_multi_segment = segments.goes_on | (segments.numbers > 0)
        for batch in segments.longest_first(
            np.flatnonzero(is_multi_segment), _MATRICES_PER_BATCH
        ):
            # Axes: (current state, first state, segment).
            weights = np.repeat(np.eye(n_states)[:, :, None], len(batch), axis=2)
            steps = _iter_time_steps(
                symbols, segments.starts[batch], segments.lengths[batch]
            )
            for step, observed in enumerate(steps, start=1):
                if len(observed) < len(batch):
                    transfers[batch[len(observed) :]] = weights[:, :, len(observed) :].T
                    batch = batch[: len(observed)]
                    weights = weights[:, :, : len(observed)]
                emitted = (
                    weights
                    * self.emissions.take(observed, axis=1, mode="wrap")[:, None]
                )
                weights = (transitions_t @ emitted.reshape(n_states, -1)).reshape(
                    emitted.shape
                )
                if step % _STEPS_PER_SCALING == 0:
                    weights /= weights.sum(axis=(0, 1))
            transfers[batch] = weights.T
        return transfers

    def _across_cuts(
        self, symbols: np.ndarray, segments: _Segments
    ) -> tuple[np.ndarray, ...]:
        """Return forward vectors at each segment's start and backward vectors at the next one's."""
        transfers = self._transfers(symbols, segments)
        non_final_batches = segments.followed()
        forward = np.tile(self.initial, (len(transfers), 1))
        backward = np.ones_like(forward)
        for batch in non_final_batches:
            alpha = (forward[batch, None] @ transfers[batch])[:, 0]
            forward[batch + 1] = alpha / alpha.sum(axis=1, keepdims=True)
        for batch in reversed(non_final_batches):
            beta = (transfers[batch + 1] @ backward[batch + 1, :, None])[:, :, 0]
            backward[batch] = beta / beta.sum(axis=1, keepdims=True)
        return forward, backward

    def log10_likelihoods(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        segment_size: int = SEGMENT_SYMBOLS,
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        segments = _Segments.of(offsets[:-1], np.diff(offsets), segment_size)
        forward, _ = self._across_cuts(symbols, segments)
        totals = np.zeros(len(offsets) - 1)
        for batch in segments.longest_first(
            np.arange(len(forward)), _SEGMENTS_PER_BATCH
        ):
            steps = _iter_time_steps(
                symbols, segments.starts[batch], segments.lengths[batch]
            )
            log_probs = np.zeros(len(batch))
            for _, _, scale in self._forward(forward[batch].T, steps):
                log_probs[: len(scale)] += np.log10(scale)
            np.add.at(totals, segments.sequences[batch], log_probs)
        return totals

    def add_expected_counts(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        counts: "HiddenMarkov",
        segment_size: int = SEGMENT_SYMBOLS,
    ) -> None:
        """Run the Baum-Welch E-step over whole sequences, adding to ``counts`` in place."""
        segments = _Segments.of(starts, lengths, segment_size)
        forward, backward = self._across_cuts(symbols, segments)
        transition_weights = np.zeros_like(self.transitions)
        for batch in segments.longest_first(
            np.arange(len(forward)), _SEGMENTS_PER_BATCH
        ):
            steps = list(
                _iter_time_steps(
                    symbols, segments.starts[batch], segments.lengths[batch]
                )
            )
            predictions, posteriors, _ = zip(*self._forward(forward[batch].T, steps))

            # Non-final segments are full length, so they are still active at the last time step.
            non_final = np.flatnonzero(segments.goes_on[batch])
            beta = backward[batch[non_final]].T
            posterior_ratio = beta / (beta * forward[batch[non_final] + 1].T).sum(
                axis=0
            )
            transition_weights += posteriors[-1][:, non_final] @ posterior_ratio.T
            posteriors[-1][:, non_final] *= self.transitions @ posterior_ratio
            for step in range(len(steps) - 1, 0, -1):
                posterior_ratio = posteriors[step] / predictions[step]
                prev_posterior = posteriors[step - 1][:, : posterior_ratio.shape[1]]
                transition_weights += prev_posterior @ posterior_ratio.T
                prev_posterior *= self.transitions @ posterior_ratio

            counts.initial[:] += posteriors[0] @ (segments.numbers[batch] == 0)
            observed = np.concatenate(steps)
            for state, weights in enumerate(np.hstack(posteriors)):
                counts.emissions[state] += np.bincount(
                    observed, weights, self.emissions.shape[1]
                )
        counts.transitions[:] += transition_weights * self.transitions
