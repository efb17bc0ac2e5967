"""A discrete hidden Markov model with forward and backward passes vectorized across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loopledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

# Additive smoothing for expected counts, so that no sequence has zero probability.
PSEUDO_COUNT = 0.01
# After the first HEAD_SYMBOLS symbols, a sequence is split into segments that are scored as one batch.
HEAD_SYMBOLS, PIECE_SYMBOLS = 2048, 128


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial, transition and emission probabilities.

    These are indexed as ``start[state]``, ``moves[state, next state]`` and ``emissions[state, symbol]``.
    Expected counts are packed into one matrix with a row per state: start, transition and then emission counts.
    """

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model that favors self-transitions, with noisy emission frequencies to break symmetry."""
        noise = np.random.default_rng(seed).lognormal(
            size=(n_states, len(symbol_counts))
        )
        transitions = 1 + 4 * n_states * np.eye(n_states)
        return cls.from_counts(
            np.hstack([np.ones((n_states, 1)), transitions, symbol_counts * noise])
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Build a model from expected counts (the Baum-Welch M-step)."""
        start, transitions, emissions = np.hsplit(
            counts + PSEUDO_COUNT, [1, 1 + len(counts)]
        )
        return cls(
            start.ravel() / start.sum(),
            _normalize_rows(transitions),
            _normalize_rows(emissions),
        )

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected counts for concatenated, non-empty sequences (the Baum-Welch E-step)."""
        n_states, n_symbols = self.emissions.shape
        steps = list(
            self._forward(
                symbols,
                lengths_to_offsets(lengths),
                lengths,
                self.start[:, None],
                np.float32,
            )
        )
        transitions = self.moves.astype(np.float32)
        transition_sums = np.zeros((n_states, n_states))
        next_message = np.empty((n_states, 0), np.float32)
        for _, emission_probs, belief, scale in reversed(steps):
            active = slice(next_message.shape[1])
            transition_sums += belief[:, active] @ next_message.T
            backward = transitions @ next_message
            belief[:, active] *= backward
            emission_probs[:, active] *= backward
            next_message = emission_probs / scale
        observations, _, posteriors, _ = zip(*steps)
        observations = np.concatenate(observations)
        emission_counts = [
            np.bincount(
                observations,
                np.concatenate([posterior[state] for posterior in posteriors]),
                n_symbols,
            )
            for state in range(n_states)
        ]
        return np.hstack(
            [
                posteriors[0].sum(axis=1, keepdims=True),
                transition_sums * self.moves,
                emission_counts,
            ]
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence: the sum of its log scaling factors.

        A long sequence would otherwise need one unbatched step per symbol. Because the recursion is linear, segments
        after the head are scored from all start states at once, then weighted by the incoming state distribution.
        """
        n_states = len(self.start)
        starts = lengths_to_offsets(lengths)[:-1]
        totals, beliefs = self._outcomes(
            symbols, starts, np.minimum(lengths, HEAD_SYMBOLS), self.start[:, None]
        )

        n_segments = -(-np.maximum(lengths - HEAD_SYMBOLS, 0) // PIECE_SYMBOLS)
        rows = lengths_to_row_indices(n_segments)
        offsets = HEAD_SYMBOLS + PIECE_SYMBOLS * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        sizes = np.minimum(lengths[rows] - offsets, PIECE_SYMBOLS)
        log_probs, end_beliefs = self._outcomes(
            symbols,
            (starts[rows] + offsets).repeat(n_states),
            sizes.repeat(n_states),
            np.tile(np.eye(n_states), len(rows)),
        )
        for row, log_prob, end_belief in zip(
            rows,
            log_probs.reshape(-1, n_states),
            end_beliefs.reshape(-1, n_states, n_states),
        ):
            weights = beliefs[row] @ self.moves * 10 ** (log_prob - log_prob.max())
            totals[row] += log_prob.max() + np.log10(weights.sum())
            beliefs[row] = weights @ end_belief / weights.sum()
        return totals

    def _outcomes(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        priors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log10 likelihood and final state distribution of each segment."""
        log_probs = np.zeros(len(lengths))
        beliefs = np.zeros((len(self.start), len(lengths)))
        for _, _, belief, scale in self._forward(
            symbols, starts, lengths, priors, np.float64
        ):
            log_probs[: len(scale)] += np.log10(scale)
            beliefs[:, : len(scale)] = belief
        inverse_order = np.argsort(_argsort_by_length_desc(lengths))
        return log_probs[inverse_order], beliefs.T[inverse_order]

    def _forward(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        priors: np.ndarray,
        dtype: type,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the observations, emission probabilities, normalized beliefs and scaling factors of each forward step.

        Columns are the active segments, longest first. ``priors`` has one column per segment, or one shared by all.
        """
        emissions = self.emissions.astype(dtype)
        transitions_t = self.moves.T.astype(dtype)
        order = _argsort_by_length_desc(lengths)
        starts = starts[order]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        prior = np.broadcast_to(priors.astype(dtype), (len(priors), len(order))).take(
            order, axis=1
        )
        for step, n_active in enumerate(active_counts.tolist()):
            observations = symbols[step:].take(starts[:n_active]).astype(np.intp)
            emission_probs = emissions.take(observations, axis=1)
            belief = prior[:, :n_active] * emission_probs
            scale = belief.sum(axis=0)
            belief /= scale
            prior = transitions_t @ belief
            yield observations, emission_probs, belief, scale


def _argsort_by_length_desc(lengths: np.ndarray) -> np.ndarray:
    return np.argsort(-lengths, kind="stable")


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(counts / counts.sum(axis=1, keepdims=True))
