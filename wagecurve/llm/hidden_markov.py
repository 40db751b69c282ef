"""A hidden Markov model with batched, scaled forward-backward recursions (Rabiner, 1989)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from wagecurve.llm.arrays import schedule_time_steps

_INITIAL_SELF_TRANSITION_PROB = 0.9
_EMISSION_SPREAD = 0.7
_TRANSITION_PSEUDOCOUNT = 0.01


@dataclass(frozen=True)
class HiddenMarkov:
    """The start, transition and emission probabilities of an HMM.

    Sequences are concatenated in ``symbols`` and delimited by ``bounds``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, symbol_weights: np.ndarray, n_states: int) -> Self:
        """Initialize sticky states with randomly perturbed symbol frequencies as emissions."""
        shape = (n_states, len(symbol_weights))
        perturbed = symbol_weights * np.random.default_rng(0).lognormal(
            0, _EMISSION_SPREAD, shape
        )
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(np.full(n_states, 1 / n_states), transition, _normalize(perturbed))

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each sequence's natural log-likelihood, marginalized over all state paths."""
        order, _ = schedule_time_steps(bounds)
        totals = np.zeros(len(order))
        for _, _, scale in self._forward(symbols, bounds):
            totals[: len(scale)] += np.log(scale)
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return expected start, transition and emission counts in one row per state (E-step)."""
        n_states, n_symbols = self.emission.shape
        steps = list(self._forward(symbols, bounds))
        transition_sums = np.zeros((n_states, n_states))
        weighted_backward = np.empty((n_states, 0))
        for observed, state_probs, scale in reversed(steps):
            n_continuing = weighted_backward.shape[1]
            transition_sums += state_probs[:, :n_continuing] @ weighted_backward.T
            backward = self.transition @ weighted_backward
            state_probs[:, :n_continuing] *= backward
            weighted_backward = self.emission.take(observed, axis=1) / scale
            weighted_backward[:, :n_continuing] *= backward

        observed = np.concatenate([step[0] for step in steps])
        emission_counts = [
            np.bincount(
                observed, np.concatenate([step[1][state] for step in steps]), n_symbols
            )
            for state in range(n_states)
        ]
        return np.column_stack(
            [
                steps[0][1].sum(axis=1),
                transition_sums * self.transition,
                emission_counts,
            ]
        )

    def refitted(self, counts: np.ndarray, emission_pseudocounts: np.ndarray) -> Self:
        """Return a model re-estimated from ``expected_counts`` (M-step).

        The emission pseudocounts are split evenly across states.
        """
        n_states = len(self.start)
        return type(self)(
            _normalize(counts[:, 0] + _TRANSITION_PSEUDOCOUNT),
            _normalize(counts[:, 1 : n_states + 1] + _TRANSITION_PSEUDOCOUNT),
            _normalize(counts[:, n_states + 1 :] + emission_pseudocounts / n_states),
        )

    def no_counts(self) -> np.ndarray:
        n_states, n_symbols = self.emission.shape
        return np.zeros((n_states, 1 + n_states + n_symbols))

    def _forward(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's symbols, state probabilities and conditional symbol probabilities.

        Within a step, sequences are ordered longest first.
        """
        order, active_counts = schedule_time_steps(bounds)
        starts = bounds[order]
        predicted = self.start[:, None]
        for step, count in enumerate(active_counts):
            observed = symbols[step:].take(starts[:count]).astype(np.intp)
            state_probs = self.emission.take(observed, axis=1)
            state_probs *= predicted[:, :count]
            scale = state_probs.sum(axis=0)
            state_probs /= scale
            predicted = self.transition.T @ state_probs
            yield observed, state_probs, scale


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
