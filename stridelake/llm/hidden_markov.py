"""Scaled forward-backward algorithm for hidden Markov models (Rabiner 1989), vectorised across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities indexed as `start[state]`, `transitions[state, next state]` and `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield symbols, emission probabilities, scaled forward variables and scales for each step's active sequences.

        Sequences must be sorted by descending length, so that the active ones always form a prefix.
        """
        n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        predicted = self.start[None]
        ones = np.ones((len(self.start), 1), self.start.dtype)
        for step, n in enumerate(n_active.tolist()):
            observed = symbols.take(starts[:n] + step)
            emission_probs = self.emissions.take(observed, axis=0)
            alpha = emission_probs * predicted[:n]
            scales = alpha @ ones
            alpha /= scales
            yield observed, emission_probs, alpha, scales
            predicted = alpha @ self.transitions

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        log_likelihoods = np.zeros((len(order), 1))
        for *_, scales in self._forward(symbols, bounds[order], np.diff(bounds)[order]):
            log_likelihoods[: len(scales)] += np.log10(scales)
        return log_likelihoods[np.argsort(order), 0]

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step and return the stacked expected counts of `start`, `transitions` and `emissions`."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        steps = list(self._forward(symbols, bounds[order], np.diff(bounds)[order]))
        beta = np.ones((len(order), len(self.start)), self.start.dtype)
        transition_weights = np.zeros(self.transitions.shape)
        weighted_beta = beta[:0]
        for _, emission_probs, alpha, scales in reversed(steps):
            transition_weights += alpha[: len(weighted_beta)].T @ weighted_beta
            beta[: len(weighted_beta)] = weighted_beta @ self.transitions.T
            weighted_beta = emission_probs * beta[: len(alpha)] / scales
            # Update in place: `alpha` now holds the state posteriors.
            alpha *= beta[: len(alpha)]
        observed, _, posteriors, _ = zip(*steps)
        observed, gamma = np.concatenate(observed, dtype=np.intp), np.empty(
            (len(self.start), bounds[-1] - bounds[0])
        )
        np.concatenate([posterior.T for posterior in posteriors], axis=1, out=gamma)
        emission_probs = np.column_stack(
            [np.bincount(observed, weights, len(self.emissions)) for weights in gamma]
        )
        return np.vstack(
            [
                posteriors[0].sum(axis=0),
                transition_weights * self.transitions,
                emission_probs,
            ]
        )

    def in_single_precision(self) -> HiddenMarkovModel:
        return HiddenMarkovModel(
            *(
                probs.astype(np.float32)
                for probs in (self.start, self.transitions, self.emissions)
            )
        )


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def init_model(frequencies: np.ndarray, n_states: int, seed: int) -> HiddenMarkovModel:
    """Initialise with randomly perturbed `frequencies` and sticky transitions, so that states quickly learn topics."""
    noise = np.random.default_rng(seed).uniform(0.5, 1.5, (len(frequencies), n_states))
    transitions = 0.98 * np.eye(n_states) + 0.02 / n_states
    emissions = _normalise(frequencies[:, None] * _normalise(noise, axis=1), axis=0)
    return HiddenMarkovModel(np.full(n_states, 1 / n_states), transitions, emissions)


def model_from_counts(counts: np.ndarray, frequencies: np.ndarray) -> HiddenMarkovModel:
    """Run the Baum-Welch M-step, with smoothing to avoid zero probabilities.

    The counts determine how each symbol is distributed across states; its total mass comes from `frequencies`.
    """
    n_states = counts.shape[1]
    start = counts[0]
    transitions = counts[1 : n_states + 1]
    emissions = counts[n_states + 1 :]
    occupancy = _normalise(emissions.sum(axis=0) + 1, axis=0)
    joint_weights = frequencies[:, None] * _normalise(emissions + occupancy, axis=1)
    return HiddenMarkovModel(
        _normalise(start + 0.1, axis=0),
        _normalise(transitions + 0.1, axis=1),
        _normalise(joint_weights, axis=0),
    )
