"""A linear-chain conditional random field with two states, 0 (ordinary) and 1 (marked).

With two states, the forward and backward messages of a chain are each one number:
the odds of state 1 against state 0. All sequences of a batch advance together,
longest first, so a step is one numpy operation and needs no padding.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _steps(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence starts, longest sequence first, and how many sequences reach each step."""
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, first.size))
    order = np.argsort(-lengths, kind="stable")
    reach = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return starts[order], reach


@dataclass
class Chain:
    """Potentials of the chain: `odds[i, j]` weighs a step from state i to state j."""

    start: float = 0.0
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def messages(self, emissions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward odds, backward odds and emission odds of every position."""
        weight = np.exp(np.clip(emissions, -30, 30))
        forward, backward = np.empty(weight.size), np.ones(weight.size)
        (a00, a01), (a10, a11) = np.exp(self.transitions)
        starts, reach = _steps(first)
        if starts.size:
            odds = forward[starts] = weight[starts] * np.exp(self.start)
        for t, k in enumerate(reach[1:].tolist(), 1):
            at, before = starts[:k] + t, odds[:k]
            odds = forward[at] = weight[at] * (a01 + a11 * before) / (a00 + a10 * before)
        for t in range(reach.size - 1, 0, -1):
            at = starts[: reach[t]] + t
            ahead = weight[at] * backward[at]
            backward[at - 1] = (a10 + a11 * ahead) / (a00 + a01 * ahead)
        return forward, backward, weight

    def marginals(self, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of state 1 at every position, given its whole sequence."""
        forward, backward, _ = self.messages(emissions, first)
        odds = forward * backward
        return odds / (1 + odds)

    def decode(self, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest state sequence (Viterbi); a tie goes to state 0."""
        n = emissions.size
        state, came0, came1 = np.zeros(n, np.int8), np.zeros(n, np.int8), np.zeros(n, np.int8)
        (a00, a01), (a10, a11) = self.transitions
        starts, reach = _steps(first)
        if not starts.size:
            return state
        lead = emissions[starts] + self.start  # best score of ending in 1, less that of ending in 0
        final = np.zeros(starts.size)
        final[:] = lead
        for t, k in enumerate(reach[1:].tolist(), 1):
            at, before = starts[:k] + t, lead[:k]
            came0[at], came1[at] = before + a10 > a00, before + a11 > a01
            lead = emissions[at] + np.maximum(a01, before + a11) - np.maximum(a00, before + a10)
            final[:k] = lead
        lengths = np.searchsorted(-reach, -np.arange(1, starts.size + 1), side="right")
        ends = starts + lengths - 1
        state[ends] = final > 0
        for t in range(reach.size - 1, 0, -1):
            at = starts[: reach[t]] + t
            state[at - 1] = np.where(state[at] == 1, came1[at], came0[at])
        return state


def fit(
    features: np.ndarray, n_features: int, first: np.ndarray, labels: np.ndarray, rounds: int = 100, decay: float = 0.02
) -> tuple[Chain, np.ndarray]:
    """Chain and feature weights of highest penalised likelihood, by gradient ascent with Adam.

    `features` has a row for each position and names its features by number; feature
    0 is the absent one and weighs nothing. `labels` holds each position's state.
    """
    n = max(1, labels.size)
    inner = ~first
    previous = np.flatnonzero(inner) - 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[previous], labels[previous + 1]), 1)
    share = np.clip(labels.mean() if labels.size else 0.0, 1e-4, 1 - 1e-4)
    theta = np.zeros(n_features + 5)  # feature weights, the start, then the transitions
    theta[1] = np.log(share / (1 - share))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    row, column = np.nonzero(features)
    named = features[row, column]
    scale = np.sqrt(np.maximum(1, np.bincount(named, minlength=n_features)))
    scale = np.concatenate((scale, np.full(5, np.sqrt(n))))
    for step in range(1, rounds + 1):
        chain, weights = Chain(theta[n_features], theta[n_features + 1 :].reshape(2, 2)), theta[:n_features]
        forward, backward, weight = chain.messages(np.bincount(row, weights[named], labels.size), first)
        miss = labels - forward * backward / (1 + forward * backward)
        gradient = np.zeros_like(theta)
        gradient[:n_features] = np.bincount(named, miss[row], n_features)
        gradient[n_features] = miss[first].sum()
        a = np.exp(chain.transitions)
        before, ahead = forward[previous], weight[previous + 1] * backward[previous + 1]
        pairs = np.stack((np.full(before.size, a[0, 0]), a[0, 1] * ahead, a[1, 0] * before, a[1, 1] * before * ahead))
        gradient[n_features + 1 :] = (seen.ravel() - (pairs / pairs.sum(axis=0)).sum(axis=1))
        gradient = gradient / scale - decay * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return Chain(float(theta[n_features]), theta[n_features + 1 :].reshape(2, 2).copy()), theta[:n_features].copy()
