"""A classifier of bags: gated attention over the items of each bag.

Every item is encoded, attention weights (which sum to 1 in a bag) say how much each item
counts, and the weighted mean of the encoded items is classified. Only bags have labels;
which items matter is learned from them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ENCODED, _GATES = 16, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BagClassifier:
    """``weights``: encoder, its offsets, attention, gate, item weight, class weight, offset."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def _forward(self, items: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        encode, shift, attend, gate, item, _, _ = self.weights
        hidden = np.tanh(items @ encode + shift)
        signal, gates = np.tanh(hidden @ attend), _sigmoid(hidden @ gate)
        raw = (signal * gates) @ item
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, firsts), sizes))
        share = raw / np.repeat(np.add.reduceat(raw, firsts), sizes)
        return hidden, signal, gates, share, np.add.reduceat(share[:, None] * hidden, firsts, axis=0)

    def score(self, items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each bag; bag ``i`` has the next ``sizes[i]`` items, at least one."""
        if not len(sizes):
            return np.empty(0)
        firsts = np.cumsum(sizes) - sizes
        pooled = self._forward((items - self.mean) / self.scale, firsts, sizes)[-1]
        return _sigmoid(pooled @ self.weights[5] + self.weights[6])


def fit_bags(items: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 600, rate: float = 0.02) -> BagClassifier:
    """Fit on all bags at once with Adam. Without bags, every score is 0.5."""
    d = items.shape[1]
    rng = np.random.default_rng(7)
    shapes = (d, _ENCODED), (_ENCODED,), (_ENCODED, _GATES), (_ENCODED, _GATES), (_GATES,), (_ENCODED,), (1,)
    weights = [rng.normal(0, 0.3, s) if len(s) == 2 else np.zeros(s) for s in shapes]
    weights[4] = rng.normal(0, 0.3, _GATES)
    if not len(sizes):
        return BagClassifier(np.zeros(d), np.ones(d), weights)
    model = BagClassifier(items.mean(axis=0), items.std(axis=0) + 1e-6, weights)
    items, firsts = (items - model.mean) / model.scale, np.cumsum(sizes) - sizes
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        hidden, signal, gates, share, pooled = model._forward(items, firsts, sizes)
        _, _, attend, gate, item, classify, offset = weights
        error = (_sigmoid(pooled @ classify + offset) - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * classify, sizes, axis=0)
        to_share = (to_pooled * hidden).sum(axis=1)
        to_raw = share * (to_share - np.repeat(np.add.reduceat(share * to_share, firsts), sizes))
        to_signal = to_raw[:, None] * item * gates * (1 - signal**2)
        to_gates = to_raw[:, None] * item * signal * gates * (1 - gates)
        to_hidden = (share[:, None] * to_pooled + to_signal @ attend.T + to_gates @ gate.T) * (1 - hidden**2)
        slopes = [items.T @ to_hidden, to_hidden.sum(axis=0), hidden.T @ to_signal, hidden.T @ to_gates, (signal * gates).T @ to_raw, pooled.T @ error, error.sum(keepdims=True)]
        for w, slope, m, v in zip(weights, slopes, first, second):
            slope = slope + 1e-5 * w
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model
