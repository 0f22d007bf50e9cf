"""The eigenvectors of a scatter matrix, kept up to date one vector at a time.

Adding a vector z to a matrix with known eigenvalues d and eigenvectors U changes it by the
rank-one matrix z z'. The new eigenvalues are the roots of the secular equation
``1 + sum(w**2 / (d - root)) = 0`` with ``w = U' z``, and lie between the old ones. Directions
that z doesn't touch, and all but one direction of equal eigenvalues, stay as they are."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Halvings after which a root's distance from its pole is exact to the last bit.
HALVINGS = 110
_EPS = np.finfo(float).eps


def _deflate(values: np.ndarray, vectors: np.ndarray, w: np.ndarray, least: float) -> np.ndarray:
    """Turn pairs of nearly equal eigenvalues until only one of each meets ``w``; mark what still does."""
    last = -1
    for i in range(len(values)):
        if abs(w[i]) * abs(w).max() <= least:
            w[i] = 0
            continue
        if last >= 0:
            r = np.hypot(w[last], w[i])
            cos, sin = w[i] / r, w[last] / r
            if abs(cos * sin * (values[i] - values[last])) <= least:
                a, b = vectors[:, last].copy(), vectors[:, i].copy()
                vectors[:, last], vectors[:, i] = cos * a - sin * b, sin * a + cos * b
                low, high = values[last], values[i]
                values[last], values[i] = cos**2 * low + sin**2 * high, sin**2 * low + cos**2 * high
                w[last], w[i] = 0, r
        last = i
    return w != 0


def _roots(d: np.ndarray, w2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of the secular equation for rising ``d``: the nearest pole of each, and how far it is from it."""
    upper = np.append(d[1:], d[-1] + w2.sum())
    half = (upper - d) / 2
    at_half = 1 + (w2 / (d - (d + half)[:, None])).sum(axis=1)
    near_upper = (at_half < 0) & (np.arange(len(d)) < len(d) - 1)
    pole = np.where(near_upper, upper, d)
    poles = d - pole[:, None]
    low = np.where(near_upper, -half, 0.0)
    high = np.where(near_upper, 0.0, np.append(half[:-1], 2 * half[-1]))
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (w2 / (poles - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return pole, np.where(near_upper, low, high)


def add_vector(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(z, z)``."""
    w = vectors.T @ z
    least = 8 * _EPS * max(values[-1], w @ w)
    if least == 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    moves = _deflate(values, vectors, w, least)
    if moves.any():
        order = np.argsort(values[moves], kind="stable")
        d, own, w = values[moves][order], vectors[:, moves][:, order], w[moves][order]
        pole, offset = _roots(d, w**2)
        apart = (pole - d[:, None]) + offset  # root j minus old value i, without rounding either first
        # These weights have exactly the roots found, which keeps the new vectors at right angles.
        gaps = d - d[:, None]
        np.fill_diagonal(gaps, 1)
        w = np.copysign(np.exp((np.log(np.abs(apart)).sum(axis=1) - np.log(np.abs(gaps)).sum(axis=1)) / 2), w)
        turn = w[:, None] / apart
        values[moves], vectors[:, moves] = pole + offset, own @ (turn / np.linalg.norm(turn, axis=0))
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """The number of vectors, their exact sum, and the eigenvalues and eigenvectors of their scatter about their mean."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _add(self, n: int, total: np.ndarray, scatter: np.ndarray) -> Spectrum:
        """With ``n`` more vectors, whose scatter about their own mean is that of the rows of ``scatter`` about 0."""
        values, vectors = self.values, self.vectors
        if self.n and n:
            between = (self.total / self.n - total / n) * np.sqrt(self.n * (n / (self.n + n)))
            scatter = np.vstack((scatter, between))
        for z in scatter:
            values, vectors = add_vector(values, vectors, z)
        return Spectrum(self.n + n, self.total + total, values, vectors)

    def with_rows(self, x: np.ndarray) -> Spectrum:
        """With the rows of a matrix of integers. Their triangular factor has the same scatter in fewer rows."""
        if not len(x):
            return self
        total = x.sum(axis=0)
        centred = (x - total // len(x)) - (total % len(x)) / len(x)
        return self._add(len(x), total, np.linalg.qr(centred, mode="r") if len(x) > x.shape[1] else centred)

    def with_spectrum(self, other: Spectrum) -> Spectrum:
        held = other.values > 0
        return self._add(other.n, other.total, (other.vectors[:, held] * np.sqrt(other.values[held])).T)
