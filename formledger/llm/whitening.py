"""Whitening of embeddings: turned to their principal directions and scaled to unit variance.

Every task follows the spectrum of its own vectors (see ``spectrum``); the spectra are then
merged, a few at a time. What rounding has left is removed by one more pass over the table:
the covariance is measured in the directions found, and its small eigenproblem turns them
into place."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formledger.llm.spectrum import Spectrum
from formledger.llm.tables import map_batches, stored
from formledger.llm.vectors import arrays, matrix

#: Spectra merged by one task.
MERGED = 8
#: Directions with less than this share of the greatest variance count as having none.
LEAST_SHARE = 1e-12

_SPECTRUM = "part int, n long, total array<long>, eigenvalues array<double>, vectors array<double>"


def _row(part: int, s: Spectrum) -> dict[str, object]:
    flat = arrays(s.vectors.reshape(1, -1))
    return {"part": pa.array([part], pa.int32()), "n": pa.array([s.n], pa.int64()), "total": arrays(s.total[None]), "eigenvalues": arrays(s.values[None]), "vectors": flat}


def _spectra(rows: pa.Table) -> list[Spectrum]:
    """In order of their parts, so that results don't depend on the order in which tasks end."""
    rows = rows.sort_by("part")
    totals, values, vectors = (matrix(rows[c]) for c in ("total", "eigenvalues", "vectors"))
    return [Spectrum(n, t, e, v.reshape(len(t), len(t))) for n, t, e, v in zip(rows["n"].to_pylist(), totals, values, vectors)]


def _merge(spectra: list[Spectrum]) -> Spectrum:
    return reduce(Spectrum.with_spectrum, spectra)


def find_spectrum(rows: DataFrame) -> Spectrum | None:
    """The spectrum of the vectors ``x`` (arrays of integers of one length), or None without rows."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            if len(batch):
                x = matrix(batch["x"])
                known = (known or Spectrum.empty(x.shape[1])).with_rows(x)
        if known:
            yield pa.RecordBatch.from_pydict(_row(TaskContext.get().partitionId(), known))

    def merge(group: tuple, rows: pa.Table) -> pa.Table:
        return pa.table(_row(group[0].as_py(), _merge(_spectra(rows))))

    found = stored(rows.select("x").mapInArrow(follow, _SPECTRUM), "spectra")
    while (count := found.count()) > MERGED:
        groups = F.pmod("part", F.lit(-(-count // MERGED)))
        found = stored(found.groupBy(groups.alias("group")).applyInArrow(merge, _SPECTRUM), "spectra")
    held = found.toArrow()
    return _merge(_spectra(held)) if len(held) else None


def _products(rows: DataFrame, turn: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of ``outer(y, y)``, with ``y`` of ``size`` numbers what ``turn`` makes of x."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                y = turn(matrix(batch["x"]))
                sums += y.T @ y
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(size * size, dtype=np.int32)), "part": sums.ravel()})

    cells = rows.select("x").mapInArrow(add, "cell int, part double").groupBy("cell").agg(F.sum("part").alias("sum"))
    found = cells.toArrow().sort_by("cell")
    return found["sum"].to_numpy().reshape(size, size)


@dataclass
class Whitening:
    """Whitened x is ``(x - mean) @ directions / sqrt(variances)``, strongest direction first.

    ``shares`` are the directions' parts of the whole variance."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean; whole numbers are subtracted first, so that nothing is lost to large means."""
        return (x - self.total // self.n) - (self.total % self.n) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def learn_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """Learn from the vectors ``x``, arrays of integers of one length; None without rows.

    Directions without variance are left out, so there may be fewer than ``components``."""
    found = find_spectrum(rows)
    if found is None:
        return None
    basis = found.vectors[:, ::-1]
    whole = Whitening(found.n, found.total, basis, np.ones(len(basis)), np.ones(len(basis)))
    variances, turn = np.linalg.eigh(_products(rows, whole.apply, len(basis)) / found.n)
    variances, directions = variances[::-1], basis @ turn[:, ::-1]
    kept = int((variances[:components] > LEAST_SHARE * max(variances[0], 1e-300)).sum())
    return Whitening(found.n, found.total, directions[:, :kept], variances[:kept], variances[:kept] / variances.sum())


def identity_error(rows: DataFrame, whitening: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(whitening.variances)
    sums = _products(rows, lambda x: np.column_stack((whitening.apply(x), np.ones(len(x)))), size + 1) / whitening.n
    covariance = sums[:size, :size] - np.outer(sums[size, :size], sums[size, :size])
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(rows: DataFrame, whitening: Whitening) -> DataFrame:
    """(vec_id, component, deviation, whitened): each vector's values by component, from 1.

    ``deviation`` is the exact sum of ``(n * x - total) ** 2`` over the dimensions, or null where it
    exceeds 64 bits."""
    size = len(whitening.variances)

    def make():
        def convert(batch: pa.RecordBatch) -> dict | None:
            if not len(batch) or not size:
                return None
            x = matrix(batch["x"])
            apart = whitening.n * x - whitening.total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = np.where(fits, (np.where(fits[:, None], apart, 0) ** 2).sum(axis=1), 0)
            return {
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), size))),
                "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)),
                "deviation": pa.array(np.repeat(deviation, size), mask=np.repeat(~fits, size)),
                "whitened": whitening.apply(x).ravel(),
            }

        return convert

    return map_batches(rows.select("vec_id", "x"), "vec_id long, component int, deviation long, whitened double", make)
