"""Spectra followed one vector at a time against those of whole matrices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from formledger.llm.spectrum import Spectrum, add_vector
from formledger.llm.whitening import find_spectrum, identity_error, learn_whitening, whiten


def table(spark, rows):
    schema = "vec_id long, x array<long>, part string, n string, component string, whitened string"
    return spark.createDataFrame([(i, x, *["other"] * 4) for i, x in rows], schema)


@pytest.mark.parametrize("seed", range(40))
def test_adding_vectors(seed):
    """Few different small numbers give equal eigenvalues and untouched directions; powers of ten, uneven ones."""
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 12))
    whole, values, vectors = np.zeros((size, size)), np.zeros(size), np.eye(size)
    for _ in range(int(rng.integers(1, 30))):
        z = rng.integers(-2, 3, size) * 10.0 ** rng.integers(-3, 4)
        whole += np.outer(z, z)
        values, vectors = add_vector(values, vectors, z)
    np.testing.assert_allclose(vectors @ np.diag(values) @ vectors.T, whole, atol=1e-12 * max(np.abs(whole).max(), 1e-300))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)


def test_spectra_merge_to_that_of_all_rows():
    x = np.random.default_rng(1).integers(-50, 90, (400, 9)) + 10**9
    found = Spectrum.empty(9).with_rows(x[:3]).with_rows(x[3:200]).with_spectrum(Spectrum.empty(9).with_rows(x[200:])).with_spectrum(Spectrum.empty(9))
    centred = x - x.mean(axis=0)
    assert found.n == 400 and (found.total == x.sum(axis=0)).all()
    np.testing.assert_allclose(found.vectors @ np.diag(found.values) @ found.vectors.T, centred.T @ centred, atol=1e-3)


def test_whitened_table(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(900, 7)) @ rng.normal(size=(7, 7)) * 50).astype(int) + 1_000_000
    x[:, 6] = x[:, 0] + 5  # one direction without variance
    x[300:600] = x[300]  # a vector that a third of the rows share
    rows = table(spark, [(i, v.tolist()) for i, v in enumerate(x)]).repartition(30)  # more tasks than are merged at once
    learned = learn_whitening(rows, components=32)
    assert len(learned.variances) == 6 and identity_error(rows, learned) < 1e-9
    found = whiten(rows, learned).toPandas().sort_values(["vec_id", "component"])
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 900)
    expected = centred @ directions[:, :0:-1] / np.sqrt(variances[:0:-1])
    got = found["whitened"].to_numpy().reshape(900, 6)
    np.testing.assert_allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    np.testing.assert_allclose(learned.shares, variances[:0:-1] / variances.sum())
    exact = [sum((900 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]
    assert found["deviation"].to_numpy().reshape(900, 6).T.tolist() == [exact] * 6


def test_few_rows(spark):
    assert find_spectrum(table(spark, [])) is None and learn_whitening(table(spark, []), 3) is None
    for rows in ([(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])]):
        learned = learn_whitening(table(spark, rows), 3)
        assert len(learned.variances) == 0 and identity_error(table(spark, rows), learned) == 0
        assert whiten(table(spark, rows), learned).count() == 0
    two = table(spark, [(1, [0, 0]), (2, [2 << 40, 0])])
    found = whiten(two, learn_whitening(two, 3)).orderBy(F.abs("vec_id")).collect()
    assert [abs(round(r.whitened, 9)) for r in found] == [1, 1] and found[0].deviation is None
