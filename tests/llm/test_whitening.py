"""Whitening against NumPy's eigenvectors and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from ictaflow.llm.spectral import leading_components
from ictaflow.llm.whitening import fit_whitening, whiten


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), 10.0 ** -np.arange(30), np.ones(5), np.zeros(4), np.repeat(np.arange(6.0), 2), np.array([3.0]), np.r_[9.0, np.zeros(20)]])
def test_components_equal_the_spectrum(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    found, vectors = leading_components(matrix, 8)
    scale = max(values.max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-13 * scale)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * scale
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_whitened_vectors_and_exact_deviations(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5] + 1000).round(3).tolist()
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5]
    rows = [(i, v, "kept") for i, v in enumerate(vectors + [vectors[0]] + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, _white string").repartition(3)
    model = fit_whitening(df, count=4)
    got = sorted(whiten(df, model).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in got] == list(range(301)) and {r["_white"] for r in got} == {"kept"}
    x = np.floor(1024 * np.array(vectors + [vectors[0]])).astype(np.int64).astype(object)
    assert [int(r.deviation) for r in got] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    white = np.array([r.whitened for r in got])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9) and model.identity_error < 1e-9
    spectrum = np.linalg.eigvalsh(np.cov(x.astype(float).T, bias=True))[::-1]
    assert np.allclose(model.explained, spectrum[:4] / spectrum.sum(), rtol=1e-9)


def test_large_entries_stay_exact(spark):
    rows = [(1, [3e7, 1.0]), (2, [-2e7, 0.25]), (3, [5.0, -1e6])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: int(r.deviation) for r in whiten(df, fit_whitening(df)).collect()}
    whole = {i: [int(1024 * c) for c in v] for i, v in rows}
    sums = [sum(v[k] for v in whole.values()) for k in range(2)]
    assert got == {i: sum((3 * v[k] - sums[k]) ** 2 for k in range(2)) for i, v in whole.items()}


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whiten(df, fit_whitening(df)).count() == 0
