"""Whitening against NumPy's eigenvectors; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from obsflow.llm import whitening


@pytest.mark.parametrize("values", [np.linspace(1, 2, 40), np.repeat([3.0, 1.0], 8), np.array([5, 5, 3, 3 + 1e-10, 1, 1e-6]), np.array([1.0, 0, 0]), np.zeros(3)])
def test_eigenvectors_to_double_precision(values):
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    q = q @ (3 * np.eye(len(q)) - q.T @ q) / 2
    a = q @ np.diag(values) @ q.T
    found, axes = whitening.refined_eigenvectors((a + a.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-15 * len(values)
    assert np.abs(axes.T @ axes - np.eye(len(axes))).max() < 1e-14
    assert np.abs(a @ axes - axes * found).max() < 1e-14


def test_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(150, 6)) * [5, 3, 2, 1, 0.5, 0]).tolist()
    rows = [(i, v, "clash", 1) for i, v in enumerate(x + x[:40])] + [(3, x[3], "clash", 1), (None, x[0], "", 0)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, []), (904, [1.0, 2.0]), (905, [float("inf")] * 6)]
    frame = spark.createDataFrame(rows + [(*o, "odd", 2) for o in odd], "vec_id long, embedding array<double>, vector string, n int")
    got = whitening.whitened_vectors(frame, 6).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 6 * len(rows)
    distinct = np.unique(np.floor(np.array(x) * 256).astype(np.int64), axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    order = np.argsort(-values)
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-10
    first = got[got["vec_id"] == 17]
    vector = np.floor(np.array(x[17]) * 256).astype(np.int64)
    assert (first["deviation"] == ((n * vector - total) ** 2).sum()).all()
    expected = (vector - total / n) @ axes[:, order] / np.sqrt(np.maximum(values[order], 1e-30))
    assert np.abs(first["whitened"].to_numpy()[:5]) == pytest.approx(np.abs(expected[:5]), rel=1e-9)
    assert first["whitened"].isna().tolist() == [False] * 5 + [True]
    assert first["explained"].to_numpy() == pytest.approx(values[order] / values.sum(), abs=1e-12)


def test_tables_without_spread(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert {(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in whitening.whitened_vectors(frame).collect()} == {
        (1, 0, None, None, None)}
    assert whitening.whitened_vectors(frame.where("false")).count() == 0


def test_large_components_stay_exact(spark):
    frame = spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 1.0]), (3, [3e12, 0.0])], "vec_id long, embedding array<double>")
    x = [[256 * 10**9, 0], [-256 * 10**9, 256], [768 * 10**12, 0]]
    total = [sum(c) for c in zip(*x)]
    exact = [sum((3 * a - t) ** 2 for a, t in zip(v, total)) for v in x]
    got = {r["vec_id"]: r["deviation"] for r in whitening.whitened_vectors(frame, 1).collect()}
    assert got == {i + 1: e if e < 2**63 else None for i, e in enumerate(exact)}
