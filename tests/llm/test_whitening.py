"""Eigenpairs and whitened vectors against numpy's dense solver.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from barwright.llm import feast, whitening


def symmetric(values, seed=5):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn * np.asarray(values, float) @ turn.T


@pytest.mark.parametrize("values", [
    np.arange(1, 65), np.geomspace(1e-9, 1e6, 40), [5, 5, 5, 1, 1, 0, 0, 0], [2] * 12, [1, 0, 0], [7], [3, 3 - 1e-7, 3 - 2e-7, 1] * 5, [1e-20, 2e-20, 9e-20],
])
@pytest.mark.parametrize("count", [1, 3, 8])
def test_largest_eigenpairs(values, count):
    matrix = symmetric(values)
    matrix = (matrix + matrix.T) / 2
    got, vectors = feast.largest(matrix, count)
    want = np.sort(np.asarray(values, float))[::-1][:count]
    want = want[want > len(values) * 1e-15 * max(values)]
    assert np.allclose(got, want, rtol=1e-12, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * got).max() <= 1e-12 * max(values)


def test_inertia_counts_eigenvalues():
    matrix = symmetric(np.arange(30))
    assert [feast.count_above(matrix, s + 0.5) for s in (-1, 0, 11, 29)] == [30, 29, 18, 0]


def test_whitened_matches_dense_solver(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "x"), (None, vectors[8].tolist(), "x")]
    odd = [(900, None, "x"), (901, [], "x"), (902, [None] * 12, "x"), (903, [math.nan] * 12, "x"), (904, [math.inf] + [0.0] * 11, "x"), (905, [1.0] * 5, "x"), (906, [1e30] * 12, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string").repartition(3)
    got = whitening.whitened(table).toPandas()
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:8]
    assert len(got) == 8 * len(rows) and got["n"].eq(len(rows)).all() and got["identity_error"].iloc[0] < 1e-9
    moved = len(rows) * x.astype(object) - x.sum(0)
    for k, row in enumerate(rows):
        if k in (9, 200, 399):
            mine = got[got["vec_id"] == row[0]].sort_values("component")
            assert mine["component"].tolist() == list(range(1, 9)) and set(mine["deviation"]) == {int((moved[k] ** 2).sum())}
            want = (x[k] - x.mean(0)) @ directions[:, order] / np.sqrt(values[order])
            assert np.allclose(np.abs(mine["whitened"]), np.abs(want), atol=1e-8)
            assert np.allclose(mine["explained"], values[order] / values.sum(), rtol=1e-10)


def test_little_or_no_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], schema)).isEmpty()
    assert whitening.whitened(spark.createDataFrame([(1, None)], schema)).isEmpty()
    assert whitening.whitened(spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], schema)).isEmpty()
    line = whitening.whitened(spark.createDataFrame([(k, [float(k), 0.0, 3.0]) for k in range(5)], schema)).collect()
    assert {r["component"] for r in line} == {1} and abs(line[0]["explained"] - 1) < 1e-12 and len(line) == 5
