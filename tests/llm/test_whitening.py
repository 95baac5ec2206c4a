"""Whitened vectors against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from stardeck.llm import whitening


@pytest.mark.parametrize("width", [1, 2, 5, 60])
def test_components_equal_a_full_decomposition(width):
    rng = np.random.default_rng(width)
    rows = rng.normal(size=(500, width)) * np.exp(rng.normal(size=width))
    matrix = np.cov(rows.T, bias=True).reshape(width, width)
    values, vectors = whitening.leading_components(matrix, 32)
    want, directions = np.linalg.eigh(matrix)
    want, directions = want[::-1][:32], directions[:, ::-1][:, :32]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.allclose(np.abs((vectors * directions).sum(axis=0)), 1, atol=1e-12)


def test_equal_and_zero_eigenvalues():
    matrix = np.diag([2.0] * 4 + [5.0] * 2 + [0.0] * 3)
    values, vectors = whitening.leading_components(matrix, 8)
    assert np.allclose(values, [5, 5, 2, 2, 2, 2])
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert len(whitening.leading_components(np.zeros((3, 3)), 2)[0]) == 0


def test_counts_of_shifted_factors():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 30))
    matrix += matrix.T
    shifts = rng.normal(size=50) * 10
    want = (np.linalg.eigvalsh(matrix) > shifts[:, None]).sum(axis=1)
    assert whitening.count_above(*whitening.tridiagonal(matrix), shifts).tolist() == want.tolist()


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    sound = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 0.1).tolist()
    odd = [None, [], [1.0] * 5, [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e300] * 12]
    rows = [(i, v, 7, "x") for i, v in enumerate(sound + odd)] + [(3, sound[3], 7, "x"), (None, sound[4], 7, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long, whitened string")
    got = whitening.whiten(table, components=5).collect()
    x = np.floor(64 * np.array([*sound, sound[3], sound[4]])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == n and {row.n for row in got} == {n}
    assert {row.identity_error < 1e-9 for row in got} == {True}
    assert np.allclose(got[0].explained, values[::-1][:5] / values.sum())
    order = {row.vec_id: row for row in got if row.vec_id is not None}
    assert len(order) == 700
    assert [order[i].deviation for i in range(700)] == [sum(int(d) ** 2 for d in n * x[i] - sums) for i in range(700)]
    want = (x[:700] - sums / n) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([order[i].whitened for i in range(700)]), np.abs(want), atol=1e-8)


def test_tables_without_spread(spark):
    ddl = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, ddl)).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    rows = spark.createDataFrame([(i, [float(i % 2) * 2**29, 0.0]) for i in range(40)], "vec_id long, embedding array<double>")
    assert {row.deviation for row in whitening.whiten(rows).collect()} == {None}
