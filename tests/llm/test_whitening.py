"""Whitening against a dense eigenvalue decomposition, with vectors that take no part."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_components_equal_those_of_a_dense_solver(size):
    values = np.random.default_rng(size).standard_normal((200, size)) * np.linspace(1, 3, size)
    covariance = np.cov(values.T, bias=True).reshape(size, size)
    found, axes = whitening.leading_components(covariance, min(8, size))
    expected = np.linalg.eigvalsh(covariance)[::-1][:len(found)]
    assert np.allclose(found, expected, rtol=1e-12)
    assert np.allclose(covariance @ axes, axes * found, atol=1e-12)


def test_equal_eigenvalues_get_components_at_right_angles():
    found, axes = whitening.leading_components(np.diag([2.0] * 5 + [1.0] * 5), 8)
    assert np.allclose(found, [2] * 5 + [1] * 3)
    assert np.allclose(axes.T @ axes, np.eye(8), atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(7)
    good = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5))).tolist()
    good += [good[0]] * 50 + [[0.0] * 5]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0], [1e300] * 5]
    rows = [(i, vector, "x") for i, vector in enumerate(good + odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=8, steps=1024, origin=100_000).toPandas()
    x = np.floor(np.array(good) * 1024).astype(int) + 100_000
    assert len(found) == 5 * len(good) and set(found.n) == {len(good)}
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = np.abs(centred @ axes / np.sqrt(variances))[:, ::-1]
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.abs(table.loc[range(len(good))]), expected, atol=1e-9)
    assert np.allclose(found.explained[:5], variances[::-1] / variances.sum())
    assert found.identity_error.max() < 1e-9
    exact = [sum((len(x) * int(entry) - int(total)) ** 2 for entry, total in zip(row, x.sum(axis=0))) for row in x]
    assert [int(d) for d in found[found.component == 1].sort_values("vec_id").deviation] == exact


def test_vectors_without_variance_and_empty_tables(spark):
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (None, [1.0, 2.0], "")], SCHEMA)).collect()
    assert [(row.component, row.whitened, row.explained, row.identity_error, int(row.deviation)) for row in same] == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)] * 2
    assert whitening.whiten(spark.createDataFrame([(1, None, "")], SCHEMA)).collect() == []
