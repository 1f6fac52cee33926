"""Components against a plain eigensolver, and whitening against numpy on the whole table."""

import numpy as np
import pytest

from lakeforge.llm.spectral import leading_components, polar_factor
from lakeforge.llm.whitening import deviations, whiten_embeddings


def test_polar_factor_is_orthogonal_and_symmetric():
    a = np.random.default_rng(0).standard_normal((30, 30))
    a = a + a.T
    values, vectors = np.linalg.eigh(a)
    assert np.abs(polar_factor(a) - vectors @ np.diag(np.sign(values)) @ vectors.T).max() < 1e-12


@pytest.mark.parametrize(
    "values",
    [np.linspace(1, 2, 40), 10.0 ** -np.arange(16), [5, 5, 5, 1, 1, 0, 0, 0], [3.0] * 6, [0.0] * 5, [7], [1, 0, -1], [4, 1], np.r_[1e6, np.ones(63)]],
    ids=["even", "falling", "repeated", "equal", "zero", "single", "mean is an eigenvalue", "two", "one large"],
)
def test_leading_components(values):
    values = np.sort(np.asarray(values, float))[::-1]
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    a = basis @ np.diag(values) @ basis.T
    found, vectors = leading_components(a, 4)
    k = min(4, len(values))
    scale = max(1e-300, np.abs(values).max())
    assert np.abs(found - values[:k]).max() <= 1e-13 * scale
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-13


def test_whitening_matches_the_whole_table(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((300, 12)) * np.linspace(3, 0.1, 12)).astype("float32").tolist()
    data += data[:50] + data[:1] * 40
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0], []]
    table = spark.createDataFrame(list(enumerate(data + odd)), "vec_id long, embedding array<float>").repartition(5)
    rows = {r.vec_id: r for r in whiten_embeddings(table).collect()}
    assert sorted(rows) == list(range(len(data)))

    x = np.floor(256 * np.array(data)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = (x - sums / n) @ vectors / np.sqrt(values)
    got = np.array([rows[i].whitened for i in range(len(data))])
    got *= np.sign((got * want).sum(axis=0))
    assert np.abs(got - want).max() < 1e-9
    first = rows[0]
    assert first.n == n and first.identity_error < 1e-10
    assert np.allclose(first.explained, values / np.cov(fit.T, bias=True).trace(), rtol=1e-10)
    assert [rows[i].deviation for i in range(len(data))] == ((n * x - sums) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows,kept", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]], 1)], ids=["empty", "equal", "line"])
def test_few_directions(spark, rows, kept):
    found = whiten_embeddings(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows) and all(len(r.whitened) == len(r.explained) == kept for r in found)


def test_deviation_beyond_a_long():
    x = np.array([[3, 4], [1 << 40, 0]])
    assert deviations(x, 1, np.zeros(2, np.int64)) == [25, None]
