"""Whitening against numpy's eigenvectors, and its results on odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from candlepath.llm.whitening import leading_components, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def rows(vectors):
    """The extra columns carry names that the operator uses itself."""
    return [(i, v if v is None else [None if c is None else float(c) for c in v], 7, "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
def test_components_are_eigenvectors(size):
    random = np.random.default_rng(size)
    turn = np.linalg.qr(random.normal(size=(size, size)))[0]
    spread = [random.uniform(0, 9, size), np.full(size, 3.0), np.where(np.arange(size) < 5, 5.0, 5 - 1e-9), np.eye(size)[0]]
    for values in spread:
        a = turn * values @ turn.T
        a = (a + a.T) / 2
        k = min(size, 32)
        found, vectors = leading_components(a, k)
        assert np.allclose(found, np.sort(values)[::-1][:k], atol=1e-12)
        assert np.abs(a @ vectors - vectors * found).max() < 1e-12
        assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-12


def test_query_columns_equal_numpy(spark, tmp_path):
    made = np.random.default_rng(3).normal(size=(200, 5)) * [3, 2, 1, 0.5, 0.2]
    odd = [None, [1, None, 2, 3, 4], [1, float("nan"), 2, 3, 4], [float("inf")] * 5, []]
    spark.createDataFrame(rows([*made.tolist(), *odd]), SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_components(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * made.astype(np.float32).astype(float)).astype(int) + 1_000_000
    scaled = 200 * x - x.sum(0)
    covariance = (scaled / 200).T @ (scaled / 200) / 200
    values, vectors = np.linalg.eigh(covariance)
    want = scaled / 200 @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[range(200)].to_numpy()
    assert len(found) == 1000 and set(found.n) == {200}
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-10
    assert np.allclose(np.abs(np.corrcoef(got.T, want.T)[:5, 5:]), np.eye(5), atol=1e-10)
    assert (found.groupby("vec_id").deviation.first() == (scaled**2).sum(1)).all()
    assert np.allclose(found.groupby("component").explained.first(), values[::-1] / values.sum())
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-10


def test_tables_without_variance_have_no_components(spark):
    for vectors in ([], [None], [[1, 2]], [[1, 2]] * 3):
        found, _, error = whiten(spark.createDataFrame(rows(vectors), SCHEMA))
        assert [(r.row.n, r.deviation, r.whitened) for r in found.collect()] == [(7, 0, [])] * len([v for v in vectors if v])
        assert error == 0


def test_repeated_rows_count_and_deviations_may_exceed_a_long(spark):
    far = [[0, 0], [0, 0], [1e12, 0]]
    found, fitted, _ = whiten(spark.createDataFrame(rows(far), SCHEMA))
    entry = int(np.floor(64 * float(np.float32(1e12))))
    assert sorted(int(r.deviation) for r in found.collect()) == [entry**2, entry**2, (2 * entry) ** 2]
    assert fitted.n == 3 and len(fitted.values) == 1


def test_vectors_of_two_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="length"):
        whiten(spark.createDataFrame(rows([[1, 2], [1]]), SCHEMA))
