"""Whitened vectors against the eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from tallyspark.llm.queries import whitened_embeddings
from tallyspark.llm.whitening import leading_components, whiten_vectors
from tests.conftest import table_folder

SCHEMA = "vec_id long, x array<long>, n string"


def expected(x, k):
    """Number, sums, variances and components of the distinct rows, by a full decomposition."""
    fit = np.unique(x, axis=0)
    away = (len(fit) * fit - fit.sum(axis=0)) / len(fit)
    covariance = away.T @ away / len(fit)
    variances, axes = np.linalg.eigh(covariance)
    return len(fit), fit.sum(axis=0), variances[::-1][:k], axes[:, ::-1][:, :k], np.trace(covariance)


def check(rows, x, k):
    n, sums, variances, axes, total = expected(x, k)
    white = (n * x - sums) / n @ (axes / np.sqrt(variances))
    found = np.array([r["whitened"] for r in rows])
    signs = np.sign((found * white).sum(axis=0))
    np.testing.assert_allclose(found * signs, white, rtol=0, atol=1e-8)
    for r, own in zip(rows, x):
        assert r["n"] == n and int(r["deviation"]) == sum(int(v) ** 2 for v in n * own - sums)
    np.testing.assert_allclose(rows[0]["explained"], variances / total, rtol=1e-9)
    assert 0 <= rows[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("large", [1, 10**8])
def test_components_equal_a_full_decomposition(spark, large):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(700, 40)) * np.linspace(5, 60, 40)).astype(int) * large + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 300, axis=0)])  # copies count once
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)]
    odd = [(-1, None, ""), (-2, [1, None], ""), (-3, [1, 2], ""), (-4, [], "")]
    found = whiten_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(7), k=5).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in found] == list(range(1000))
    check(found, x, 5)


def test_few_dimensions_and_equal_variances(spark):
    corners = [(i, [a, b, 7], "") for i, (a, b) in enumerate([(0, 0), (0, 2), (2, 0), (2, 2), (2, 2)])]
    found = whiten_vectors(spark.createDataFrame(corners, SCHEMA)).collect()
    assert all(len(r["whitened"]) == 2 and abs(np.square(r["whitened"]).sum() - 2) < 1e-12 for r in found)
    assert found[0]["explained"] == pytest.approx([0.5, 0.5])
    same = whiten_vectors(spark.createDataFrame([(1, [3, 4], ""), (1, [3, 4], "")], SCHEMA)).collect()
    assert [(r["vec_id"], r["n"], int(r["deviation"]), r["whitened"]) for r in same] == [(1, 1, 0, [])] * 2
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unfinished_iterations_are_errors(spark):
    rows = [(i, v.tolist(), "") for i, v in enumerate(np.random.default_rng(4).integers(0, 99, (200, 40)))]
    with pytest.raises(RuntimeError):
        leading_components(spark.createDataFrame(rows, SCHEMA), k=5, spare=1, degree=2, most_rounds=1)


def test_whole_embeddings(spark):
    folder = table_folder("odd")
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    usable = {i: np.floor(np.array(v, float) * 64).astype(int) + 1_000_000 for i, v in vectors.items() if v and None not in v and np.isfinite(v).all()}
    found = whitened_embeddings(spark, folder).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 16 * len(usable) and set(found["vec_id"]) == set(usable)
    rows = [
        {"n": own["n"].iloc[0], "deviation": own["deviation"].iloc[0], "whitened": own["whitened"].tolist(),
         "explained": own["explained"].tolist(), "identity_error": own["identity_error"].iloc[0]}
        for _, own in found.groupby("vec_id")
    ]
    check(rows, np.stack([usable[i] for i in sorted(usable)]), 16)
    assert found["component"].tolist() == list(range(1, 17)) * len(usable)
