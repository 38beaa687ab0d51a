"""Whitened embeddings against a plain eigenvalue decomposition."""

import math

import numpy as np
import pytest

from wordtally.llm.whitening import principal_components, whiten, whitened_embeddings


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_components_are_eigenvectors(size):
    random = np.random.default_rng(size)
    samples = random.normal(size=(size, 3 * size)) * random.uniform(0.01, 10, (size, 1))
    covariance = samples @ samples.T
    values, vectors = principal_components(covariance, 32)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:32], rtol=0, atol=1e-13 * values[0])
    assert np.allclose(covariance @ vectors, vectors * values, rtol=0, atol=1e-12 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_repeated_and_missing_variance():
    assert np.allclose(principal_components(np.diag([3.0, 0.0, 3.0, 1.0]), 4)[0], [3, 3, 1])
    assert np.allclose(principal_components(np.eye(4), 3)[0], [1, 1, 1])
    assert len(principal_components(np.zeros((2, 2)), 2)[0]) == 0


def check(found, vectors, components):
    """``found`` holds the rows of ``vectors`` (id, vector) on their first components."""
    x = [[math.floor(64 * float(np.float32(v))) + 1000000 for v in vector] for _, vector in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviation = {i: sum((n * a - s) ** 2 for a, s in zip(row, sums)) for (i, _), row in zip(vectors, x)}
    centred = np.array(x) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    want = {i: row for (i, _), row in zip(vectors, centred @ axes / np.sqrt(values))}
    assert len(found) == n * components
    sign = {}
    for row in sorted(found, key=lambda row: -abs(row.whitened)):
        expected = want[row.vec_id][row.component - 1]
        side = sign.setdefault(row.component, np.sign(expected * row.whitened))
        assert abs(side * row.whitened - expected) < 1e-8
        assert (row.n, row.deviation) == (n, deviation[row.vec_id])
        assert row.explained == pytest.approx(values[row.component - 1] / np.trace(covariance), rel=1e-9)
        assert row.identity_error < 1e-9


def test_stored_vectors(spark, data_root):
    folder = f"{data_root}/sf0.001"
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    check(whitened_embeddings(spark, folder).collect(), vectors, 32)


def test_odd_rows(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(0, [1, 2, 5]).tolist()) for i in range(40)]
    odd = [(90, None), (91, [1.0, None, 2.0]), (92, [float("nan")] * 3), (93, [1.0, float("-inf"), 0.0])]
    df = spark.createDataFrame([(i, v, "a") for i, v in rows + odd], "vec_id long, embedding array<float>, component string")
    check(whiten(df.repartition(5)).collect(), rows, 3)
    assert whiten(df.where("vec_id >= 90")).count() == 0
    assert whiten(df.where("vec_id = 1")).count() == 0
    # Shorter vectors end in zeros; repeated rows and null ids stay; large entries keep exact sums.
    mixed = [(1, [1e15, 2.0]), (1, [1e15, 2.0]), (None, [0.5]), (4, [])]
    found = whiten(spark.createDataFrame(mixed, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == sorted((i, c) for i in (0, 1, 1, 4) for c in {r.component for r in found})
    assert {r.deviation for r in found} == {None}
