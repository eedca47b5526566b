"""Exact polynomials against plain definitions, and whitened vectors against a floating-point solver."""

import numpy as np
import pytest

from tessera.llm import whitening


def by_numpy(vectors):
    grid = np.floor(64 * np.array(vectors, float)) + 1_000_000
    different = np.unique(grid, axis=0)
    centred = different - different.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / len(different))
    return grid, different, values[::-1], components[:, ::-1]


def test_characteristic_polynomial_and_roots(spark):
    rng = np.random.default_rng(3)
    half = rng.integers(-9, 9, (5, 3)).astype(object)
    matrix = half @ half.T * 10 ** 20  # rank 3, beyond 64 bits
    poly = whitening.characteristic_polynomial(spark, matrix)
    power, trace = np.eye(5, dtype=int).astype(object), [0]
    for _ in range(5):
        power = power @ matrix
        trace.append(int(np.trace(power)))
    want = [1]  # sums of powers give the coefficients from the highest down
    for k in range(1, 6):
        want.append(-sum(want[k - i] * trace[i] for i in range(1, k + 1)) // k)
    assert poly == want[::-1]
    roots = whitening.largest_roots(poly, 5, int(np.trace(matrix)) + 1)
    assert np.allclose([float(r) for r in roots], np.linalg.eigvalsh(matrix.astype(float))[::-1][:3])
    assert whitening.largest_roots([-8, 12, -6, 1], 2, 100) == [2, 2]  # (x - 2) ** 3


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    base = (rng.normal(size=(200, 6)) * [9, 3, 1, 0.2, 0.2, 0]).tolist()
    base[1] = base[0]
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e300] * 6]
    rows = [(i, v, 1) for i, v in enumerate(base + odd)] + [(None, base[0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(4)
    model = whitening.fit(table.select("embedding"))
    got = whitening.whiten(table, model).toPandas()
    grid, different, values, components = by_numpy(base)
    assert model.n == len(different) == 199 and len(model.values) == 5 and model.identity_error < 1e-9
    assert np.allclose(model.values, values[:5], rtol=1e-9)
    assert len(got) == 5 * 201 and sorted(set(got.component)) == [1, 2, 3, 4, 5]
    white = (grid - different.mean(0)) @ components[:, :5] / np.sqrt(values[:5])
    mine = got[got.vec_id.notna()].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(mine), np.abs(white), atol=1e-6)
    away = [sum((199 * int(x) - int(s)) ** 2 for x, s in zip(v, different.sum(0))) for v in grid]
    assert got[got.component == 1].dropna().sort_values("vec_id").deviation.tolist() == away


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_components(spark, scratch, vectors):
    spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert whitening.whiten_embeddings(spark, scratch).count() == 0


def test_equal_eigenvalues_have_components_at_right_angles(spark):
    corners = [(float(a), float(b), float(c)) for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    model = whitening.fit(spark.createDataFrame([(list(c),) for c in corners], "v array<double>"))
    assert np.allclose(model.values, 64 ** 2) and model.identity_error < 1e-12
