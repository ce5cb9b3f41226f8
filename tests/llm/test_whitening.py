"""Exact principal axes and whitening against plain linear algebra, on vectors made up for the test."""

import numpy as np
import pytest

from ratelens.llm import whitening


def polynomial(matrix):
    primes = whitening.primes_for(matrix)
    return whitening.combine(primes, [whitening.polynomial_modulo(matrix, p) for p in primes])


def whole(rows):
    return np.array([[int(x) for x in row] for row in rows], dtype=object)


def test_polynomial_and_roots_are_exact():
    assert polynomial(whole([[2, 1], [1, 2]])) == [3, -4, 1]
    diagonal = whole(np.diag([5, 5, 0, 7, 10**20]))
    want = [1]
    for root in (5, 5, 0, 7, 10**20):
        want = [a - root * b for a, b in zip([0] + want, want + [0])]
    assert polynomial(diagonal) == want
    one = 1 << whitening.ROOT_BITS
    assert whitening.largest_roots(want, 5, 2 * 10**20) == [(10**20 * one, 1), (7 * one, 1), (5 * one, 2)]
    assert whitening.largest_roots(want, 1, 2 * 10**20) == [(10**20 * one, 1)]


def test_axes_of_nearly_equal_eigenvalues_are_told_apart():
    # The eigenvalues 10^18 - 1 and 10^18 + 1 look the same to doubles.
    near = whole([[10**18, 1, 0], [1, 10**18, 0], [0, 0, 3]])
    roots = whitening.largest_roots(polynomial(near), 3, 3 * 10**18)
    first, second, third = (whitening.null_axes(near, root, times)[0] for root, times in roots)
    half = np.sqrt(0.5)
    assert np.allclose(first, [half, half, 0], atol=1e-15)
    assert np.allclose(np.abs(second), [half, half, 0], atol=1e-15) and abs(first @ second) < 1e-15
    assert np.allclose(third, [0, 0, 1], atol=1e-15)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    made = rng.normal(size=(400, 40)) * np.linspace(0.2, 3, 40) @ rng.normal(size=(40, 40)) * 0.1
    made[100:200] = made[100]
    return made.astype(np.float32)


def test_whitened_vectors_equal_plain_linear_algebra(spark, vectors):
    rows = [(i, v.tolist(), "n", 1.0) for i, v in enumerate(vectors)]
    odd = [None, [], [None] + [1.0] * 39, [float("nan")] * 40, [float("inf")] * 40, [3e38] * 40]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(7, vectors[7].tolist(), "n", 1.0), (None, vectors[8].tolist(), "n", 1.0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, whitened double")
    got = whitening.whitened_components(df.repartition(5)).toPandas()
    assert len(got) == 402 * 32 and got["n"].eq(402).all()
    x = np.floor(np.concatenate([vectors, vectors[7:9]]).astype(float) * 64) + 1e6
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:32]
    want = (centred @ axes[:, order] / np.sqrt(values[order]))[:400]
    once = got[got["vec_id"].notna()].drop_duplicates(["vec_id", "component"])
    made = once.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(made * np.sign((made * want).sum(axis=0)), want, atol=1e-8)
    explained = got.groupby("component")["explained"].agg(["min", "max"])
    assert np.allclose(explained.T, values[order] / values.sum(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9
    whole_numbers = [[int(v) for v in row] for row in x]
    sums = [sum(c) for c in zip(*whole_numbers)]
    exact = {i: sum((402 * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(whole_numbers[:400])}
    assert dict(zip(once["vec_id"].astype(int), once["deviation"])) == exact


def test_tables_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<double>"
    equal = whitening.whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0])], schema)).collect()
    assert sorted((r["vec_id"], r["n"], r["deviation"], r["whitened"]) for r in equal) == [(1, 2, 0, []), (2, 2, 0, []), (3, 1, 0, [])]
    assert whitening.whitened_components(spark.createDataFrame([], schema)).count() == 0
    line = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 2.0])], schema)
    got = whitening.whitened_components(line).collect()
    assert [r["component"] for r in got] == [1, 1, 1] and all(abs(r["explained"] - 1) < 1e-12 for r in got)
