"""Vector links and exact product search against brute force on made-up vectors."""

import numpy as np
import pytest

from ratelens.llm import top_products, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, key string, n long"


def _rows(spark):
    rng = np.random.default_rng(1)
    groups = np.repeat(rng.normal(size=(20, 16)), 15, axis=0)
    vectors = np.concatenate([groups + rng.normal(scale=0.12, size=groups.shape), groups[:20], rng.normal(size=(100, 16))])
    rows = [(i, v.astype(np.float32).tolist(), 0, "k", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_links_equal_brute_force(spark):
    rows, df = _rows(spark)
    got = {r.vec_id: r for r in vector_links.link_vectors(df).collect()}
    good = [(i, vector_links.unit(v)) for i, e, *_ in rows[:420] if (v := vector_links.usable(e)) is not None]
    unit = np.stack([v for _, v in good])
    near = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        label = np.where(near, label[None], len(unit)).min(axis=1)
    for i, _ in good:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, label[i], label[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1000, 1007))
    assert vector_links.link_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 8, 64])
def test_no_link_is_lost_between_lists(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(4000, size))
    vectors[2000:] = vectors[:2000] + rng.normal(scale=0.3, size=(2000, size))
    df = spark.createDataFrame([(i - 100, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    while (smaller := np.where(near, label[None], len(unit)).min(axis=1)).tolist() != label.tolist():
        label = smaller
    got = sorted(vector_links.link_vectors(df).collect())
    assert [(r.vec_id, r.n_links, r.component_id) for r in got] == [
        (i - 100, n - 1, c - 100) for i, (n, c) in enumerate(zip(near.sum(1).tolist(), label.tolist()))
    ]


def test_products_equal_brute_force(spark):
    rows, df = _rows(spark)
    got = {}
    for r in sorted(top_products.top_products(df).collect(), key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    good = [(i, v) for i, e, *_ in rows if (v := top_products.scaled(e)) is not None and len(v) == 16]
    for q, query in good:
        if q % 50 == 0:
            scores = sorted((-int(v @ query), i) for i, v in good if i != q)[:5]
            assert got[q] == [(i, -s) for s, i in scores]
    assert top_products.top_products(df.limit(0)).count() == 0
