"""Graph jobs against plain Python computations on the same small tables."""

import os

import numpy as np

from ratelens.functions.address import normalize_address
from ratelens.operators.graph import connected_components, random_walk_scores
from ratelens.plans import graphs, reviews
from ratelens.sources.listings import used_listing_rows


def test_address_clusters_match_union_find(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "business_lines.parquet"))
    got = {r.business_id: (r.cluster_id, r.cluster_size) for r in graphs.address_clusters(lines).collect()}
    links = (
        used_listing_rows(lines).where("address <> ''").select("business_id", normalize_address("address").alias("a")).collect()
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links:
        a, b = find(("b", r.business_id)), find(("a", r.a))
        if a != b:
            parent[a] = b
    groups = {}
    for r in links:
        groups.setdefault(find(("b", r.business_id)), set()).add(r.business_id)
    expected = {b: (min(g), len(g)) for g in groups.values() for b in g}
    assert got == expected


def test_long_chains_form_one_component(spark):
    import random

    ids = list(range(1000))
    shuffled = random.Random(5).sample(ids, len(ids))
    for chain in (ids[::-1], shuffled):
        links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(5000, 5000), (None, 3)], "left long, right long")
        got = {r.node: r.label for r in connected_components(links).collect()}
        assert got == {**{i: 0 for i in ids}, 5000: 5000}


def test_review_graph_rank_solves_the_equation(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    got = {r.business_id: (r.degree, r.score) for r in graphs.review_graph_rank(lines).collect()}
    pairs = reviews.current_reviews(lines).select("user_id", "business_id").distinct().collect()
    users = sorted({p.user_id for p in pairs})
    shops = sorted({p.business_id for p in pairs})
    index = {("u", u): i for i, u in enumerate(users)}
    index.update({("b", b): len(users) + i for i, b in enumerate(shops)})
    n = len(index)
    m = np.zeros((n, n))
    for p in pairs:
        m[index[("u", p.user_id)], index[("b", p.business_id)]] = 1
        m[index[("b", p.business_id)], index[("u", p.user_id)]] = 1
    deg = m.sum(axis=1)
    # s = 0.15/N + 0.85 * M D^-1 s, solved directly.
    s = np.linalg.solve(np.eye(n) - 0.85 * m / deg[None, :], np.full(n, 0.15 / n))
    for b in shops:
        d, score = got[b]
        assert d == deg[index[("b", b)]]
        assert abs(score - s[index[("b", b)]]) < 1e-10


def test_random_walk_sends_no_side_to_every_task(spark, capsys):
    """Neither side is broadcast, since that would gather all its scores in Spark's driver in every round."""
    edges = spark.createDataFrame([(f"u{i}", f"b{i * j % 7}") for i in range(40) for j in (1, 2, 3)], "left string, right string")
    scores = random_walk_scores(edges)
    assert abs(sum(r["score"] for r in scores.collect()) - 1) < 1e-10
    capsys.readouterr()
    scores.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
