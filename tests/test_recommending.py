"""Recommendations: planted tastes are found, and every user gets ten new listings."""

import os
import random

from pyspark.sql import functions as F

from ratelens.plans import recommending
from ratelens.plans.listings import business_upsert
from ratelens.plans.reviews import current_reviews, review_upsert
from ratelens.sources.tables import read_table


def test_planted_tastes_decide(spark):
    """Made up: two kinds of users like opposite kinds of businesses; one user has reviewed nearly all of them."""
    rng = random.Random(2)
    pairs = []
    for u in range(120):
        for b in rng.sample(range(80), 25) if u else range(73):
            likes = u % 2 == b % 2
            pairs.append((f"u{u}", f"b{b}", float(min(5, max(1, (5 if likes else 1) + rng.choice([0, 0, 1, -1]))))))
    ratings = spark.createDataFrame(pairs, "user_id string, business_id string, rating double")
    listings = spark.createDataFrame([(f"b{b}", "x") for b in range(80)], "business_id string, address string")
    model = recommending.learn_tastes(ratings, listings)
    errors = model.errors.first()
    assert errors["rmse"] < 0.6 * errors["rmse_of_mean"]
    for length in (15, 200):  # short lists send many users to the second way
        got = {}
        for r in recommending.recommend(model, ratings.select("user_id", "business_id"), length=length).collect():
            got.setdefault(r["user_id"], {})[r["rank"]] = r["business_id"]
        assert set(got["u0"].values()) == {f"b{b}" for b in range(73, 80)}
        reviewed = {(u, b) for u, b, _ in pairs}
        liked = 0
        for u in range(1, 120):
            picks = got[f"u{u}"]
            assert sorted(picks) == list(range(1, 11)) and len(set(picks.values())) == 10
            assert not any((f"u{u}", b) in reviewed for b in picks.values())
            liked += sum(int(b[1:]) % 2 == u % 2 for b in picks.values())
        assert liked > (0.95 if length == 200 else 0.7) * 119 * 10


def test_rules_hold_on_odd_tables(spark, odd_dir):
    reviews, businesses = read_table(spark, odd_dir, "review_lines"), read_table(spark, odd_dir, "business_lines")
    got = recommending.recommend_businesses(reviews, businesses).cache()
    stars, listed = current_reviews(reviews), business_upsert(businesses)
    per_user = got.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.countDistinct("business_id").alias("ids"))
    assert per_user.where("n != 10 or last != 10 or ids != 10").isEmpty()
    assert per_user.count() == stars.select("user_id").distinct().count()
    assert got.join(listed, "business_id", "left_anti").isEmpty()
    assert got.join(review_upsert(reviews), ["user_id", "business_id"], "left_semi").isEmpty()
    assert got.where("predicted is null or predicted < 1 or predicted > 5").isEmpty()
    later = got.select("user_id", (F.col("rank") - 1).alias("rank"), F.col("predicted").alias("next"))
    assert got.join(later, ["user_id", "rank"]).where("next > predicted").isEmpty()
    means = stars.groupBy("business_id").agg(F.avg("rating").alias("mean"))
    assert got.join(means, "business_id").agg(F.avg("mean")).first()[0] > stars.agg(F.avg("rating")).first()[0]


def test_no_reviews(spark, odd_dir):
    none = read_table(spark, odd_dir, "review_lines").limit(0)
    assert recommending.recommend_businesses(none, read_table(spark, odd_dir, "business_lines")).count() == 0
