"""Approximate jobs stay within their stated error against exact answers."""

import os

from pyspark.sql import functions as F

from ratelens.plans import reviews, text


def test_distinct_reviewers_within_bound(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "review_lines.parquet"))
    est = reviews.approx_distinct_reviewers(lines)
    exact = reviews.parse_reviews(lines).groupBy("business_id").agg(F.count_distinct("user_id").alias("exact"))
    bad = est.join(exact, "business_id").where(
        F.abs(F.col("reviewers_est") - F.col("exact")) > F.greatest(F.lit(2.0), 0.05 * F.col("exact"))
    )
    assert bad.count() == 0


def test_median_within_rank_error(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "review_lines.parquet"))
    est = {r.business_id: (r.n_reviews, r.median_est) for r in reviews.approx_median_rating(lines).collect()}
    cur = reviews.review_upsert(lines).where(~F.isnan("rating") & (F.abs("rating") != float("inf")))
    ratings = {}
    for r in cur.select("business_id", "rating").collect():
        ratings.setdefault(r.business_id, []).append(r.rating)
    for b, values in ratings.items():
        n, m = est[b]
        assert n == len(values) and m in values
        assert sum(v < m for v in values) <= n / 2 + 0.01 * n
        assert sum(v > m for v in values) <= n / 2 + 0.01 * n


def test_top_words_and_vocabulary(spark, data_dir):
    texts = spark.read.parquet(os.path.join(data_dir, "sf0.01", "review_texts.parquet"))
    exact = {r.token: r.n for r in text.word_counts(texts).collect()}
    total = sum(exact.values())
    top = {r.token: r.n_est for r in text.approx_top_words(texts).collect()}
    assert len(top) == min(100, len(exact))
    for token, n in top.items():
        assert abs(n - exact[token]) <= 0.001 * total
    c100 = sorted(exact.values(), reverse=True)[99]
    assert all(t in top for t, n in exact.items() if n > c100 + 0.002 * total)
    from ratelens.functions.text import utf16_length

    est = {r.length: r.distinct_est for r in text.approx_vocabulary_size(texts).collect()}
    by_len = {r.length: r.n for r in text.word_counts(texts).select(utf16_length("token").alias("length")).groupBy("length").agg(F.count("*").alias("n")).collect()}
    by_len[None] = len(exact)
    assert set(est) == set(by_len)
    for k, n in by_len.items():
        assert abs(est[k] - n) <= max(2, 0.03 * n)
