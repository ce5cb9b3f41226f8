"""Streaming jobs over feeds split into several files, stopped and restarted."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ratelens.plans import listings, reviews, text
from ratelens.streaming import listings as stream_listings
from ratelens.streaming import reviews as stream_reviews
from ratelens.streaming import text as stream_text
from ratelens.testing.compare import same_rows


def _same(a, b):
    ok, msg = same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert ok, msg


def _split_feed(spark, df, order_col, folder, parts=4):
    """Write the table as ``parts`` files in ``order_col`` order, oldest first."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for b in range(1, parts + 1):
        path = os.path.join(folder, f"part-{b:03d}")
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_folder(spark, df, order_col, tmp_folder, parts=4):
    staging = os.path.join(tmp_folder, "staging")
    feed = os.path.join(tmp_folder, "feed")
    os.makedirs(feed)
    for i, path in enumerate(_split_feed(spark, df, order_col, staging, parts)):
        name = [n for n in os.listdir(path) if n.endswith(".parquet")][0]
        os.link(os.path.join(path, name), os.path.join(feed, f"{i:03d}.parquet"))
        os.utime(os.path.join(feed, f"{i:03d}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))
    return feed


def test_review_means_across_batches_and_restart(spark, sf0001, tmp_folder):
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    # Add exact copies of some rows to the feed.
    lines = lines.unionByName(lines.where("line_no % 7 = 0"))
    feed = _feed_folder(spark, lines, "landed_at", tmp_folder)
    state = os.path.join(tmp_folder, "state")
    # First run takes two files, the restart picks up the rest from the checkpoint.
    partial = os.path.join(tmp_folder, "partial")
    os.makedirs(partial)
    for name in sorted(os.listdir(feed))[:2]:
        os.link(os.path.join(feed, name), os.path.join(partial, name))
    stream_reviews.run_review_means(spark, partial, state, max_files=1)
    for name in sorted(os.listdir(feed))[2:]:
        os.link(os.path.join(feed, name), os.path.join(partial, name))
    got = stream_reviews.run_review_means(spark, partial, state, max_files=1)
    expected = reviews.mean_rating_by_business(lines.dropDuplicates(["source_file", "line_no"]))
    _same(got, expected)


def test_review_upsert_stream_equals_batch(spark, sf0001, tmp_folder):
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    feed = _feed_folder(spark, lines, "landed_at", tmp_folder, parts=3)
    got = stream_reviews.run_review_upsert(spark, feed, os.path.join(tmp_folder, "state"), max_files=1)
    _same(got, reviews.review_upsert(lines))


def test_business_upsert_stream_equals_batch(spark, sf0001, tmp_folder):
    lines = spark.read.parquet(os.path.join(sf0001, "business_lines.parquet"))
    feed = _feed_folder(spark, lines, "loaded_at", tmp_folder, parts=3)
    got = stream_listings.run_business_upsert(spark, feed, os.path.join(tmp_folder, "state"), max_files=1)
    _same(got, listings.business_upsert(lines))


def test_sentiment_stream_counts_repeated_lines_once(spark, sf0001, tmp_folder):
    texts = spark.read.parquet(os.path.join(sf0001, "review_texts.parquet"))
    lexicon = spark.read.parquet(os.path.join(sf0001, "lexicon_lines.parquet"))
    feed = _feed_folder(spark, texts.unionByName(texts.where("line_no = 1")), "review_id", tmp_folder, parts=3)
    got = stream_text.run_sentiment_totals(spark, feed, lexicon, os.path.join(tmp_folder, "state"), max_files=1)
    _same(got, text.sentiment_totals(texts, lexicon))


def test_daily_counts_drop_late_lines(spark, sf0001, tmp_folder):
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    feed = _feed_folder(spark, lines, "landed_at", tmp_folder, parts=2)
    got = stream_reviews.run_daily_review_counts(spark, feed, os.path.join(tmp_folder, "state"), max_files=1)
    total = got.agg(F.sum("n_lines")).first()[0]
    distinct = lines.dropDuplicates(["source_file", "line_no"])
    parsed = reviews.parse_reviews(distinct.where("value <> 'review_id^user_id^business_id^stars'")).where(
        "written_at is not null"
    )
    on_time = parsed.where(F.unix_timestamp("landed_at") - F.unix_timestamp("written_at") <= 7 * 86400).count()
    assert total == on_time
    late = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(tmp_folder, "state", "late"))
    assert late.count() == parsed.count() - on_time


def test_review_streams_count_lines_of_any_age(spark, sf0001, tmp_folder):
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    # Newest lines first, one file per batch, with copies that come in other batches too.
    lines = lines.unionByName(lines.where("line_no % 5 = 0")).withColumn("_age", -F.unix_micros("landed_at"))
    feed = _feed_folder(spark, lines, "_age", tmp_folder, parts=4)
    lines = lines.drop("_age")
    once = lines.dropDuplicates(["source_file", "line_no"])
    state = os.path.join(tmp_folder, "means")
    _same(stream_reviews.run_review_means(spark, feed, state, max_files=1, publish_top=10), reviews.mean_rating_by_business(once))
    _same(stream_reviews.read_stored(spark, os.path.join(state, "top")), reviews.top_rated(once))
    upserted = stream_reviews.run_review_upsert(spark, feed, os.path.join(tmp_folder, "upsert"), max_files=1)
    _same(upserted, reviews.review_upsert(lines))
    daily = stream_reviews.run_daily_review_counts(spark, feed, os.path.join(tmp_folder, "daily"), max_files=1)
    _same(daily.drop("released"), stream_reviews.batch_daily(once))
