"""Flags of negative reviews: as the reference SQL says, and the same with restarts between files."""

import os

from pyspark.sql import functions as F

from ratelens.sources.tables import read_table
from ratelens.streaming import alerts
from ratelens.testing.compare import assert_matches, same_rows


def test_flags_equal_reference_sql(spark, odd_dir):
    assert_matches(alerts.streaming_negative_reviews_in(spark, odd_dir), odd_dir, alerts.STREAMING_NEGATIVE_REVIEWS_SQL)


def test_restarts_lose_and_repeat_no_flag(spark, sf0001, tmp_folder):
    """Both feeds land in six files each, and the stream is stopped after each pair."""
    feeds = {name: read_table(spark, sf0001, name) for name in ("review_lines", "review_text_feed")}
    lexicon_lines = read_table(spark, sf0001, "lexicon_lines")
    cuts = [None, *feeds["review_lines"].select(F.percentile_approx(F.unix_micros("landed_at"), [0.2, 0.4, 0.6, 0.8])).first()[0], None]
    paths, state, before = {name: f"{tmp_folder}/{name}" for name in feeds}, f"{tmp_folder}/state", 0
    for low, high in zip(cuts, cuts[1:]):
        for name, feed in feeds.items():
            at = F.unix_micros("landed_at")
            part = feed.where((at >= low if low else F.lit(True)) & (at < high if high else F.lit(True)))
            part.coalesce(1).write.mode("append").parquet(paths[name])
        found = alerts.run_negative_reviews(spark, *paths.values(), lexicon_lines, state, ended=high is None)
        flagged = found.count()
        assert flagged >= before
        if before and high:
            assert found.agg(F.max(F.unix_micros("landed_at"))).first()[0] < high - 24 * 3600 * 10**6
        before = flagged
    whole = alerts.streaming_negative_reviews_in(spark, sf0001).collect()
    same, difference = same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in whole])
    assert same and whole, difference
    # What is left of both streams is the row that ended them.
    kept = spark.read.format("statestore").option("path", f"{state}/checkpoint")
    for side in ("left", "right"):
        assert kept.option("operatorId", 1).option("joinSide", side).load().count() <= 1


def test_the_last_row_comes_with_the_files_that_are_left(spark, sf0001, tmp_folder):
    """One batch reads everything and one more judges all lines, unless the files of a batch are limited."""
    whole = alerts.streaming_negative_reviews_in(spark, sf0001).collect()
    lexicon_lines, paths = read_table(spark, sf0001, "lexicon_lines"), []
    for name in ("review_lines", "review_text_feed"):
        paths.append(f"{tmp_folder}/{name}")
        read_table(spark, sf0001, name).repartitionByRange(3, "landed_at").write.parquet(paths[-1])
    for state, max_files in ((f"{tmp_folder}/at-once", None), (f"{tmp_folder}/limited", 3)):
        found = alerts.run_negative_reviews(spark, *paths, lexicon_lines, state, max_files=max_files, ended=True).collect()
        same, difference = same_rows([tuple(r) for r in found], [tuple(r) for r in whole])
        assert same and whole, difference
    batches = [name for name in os.listdir(f"{tmp_folder}/at-once/checkpoint/commits") if name.isdigit()]
    assert len(batches) == 2


def test_a_run_stopped_after_the_last_row_was_written_loses_no_flag(spark, sf0001, tmp_folder):
    """The next run may limit the files of a batch, and still none comes too late."""
    whole = alerts.streaming_negative_reviews_in(spark, sf0001).collect()
    paths, state = [], f"{tmp_folder}/state"
    for name in ("review_lines", "review_text_feed"):
        paths.append(f"{tmp_folder}/{name}")
        read_table(spark, sf0001, name).repartitionByRange(3, "landed_at").write.parquet(paths[-1])
    last = spark.createDataFrame([(alerts.END_OF_FEED, "")], "landed_at timestamp, review_id string")
    last.write.parquet(f"{state}/ends")
    found = alerts.run_negative_reviews(spark, *paths, read_table(spark, sf0001, "lexicon_lines"), state, max_files=1, ended=True)
    same, difference = same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in whole])
    assert same and whole, difference
