"""The per-batch stored table: compaction, replays and batch order."""

import os

from pyspark.sql import functions as F

from ratelens.streaming.mergelog import MergeLog


def _sum(rows):
    return rows.groupBy("k").agg(F.sum("n").cast("long").alias("n"))


def test_compaction_and_replay_keep_the_total(spark, tmp_folder):
    log = MergeLog(spark, os.path.join(tmp_folder, "t"), _sum, compact_every=2)
    for b in range(5):
        log.add(spark.createDataFrame([("a", b + 1), ("b", 1)], "k string, n long"), b)
    # A replayed batch changes nothing.
    log.add(spark.createDataFrame([("a", 100)], "k string, n long"), 3)
    got = {r.k: r.n for r in log.read().collect()}
    assert got == {"a": 15, "b": 5}
    assert {r.k: r.n for r in log.read(upto=1).collect()} == {"a": 3, "b": 2}
    assert os.path.isdir(os.path.join(tmp_folder, "t", "base"))


def test_empty_log_reads_none(spark, tmp_folder):
    assert MergeLog(spark, os.path.join(tmp_folder, "e"), _sum).read() is None
