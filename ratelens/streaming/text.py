"""Streaming sentiment totals over arriving review text lines."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.workspace import scratch_dir
from ratelens.plans.text import SENTIMENT_TOTALS_SQL, sentiment_matches
from ratelens.sources.lexicon import read_lexicon
from ratelens.sources.tables import read_table, table_path
from ratelens.streaming.mergelog import MergeLog
from ratelens.streaming.runner import run_to_end, stream_table

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_sentiment_totals(
    spark: SparkSession, texts_path: str, lexicon_lines: DataFrame, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Run (or resume) running positive/negative totals; return the stored totals.

    Text lines carry no arrival time, so repeated (review_id, line_no) rows are
    removed with a keyed dedupe whose state lives in the RocksDB state store,
    which spills to local disk and checkpoints incrementally.
    """
    lexicon = read_lexicon(lexicon_lines).cache()
    totals = MergeLog(
        spark, posixpath.join(state_dir, "totals"), lambda rows: rows.groupBy("label").agg(F.sum("n").cast("long").alias("n"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        totals.add(sentiment_matches(batch, lexicon).groupBy("label").agg(F.count(F.lit(1)).alias("n")), batch_id)

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        texts = stream_table(spark, texts_path, max_files=max_files).dropDuplicates(["review_id", "line_no"])
        run_to_end(texts, on_batch, posixpath.join(state_dir, "checkpoint"))
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    stored = totals.read()
    if stored is None:
        return spark.createDataFrame([], "label string, n long")
    return stored.where(F.col("n") > 0).select("label", "n")


def streaming_sentiment_totals_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sentiment_totals(
        spark,
        table_path(tables_dir, "review_texts"),
        read_table(spark, tables_dir, "lexicon_lines"),
        scratch_dir(spark, "sentiment-stream"),
    )


# Text rows are unique by (review_id, line_no), so the totals equal the batch job's.
STREAMING_SENTIMENT_TOTALS_SQL = SENTIMENT_TOTALS_SQL
