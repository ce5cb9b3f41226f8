"""Locating the input tables.

A *tables folder* holds one Parquet table per input, named ``<name>.parquet``
(``business_lines``, ``review_lines``, ``review_texts``, ``lexicon_lines``,
``pos_dictionary_lines``, ``fetch_manifest``, ``remote_objects``). Raw text
files can be used instead through :func:`read_lines`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table from a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (a file, folder or glob) as ``source_file, line_no, value``.

    Lines end at LF, CR or CRLF; ``.gz``, ``.bz2`` and ``.deflate`` files are
    decompressed by suffix. Large files are split across tasks and numbered
    without moving lines: each split's lines are counted (one small row per
    split), the counts of earlier splits of the same file give the split's
    first line number, and each line adds its position within the split. Bytes
    that are no valid UTF-8 become replacement characters.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.make_valid_utf8("value").alias("value"),
    )
    blocks = rows.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "source_file", "_block", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    # One small row per split, of which Spark's driver keeps a record anyway.
    numbered = rows.join(F.broadcast(blocks), ["source_file", "_block"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("long")
    return numbered.select("source_file", line_no.alias("line_no"), "value")
