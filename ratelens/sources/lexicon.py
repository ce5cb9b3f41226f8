"""Opinion word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_lexicon(lexicon_lines: DataFrame) -> DataFrame:
    """Distinct ``word, label`` pairs; the word is the line verbatim.

    No trimming, case folding or comment handling: a trailing carriage return
    stays part of the word (and then never matches a token). A word in both
    lists has two rows.
    """
    return lexicon_lines.select(F.col("value").alias("word"), F.col("list_name").alias("label")).distinct()


def lexicon_from_texts(spark, paths_by_label: dict[str, str]) -> DataFrame:
    """Build ``lexicon_lines`` (list_name, line_no, value) from one text file per label."""
    from ratelens.sources.tables import read_lines

    frames = [
        read_lines(spark, path).select(F.lit(label).alias("list_name"), F.col("line_no").cast("int"), F.col("value"))
        for label, path in sorted(paths_by_label.items())
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def label_flags(lexicon: DataFrame) -> DataFrame:
    """One row per word with ``is_positive`` and ``is_negative`` as 0/1 longs."""
    return lexicon.groupBy("word").agg(
        F.max(F.when(F.col("label") == "positive", 1).otherwise(0)).cast("long").alias("is_positive"),
        F.max(F.when(F.col("label") == "negative", 1).otherwise(0)).cast("long").alias("is_negative"),
    )
