"""Parsing review feed lines ``review_id^user_id^business_id^stars``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.fields import field, split_fields
from ratelens.functions.rating import parse_rating

ENVELOPE = ("source_file", "line_no", "written_at", "landed_at")
# The header line some feed files start with.
HEADER = "review_id^user_id^business_id^stars"


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Typed review rows for lines with exactly four fields (a header line is data).

    ``rating`` follows :func:`ratelens.functions.rating.parse_rating`: anything
    that is not a decimal number, NaN or Infinity scores 0.0 and still counts.
    ``rating_text`` is the fourth field as written.
    """
    f = split_fields("value", "^")
    keep = [c for c in ENVELOPE if c in lines.columns]
    parsed = lines.select(*keep, f.alias("_f")).where(F.size("_f") == 4)
    return parsed.select(
        *keep,
        field(F.col("_f"), 0).alias("review_id"),
        field(F.col("_f"), 1).alias("user_id"),
        field(F.col("_f"), 2).alias("business_id"),
        parse_rating(field(F.col("_f"), 3)).alias("rating"),
        field(F.col("_f"), 3).alias("rating_text"),
    )


def is_header(review_id: str = "review_id") -> F.Column:
    """True for the parsed header line."""
    return (
        (F.col(review_id) == "review_id")
        & (F.col("user_id") == "user_id")
        & (F.col("business_id") == "business_id")
        & (F.col("rating_text") == "stars")
    )

