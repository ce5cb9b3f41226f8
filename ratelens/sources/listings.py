"""Parsing listing lines ``business_id^address^categories``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.fields import field, split_fields

ENVELOPE = ("source_file", "line_no", "loaded_at")


def parse_businesses(lines: DataFrame) -> DataFrame:
    """One typed row per listing line, repeated rows and malformed lines included.

    Fields are split on every ``^`` after dropping trailing ``^``; the first
    three pieces are ``business_id``, ``address`` and ``categories`` (null when
    missing) and ``n_fields`` counts the pieces (an empty line has one). The
    storage columns ``source_file``, ``line_no`` and ``loaded_at`` are kept when
    present.
    """
    f = split_fields("value", "^")
    keep = [c for c in ENVELOPE if c in lines.columns]
    return lines.select(*keep, f.alias("_f")).select(
        *keep,
        field(F.col("_f"), 0).alias("business_id"),
        field(F.col("_f"), 1).alias("address"),
        field(F.col("_f"), 2).alias("categories"),
        F.size("_f").alias("n_fields"),
    )


def well_formed(businesses: DataFrame, exact: int | None = None, at_least: int = 3) -> DataFrame:
    """Listing rows with exactly ``exact`` fields, or with at least ``at_least``."""
    if exact is not None:
        return businesses.where(F.col("n_fields") == exact)
    return businesses.where(F.col("n_fields") >= at_least)


def listing_rows(lines: DataFrame, exact: int | None = None) -> DataFrame:
    """Parsed listing lines with 3 or more fields (or exactly ``exact``)."""
    return well_formed(parse_businesses(lines), exact=exact)


def used_listing_rows(lines: DataFrame) -> DataFrame:
    """Listing lines with 3 or more fields and a non-empty business id."""
    return listing_rows(lines).where(F.col("business_id") != "")
