"""Pieces of a listing address and category list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.fields import as_col, split_fields

# ", " + two capital letters + " " + five digits at the very end.
STATE_PATTERN = r", ([A-Z]{2}) [0-9]{5}\z"
# A space and exactly five digits at the very end.
ZIP_PATTERN = r" ([0-9]{5})\z"


def address_segment(col: str | Column, index: int = 1) -> Column:
    """The ``index``-th comma-separated piece (0-based) after dropping trailing commas, untrimmed."""
    return F.get(split_fields(col, ","), index)


def state_code(col: str | Column) -> Column:
    """Two-letter state before the ZIP code at the end of the address, or null."""
    c = as_col(col)
    return F.when(c.rlike(STATE_PATTERN), F.regexp_extract(c, STATE_PATTERN, 1))


def zip_code(col: str | Column) -> Column:
    """Five-digit ZIP code at the end of the address, or null."""
    c = as_col(col)
    return F.when(c.rlike(ZIP_PATTERN), F.regexp_extract(c, ZIP_PATTERN, 1))


def category_array(col: str | Column) -> Column:
    """Categories of a ``List(a, b)`` field split on ', ', non-empty; null if not that shape."""
    c = as_col(col)
    body = c.substr(F.lit(6), F.length(c) - F.lit(6))
    pieces = F.split(body, ", ", -1)
    ok = c.startswith("List(") & c.endswith(")") & (F.length(c) >= 6)
    return F.when(ok, F.filter(pieces, lambda p: p != F.lit("")))


def normalize_address(col: str | Column) -> Column:
    """Runs of white space (no-break space included) become one space; trimmed; lower case."""
    collapsed = F.regexp_replace(as_col(col), "[\\s\\x0B\\u00A0]+", " ")
    return F.lower(F.btrim(collapsed, F.lit(" ")))
