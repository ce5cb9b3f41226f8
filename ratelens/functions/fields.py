"""Splitting delimited lines into fields.

Lines are split on every delimiter with no quoting and no trimming. Trailing
delimiters are dropped first, so ``a^b^^`` has two fields and an empty line has
one (empty) field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rstrip_char(col: str | Column, char: str) -> Column:
    """Remove every trailing ``char`` from a string column."""
    return F.rtrim(as_col(col), F.lit(char))


def split_fields(col: str | Column, sep: str) -> Column:
    """Array of fields: drop trailing ``sep`` characters, then split on every ``sep``."""
    return F.split(rstrip_char(col, sep), re.escape(sep), -1)


def field(arr: Column, index: int) -> Column:
    """The ``index``-th field (0-based), or null when the line is too short."""
    return F.get(arr, index)

