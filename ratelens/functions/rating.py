"""Reading a star rating the way the feed's consumers always have.

The rating field is trimmed of leading and trailing characters up to U+0020 and
read as a decimal number: optional sign, digits with an optional fraction and
exponent, and an optional final ``f``/``F``/``d``/``D``; or ``NaN``/``Infinity``
with an optional sign. Any other text scores 0.0 and still counts. Hexadecimal
floats, ``inf``, ``4,0`` and ``1_0`` are therefore 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.fields import as_col

# Characters U+0000..U+0020 at either end (what a Java-style trim removes).
CONTROL_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# A decimal number, NaN or Infinity, with the optional type suffix on numbers.
DECIMAL_NUMBER = r"\A[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)\z"
# The five whole-star values that count as a proper review rating.
STAR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)


def trim_control(col: str | Column) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.regexp_replace(as_col(col), CONTROL_TRIM, "")


def is_decimal_number(trimmed: Column) -> Column:
    return trimmed.rlike(DECIMAL_NUMBER)


def parse_rating(col: str | Column) -> Column:
    """DOUBLE rating; 0.0 for text that is not a decimal number, NaN or Infinity."""
    t = trim_control(col)
    number = F.regexp_replace(t, r"[fFdD]\z", "").try_cast("double")
    return F.when(is_decimal_number(t), F.coalesce(number, F.lit(0.0))).otherwise(F.lit(0.0))


def is_star(rating: str | Column) -> Column:
    """True when the rating is exactly one of the five star values."""
    return as_col(rating).isin(*STAR_VALUES)
