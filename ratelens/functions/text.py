"""Tokens, word lengths and palindromes.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed. Vertical tab and no-break space are ordinary
characters, and case and punctuation are kept, so ``good,`` and ``Good`` are
different tokens from ``good``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.fields import as_col

# The five separator characters: space, tab, line feed, carriage return, form feed.
SEPARATORS = "[ \\t\\n\\r\\f]+"


def token_array(col: str | Column) -> Column:
    """ARRAY<STRING> of the tokens of a text column (no empty strings)."""
    return F.filter(F.split(as_col(col), SEPARATORS, -1), lambda t: t != F.lit(""))


def token_count(col: str | Column) -> Column:
    return F.size(token_array(col))


def utf16_length(col: str | Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2.

    ASCII text (as many bytes as characters) takes a fast path; only other
    text is encoded to count its units.
    """
    c = as_col(col)
    encoded = (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")
    return F.when(F.octet_length(c) == F.length(c), F.length(c)).otherwise(encoded)


def is_palindrome(col: str | Column) -> Column:
    """Equal to its own code-point reversal, case-sensitively."""
    c = as_col(col)
    return c == F.reverse(c)


def line_count(col: str | Column) -> Column:
    """Lines in a text where lines end at LF, CR or CRLF and a final unterminated line counts."""
    c = as_col(col)
    terminators = F.size(F.split(c, "\\r\\n|\\r|\\n", -1)) - 1
    ends_open = ~(c.endswith("\n") | c.endswith("\r")) & (F.length(c) > 0)
    return (terminators + F.when(ends_open, 1).otherwise(0)).cast("long")


# Anything that is not a letter, mark, digit, '+' or '-' separates normalised terms.
TERM_SEPARATORS = "[^\\p{L}\\p{M}\\p{N}+\\-]+"


def normalized_terms(col: str | Column) -> Column:
    """Lower-cased terms with surrounding punctuation removed, for learning features.

    ``Good,`` and ``good`` become the same term; ``a+`` and ``top-notch`` keep
    their ``+`` and ``-``.
    """
    parts = F.split(F.lower(as_col(col)), TERM_SEPARATORS, -1)
    return F.filter(parts, lambda t: F.length(t) >= 2)
