"""The part-of-speech dictionary ``word\\tags``.

Each line is split on ``\\`` after dropping trailing backslashes; lines with
fewer than two pieces are skipped. For a word on several lines the largest
``line_no`` wins, before tags are checked. The first tag character picks one
of eight classes; other first characters have no class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.fields import field, split_fields

# First tag character -> part-of-speech class (case-sensitive).
TAG_CLASSES = {
    "N": "Noun",
    "h": "Noun",
    "V": "Verb",
    "t": "Verb",
    "i": "Verb",
    "A": "Adjective",
    "v": "Adverb",
    "C": "Conjunction",
    "P": "Preposition",
    "!": "Interjection",
    "r": "Pronoun",
}


def tag_class(tags: str | Column) -> Column:
    """Class of the first tag character, or null."""
    c = F.col(tags) if isinstance(tags, str) else tags
    mapping = F.create_map(*[F.lit(x) for kv in TAG_CLASSES.items() for x in kv])
    return F.try_element_at(mapping, c.substr(1, 1))


def dictionary_entries(dictionary_lines: DataFrame) -> DataFrame:
    """Every used line: ``word, tags, line_no``."""
    f = split_fields("value", "\\")
    return (
        dictionary_lines.select("line_no", f.alias("_f"))
        .where(F.size("_f") >= 2)
        .select(field(F.col("_f"), 0).alias("word"), field(F.col("_f"), 1).alias("tags"), F.col("line_no").cast("int"))
    )


def read_pos_dictionary(dictionary_lines: DataFrame) -> DataFrame:
    """One row per word: ``word, tags, line_no, pos`` from its last used line."""
    latest = dictionary_entries(dictionary_lines).groupBy("word").agg(
        F.max_by(F.struct("tags", "line_no"), "line_no").alias("_w")
    )
    return latest.select("word", "_w.tags", "_w.line_no", tag_class("_w.tags").alias("pos"))


def dictionary_lines_from_text(spark, path: str) -> DataFrame:
    """``line_no, value`` from dictionary text files (LF, CR or CRLF line ends)."""
    from ratelens.sources.tables import read_lines

    return read_lines(spark, path).select(F.col("line_no").cast("int").alias("line_no"), "value")
