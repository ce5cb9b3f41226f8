"""Text reports: rankings and totals rendered as tab-separated lines.

Each ``*_report_lines`` job returns an ordering key and the ``line``; the
``write_*`` functions and :func:`write_lines` write them as a text folder in
that order and refuse a folder that already exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.render import shortest_decimal
from ratelens.operators.workspace import ship_library
from ratelens.plans import listings, reviews, text
from ratelens.sources.lexicon import lexicon_from_texts
from ratelens.sources.tables import read_table


def write_lines(lines: DataFrame, path: str, order: list[str | Column]) -> None:
    """Write the ``line`` column as text files in ``order``; fails if ``path`` exists.

    The sort range-partitions the lines, so part files are in order and no
    single task holds the whole report.
    """
    lines.orderBy(*order).select("line").write.mode("errorifexists").text(path)


def double_text(col: str | Column) -> Column:
    """A double as the shortest decimal that reads back to it, with at least one digit
    after the point ('4.5', '5.0'), or 'NaN', 'Infinity', '-Infinity'."""
    return shortest_decimal(col)


def count_lines(counts: DataFrame, key: str, value: str = "n") -> DataFrame:
    """``key<TAB>value`` lines, keyed by ``key`` for ordering."""
    return counts.select(key, F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("line"))


def rating_report_lines(lines: DataFrame, which: str = "top", k: int = 10) -> DataFrame:
    """``business_id<TAB>avg_rating`` per rank of the top (or bottom) ``k`` mean ratings."""
    ship_library(lines.sparkSession)
    ranked = reviews.top_rated(lines, k) if which == "top" else reviews.bottom_rated(lines, k)
    return ranked.select("rank", F.concat_ws("\t", "business_id", double_text("avg_rating")).alias("line"))


def rating_report_lines_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_report_lines(read_table(spark, tables_dir, "review_lines"))


def sentiment_report_lines(texts: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """``Total count of <label> words:<TAB>n`` for each label with matches."""
    totals = text.sentiment_totals(texts, lexicon_lines)
    line = F.concat(F.lit("Total count of "), F.col("label"), F.lit(" words:\t"), F.col("n").cast("string"))
    return totals.select("label", line.alias("line"))


def sentiment_report_lines_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_report_lines(
        read_table(spark, tables_dir, "review_texts"), read_table(spark, tables_dir, "lexicon_lines")
    )


SENTIMENT_REPORT_LINES_SQL = (
    "WITH s AS (" + text.SENTIMENT_TOTALS_SQL.strip() + ")\n"
    "SELECT label, 'Total count of ' || label || ' words:' || chr(9) || CAST(n AS VARCHAR) AS line FROM s"
)


def pos_report_lines(texts: DataFrame, dictionary_lines: DataFrame) -> DataFrame:
    """``Length:L<TAB>{Total Count: t ={Palindromes: p ={Class=n, ...}}}`` per word length.

    Classes appear in alphabetical order (the histogram map is built sorted).
    """
    prof = text.pos_profile(texts, dictionary_lines)
    entries = F.array_join(
        F.transform(
            F.array_sort(F.map_entries("pos_counts")),
            lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string")),
        ),
        ", ",
    )
    line = F.concat(
        F.lit("Length:"),
        F.col("length").cast("string"),
        F.lit("\t{Total Count: "),
        F.col("total").cast("string"),
        F.lit(" ={Palindromes: "),
        F.col("palindromes").cast("string"),
        F.lit(" ={"),
        entries,
        F.lit("}}}"),
    )
    return prof.select("length", line.alias("line"))


def pos_report_lines_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos_report_lines(
        read_table(spark, tables_dir, "review_texts"), read_table(spark, tables_dir, "pos_dictionary_lines")
    )


POS_REPORT_LINES_SQL = (
    text.POS_PROFILE_SQL.split("SELECT CAST(length AS INTEGER) AS length")[0]
    + """SELECT CAST(length AS INTEGER) AS length,
       'Length:' || CAST(length AS VARCHAR) || chr(9) || '{Total Count: ' || CAST(sum(n) AS VARCHAR)
       || ' ={Palindromes: ' || CAST(sum(p) AS VARCHAR) || ' ={'
       || string_agg(pos || '=' || CAST(n AS VARCHAR), ', ' ORDER BY pos) || '}}}' AS line
FROM c GROUP BY length"""
)


# ---------------------------------------------------------------- jobs: input location in, report folder out


def _lines_from(spark: SparkSession, path: str) -> DataFrame:
    """Line table from a Parquet table (``.parquet``) or from raw text files."""
    from ratelens.sources.tables import read_lines

    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else read_lines(spark, path)


def write_count_by_address(spark: SparkSession, business_path: str, out: str, contains: str = "Palo Alto") -> None:
    counts = listings.count_by_address(_lines_from(spark, business_path), contains)
    write_lines(count_lines(counts, "address"), out, ["address"])


def write_find_businesses(spark: SparkSession, business_path: str, out: str, place: str = "NY", category: str = "Restaurants") -> None:
    found = listings.find_businesses(_lines_from(spark, business_path), place, category)
    write_lines(count_lines(found, "business_id", "address"), out, ["business_id"])


def write_top_address_segments(spark: SparkSession, business_path: str, out: str, k: int = 10) -> None:
    top = listings.top_address_segments(_lines_from(spark, business_path), k)
    write_lines(top.select("rank", F.concat_ws("\t", "segment", F.col("n").cast("string")).alias("line")), out, ["rank"])


def write_rating_report(spark: SparkSession, review_path: str, out: str, which: str = "top", k: int = 10) -> None:
    write_lines(rating_report_lines(_lines_from(spark, review_path), which, k), out, ["rank"])


def _texts_from(spark: SparkSession, path: str) -> DataFrame:
    return _lines_from(spark, path).withColumnsRenamed({"value": "text"})


def _lexicon_from(spark: SparkSession, path: str) -> DataFrame:
    """Opinion words from a Parquet table or from two text files, ``POSITIVE,NEGATIVE``."""
    if "," in path:
        return lexicon_from_texts(spark, dict(zip(("positive", "negative"), path.split(","), strict=True)))
    return spark.read.parquet(path)


def write_sentiment_report(spark: SparkSession, texts_path: str, lexicon_path: str, out: str) -> None:
    report = sentiment_report_lines(_texts_from(spark, texts_path), _lexicon_from(spark, lexicon_path))
    write_lines(report, out, [F.col("label").desc()])


def write_pos_report(spark: SparkSession, texts_path: str, dictionary_path: str, out: str) -> None:
    report = pos_report_lines(_texts_from(spark, texts_path), _lines_from(spark, dictionary_path))
    write_lines(report, out, ["length"])


def write_ingested_profile(
    spark: SparkSession, manifest_path: str, objects_path: str, lexicon_path: str, dictionary_path: str, root: str, out: str
) -> None:
    """Ingest all requests under ``root`` and write the word counts of every file as a Parquet table."""
    from ratelens.plans.ingest import ingested_text_profile

    words = _lexicon_from(spark, lexicon_path), _lines_from(spark, dictionary_path)
    ingested_text_profile(spark.read.parquet(manifest_path), spark.read.parquet(objects_path), *words, root).write.parquet(out)
