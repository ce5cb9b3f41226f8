"""Flag reviews with mostly negative words while reviews and their texts still arrive.

A review's text is what arrives within a day of the review line, before or after it.
Both feeds are joined as streams over that span. Once no more text can belong to a
line, the line is judged, written if it is negative, and forgotten together with its text.
"""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import token_array
from ratelens.operators.workspace import scratch_dir
from ratelens.plans.reviews import review_versions
from ratelens.plans.sql_parts import LEXICON_SQL, REVIEW_FIELDS_SQL
from ratelens.sources.lexicon import read_lexicon
from ratelens.sources.tables import read_table, table_path
from ratelens.streaming.runner import stream_table

SPAN = "24 hours"
# How far the files of a feed may be out of order.
DELAY = "1 hour"
LINE = ("source_file", "line_no", "landed_at", "review_id", "business_id", "rating")
END_OF_FEED = datetime(9000, 1, 1, tzinfo=timezone.utc)


def count_in(tokens: Column, words: list[str]) -> Column:
    """How many of the tokens are among the words; Spark keeps a long list as a hash set."""
    return F.size(F.filter(tokens, lambda token: token.isin(words))) if words else F.lit(0)


def opinions(text_feed: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """Every text line with its number of positive and negative words, and ``heard_at`` for its time."""
    words: dict[str, list[str]] = {"positive": [], "negative": []}
    for row in read_lexicon(lexicon_lines).collect():
        words[row["label"]].append(row["word"])
    tokens = F.coalesce(token_array("text"), F.array())
    return text_feed.select(
        F.col("review_id").alias("about"), F.col("line_no").alias("text_line"), F.col("landed_at").alias("heard_at"),
        count_in(tokens, words["positive"]).alias("positive"), count_in(tokens, words["negative"]).alias("negative"),
    )


def negative_reviews(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Review lines whose text has more negative than positive words, with both counts.

    ``lines`` has the columns of ``LINE`` and ``texts`` those of :func:`opinions`, as tables or as streams with
    watermarks. Repeated rows count once. Where a text line arrived more than once within the span,
    its last wording counts.
    """
    span = F.expr(f"INTERVAL {SPAN}")
    near = F.col("heard_at").between(F.col("landed_at") - span, F.col("landed_at") + span)
    pairs = lines.join(texts, (F.col("about") == F.col("review_id")) & near)
    # Only one column may carry the stream's time from here on, so the other becomes a number.
    heard = F.struct("text_line", F.unix_micros("heard_at").alias("at"), "positive", "negative")
    heard_of = pairs.select(*LINE, heard.alias("heard")).groupBy(*LINE).agg(F.collect_set("heard").alias("heard"))
    last = F.filter("heard", lambda t: ~F.exists("heard", lambda o: (o["text_line"] == t["text_line"]) & (o["at"] > t["at"])))

    def total(name: str) -> Column:
        return F.aggregate("last", F.lit(0).cast("long"), lambda n, t: n + t[name]).alias(f"n_{name}")

    judged = heard_of.withColumn("last", last).select(*LINE, total("positive"), total("negative"))
    return judged.where(F.col("n_negative") > F.col("n_positive"))


def run_negative_reviews(
    spark: SparkSession,
    feed_path: str,
    text_feed_path: str,
    lexicon_lines: DataFrame,
    state_dir: str,
    max_files: int | None = None,
    ended: bool = False,
) -> DataFrame:
    """Run (or resume) the stream over what has arrived, and return all flags so far.

    Lines that can still get text wait for the next run. With ``ended``, nothing more will arrive: a last
    row in both feeds moves their time on, so every line is judged. Without ``max_files`` it comes in one
    batch with the files that are left, so that the stored rows are gone through once less.
    """
    marks = posixpath.join(state_dir, "ends")
    # The id keeps Spark from dropping the row as one without partner before it sees the time.
    mark = "landed_at timestamp, review_id string"
    spark.createDataFrame([], mark).write.mode("ignore").parquet(marks)
    if max_files and not spark.read.schema(mark).parquet(marks).isEmpty():
        # An earlier run stopped after it had written the last row: files in later batches would be too late.
        max_files = None
    lines, texts = stream_table(spark, feed_path, max_files=max_files), stream_table(spark, text_feed_path, max_files=max_files)

    def with_end(feed: DataFrame) -> DataFrame:
        end = spark.readStream.schema(mark).parquet(marks)
        return feed.unionByName(end, allowMissingColumns=True).withWatermark("landed_at", DELAY)

    found = negative_reviews(
        with_end(review_versions(lines).select(*LINE)), opinions(with_end(texts), lexicon_lines)
    )
    flags = posixpath.join(state_dir, "flags")

    def run() -> None:
        # Spark's file sink writes the rows of each batch once, also if the batch is repeated.
        writer = found.writeStream.format("parquet").option("path", flags).option("checkpointLocation", posixpath.join(state_dir, "checkpoint"))
        writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()

    if max_files or not ended:
        run()
    if ended:
        spark.createDataFrame([(END_OF_FEED, "")], mark).write.mode("append").parquet(marks)
        run()
    return spark.read.schema(found.schema).parquet(flags)


def streaming_negative_reviews_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = table_path(tables_dir, "review_lines"), table_path(tables_dir, "review_text_feed")
    lexicon_lines = read_table(spark, tables_dir, "lexicon_lines")
    return run_negative_reviews(spark, *feeds, lexicon_lines, scratch_dir(spark, "negative-reviews"), ended=True)


STREAMING_NEGATIVE_REVIEWS_SQL = rf"""
WITH {REVIEW_FIELDS_SQL}, {LEXICON_SQL},
line AS (
  SELECT DISTINCT source_file, line_no, landed_at, review_id, business_id, rating FROM review WHERE review_id <> ''
    AND NOT (review_id = 'review_id' AND user_id = 'user_id' AND business_id = 'business_id' AND rating_text = 'stars')
),
heard AS (
  SELECT l.source_file, l.line_no, t.text, t.line_no AS text_line,
         row_number() OVER (PARTITION BY l.source_file, l.line_no, t.line_no ORDER BY t.landed_at DESC) AS k
  FROM line l JOIN review_text_feed t ON l.review_id = t.review_id
    AND t.landed_at BETWEEN l.landed_at - INTERVAL 24 HOUR AND l.landed_at + INTERVAL 24 HOUR
),
token AS (
  SELECT source_file, line_no, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM heard WHERE k = 1
),
counted AS (
  SELECT source_file, line_no, count(*) FILTER (WHERE label = 'positive') AS n_positive,
         count(*) FILTER (WHERE label = 'negative') AS n_negative
  FROM token JOIN lexicon ON token.token = lexicon.word GROUP BY source_file, line_no
)
SELECT source_file, line_no, landed_at, review_id, business_id, rating, n_positive, n_negative
FROM counted JOIN line USING (source_file, line_no) WHERE n_negative > n_positive"""
