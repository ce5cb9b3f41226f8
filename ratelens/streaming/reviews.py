"""Streaming jobs over the review feed: running means, top ten, daily counts, upserts.

Files may come in any order and lines of any age count. Exact copies of a line
(same source_file and line_no, hence the same landed_at) count once: upserts
merge them, and the counting streams compare each batch with the stored keys of
the lines seen on its landing days.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.time import seconds_between, utc_date
from ratelens.operators.ranking import top_k
from ratelens.operators.stored import committed_attempts, new_attempt_path, read_stored, version_committed, write_stored
from ratelens.operators.workspace import scratch_dir
from ratelens.plans.reviews import LATE_AFTER_SECONDS, REVIEW_UPSERT_SQL, review_versions
from ratelens.plans.sql_parts import REVIEW_FIELDS_SQL
from ratelens.sources.reviews import HEADER, parse_reviews
from ratelens.sources.tables import table_path
from ratelens.streaming.mergelog import MergeLog
from ratelens.streaming.runner import run_to_end, stream_table


@contextmanager
def new_lines(batch: DataFrame, batch_id: int, seen_dir: str) -> Iterator[DataFrame]:
    """The lines of a batch that no earlier batch held, each once, whatever their age.

    The keys of the lines of every batch are stored under ``seen_dir``, sorted
    by landing day. Copies of a line share their landing time, so only the
    batch's own days are read. The lines are kept in memory or on disk while
    the batch is worked on.
    """
    spark = batch.sparkSession
    day = F.coalesce(utc_date("landed_at"), F.lit("1970-01-01").cast("date"))
    lines = batch.withColumn("_day", day).dropDuplicates(["source_file", "line_no"])
    earlier = [path for b, path in committed_attempts(seen_dir, "b=").items() if b < batch_id]
    if earlier:
        days = [r["_day"] for r in lines.select("_day").distinct().collect()]
        seen = spark.read.parquet(*earlier).where(F.col("_day").isin(days))
        lines = lines.join(seen.drop("_day"), ["source_file", "line_no"], "left_anti")
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if batch_id not in committed_attempts(seen_dir, "b="):
            keys = lines.select("source_file", "line_no", "_day").sortWithinPartitions("_day")
            keys.write.parquet(new_attempt_path(seen_dir, "b=", batch_id, 9))
        yield lines.select(*batch.columns)
    finally:
        lines.unpersist()


# ---------------------------------------------------------------- running means and top ten


def batch_means(batch: DataFrame) -> DataFrame:
    """Per-business ``n`` and ``rating_sum`` of one batch of feed lines."""
    return parse_reviews(batch).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")
    )


def sum_means(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_id").agg(F.sum("n").cast("long").alias("n"), F.sum("rating_sum").alias("rating_sum"))


def means_view(stored: DataFrame) -> DataFrame:
    return stored.select("business_id", "n", (F.col("rating_sum") / F.col("n")).alias("avg_rating"))


def run_review_means(
    spark: SparkSession, feed_path: str, state_dir: str, max_files: int | None = None, publish_top: int | None = None
) -> DataFrame:
    """Run (or resume) the running-means stream over ``feed_path``; return the stored result.

    With ``publish_top`` the current top ``k`` by mean rating is also written
    after every batch to ``state_dir/top``.
    """
    means = MergeLog(spark, posixpath.join(state_dir, "means"), sum_means)
    top_dir = posixpath.join(state_dir, "top")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with new_lines(batch, batch_id, posixpath.join(state_dir, "lines")) as lines:
            means.add(batch_means(lines), batch_id)
        if publish_top and not version_committed(top_dir, batch_id + 1):
            top = top_rated_of(means_view(means.read(upto=batch_id)), publish_top)
            write_stored(top, top_dir, version=batch_id + 1)

    run_to_end(stream_table(spark, feed_path, max_files=max_files), on_batch, posixpath.join(state_dir, "checkpoint"))
    return means_view(means.read())


def top_rated_of(means: DataFrame, k: int = 10) -> DataFrame:
    return top_k(means.select("business_id", "avg_rating"), [F.col("avg_rating").desc(), F.col("business_id").asc()], k)


def streaming_review_means_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_review_means(spark, table_path(tables_dir, "review_lines"), scratch_dir(spark, "review-means"))


def streaming_top_rated_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = scratch_dir(spark, "top-rated")
    run_review_means(spark, table_path(tables_dir, "review_lines"), state, publish_top=10)
    return read_stored(spark, posixpath.join(state, "top"))


# ---------------------------------------------------------------- daily counts with late lines


def is_late() -> Column:
    """True if a line landed more than seven days after it was written, to the microsecond."""
    return F.unix_micros("landed_at") - F.unix_micros("written_at") > LATE_AFTER_SECONDS * 1_000_000


def batch_daily(batch: DataFrame) -> DataFrame:
    """On-time lines of one batch counted per (business_id, day of writing)."""
    parsed = parse_reviews(batch.where(F.col("value") != HEADER)).where(F.col("written_at").isNotNull())
    on_time = parsed.where(~is_late())
    return on_time.groupBy("business_id", utc_date("written_at").alias("day")).agg(F.count(F.lit(1)).alias("n_lines"))


def sum_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_id", "day").agg(F.sum("n_lines").cast("long").alias("n_lines"))


def late_lines(batch: DataFrame) -> DataFrame:
    parsed = parse_reviews(batch.where(F.col("value") != HEADER)).where(F.col("written_at").isNotNull())
    lag = seconds_between("landed_at", "written_at")
    return parsed.where(is_late()).select(
        "source_file", "line_no", "review_id", "business_id", "written_at", "landed_at", lag.alias("lag_seconds")
    )


def run_daily_review_counts(
    spark: SparkSession, feed_path: str, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Run (or resume) the daily-count stream; late lines go to ``state_dir/late``.

    The stored table marks a day ``released`` once the newest arrival is more
    than seven days past the end of that day, when no on-time line for it can
    still arrive.
    """
    counts = MergeLog(spark, posixpath.join(state_dir, "daily"), sum_daily)
    late_dir = posixpath.join(state_dir, "late")
    progress_dir = posixpath.join(state_dir, "progress")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with new_lines(batch, batch_id, posixpath.join(state_dir, "lines")) as lines:
            if not version_committed(late_dir, batch_id + 1):
                write_stored(late_lines(lines), late_dir, version=batch_id + 1)
            counts.add(batch_daily(lines), batch_id)
            if not version_committed(progress_dir, batch_id + 1):
                prev = read_stored(spark, progress_dir)
                seen = lines.agg(F.max("landed_at").alias("newest"))
                if prev is not None:
                    seen = prev.unionByName(seen).agg(F.max("newest").alias("newest"))
                write_stored(seen, progress_dir, version=batch_id + 1)

    run_to_end(stream_table(spark, feed_path, max_files=max_files), on_batch, posixpath.join(state_dir, "checkpoint"))
    table = counts.read()
    newest = read_stored(spark, progress_dir).first()["newest"]
    horizon = utc_date(F.lit(newest).cast("timestamp"))
    released = F.date_add(F.col("day"), 8) <= horizon
    return table.select("business_id", "day", "n_lines", released.alias("released"))


def streaming_daily_review_counts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_daily_review_counts(spark, table_path(tables_dir, "review_lines"), scratch_dir(spark, "daily-counts"))
    return out.select("business_id", "day", "n_lines")


# ---------------------------------------------------------------- current review table


def review_candidates(lines: DataFrame) -> DataFrame:
    """Feed lines in the stored review-table shape, one version key each."""
    v = review_versions(lines)
    return v.select(
        "review_id",
        "user_id",
        "business_id",
        "rating",
        "rating_text",
        "written_at",
        F.col("landed_at").alias("updated_at"),
        "source_file",
        "line_no",
        F.array(F.struct("source_file", "line_no")).alias("version_keys"),
    )


def reduce_stored_reviews(candidates: DataFrame) -> DataFrame:
    """Latest version per review id; ``version_keys`` is the union of all seen (source_file, line_no)."""
    latest = F.max(
        F.struct("updated_at", "source_file", "line_no", "user_id", "business_id", "rating", "rating_text", "written_at")
    ).alias("_c")
    keys = F.array_sort(F.array_distinct(F.flatten(F.collect_list("version_keys")))).alias("version_keys")
    agg = candidates.groupBy("review_id").agg(latest, keys)
    return agg.select(
        "review_id",
        "_c.user_id",
        "_c.business_id",
        "_c.rating",
        "_c.rating_text",
        "_c.written_at",
        "_c.updated_at",
        "_c.source_file",
        "_c.line_no",
        "version_keys",
    )


def merge_review_lines(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge feed lines into a stored review table; replays and any file order give the same table."""
    cand = review_candidates(lines)
    if current is not None:
        cand = current.select(*cand.columns).unionByName(cand)
    return reduce_stored_reviews(cand)


def review_table_view(stored: DataFrame) -> DataFrame:
    return stored.select(
        "review_id",
        "user_id",
        "business_id",
        "rating",
        "rating_text",
        "written_at",
        "updated_at",
        F.size("version_keys").cast("long").alias("n_versions"),
    )


def run_review_upsert(spark: SparkSession, feed_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the stream that keeps the current review table; return its view."""
    table = MergeLog(spark, posixpath.join(state_dir, "reviews"), reduce_stored_reviews)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(reduce_stored_reviews(review_candidates(batch)), batch_id)

    run_to_end(stream_table(spark, feed_path, max_files=max_files), on_batch, posixpath.join(state_dir, "checkpoint"))
    return review_table_view(table.read())


def streaming_review_upsert_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_review_upsert(spark, table_path(tables_dir, "review_lines"), scratch_dir(spark, "review-upsert"))


# Reference SQL of the final stream results over the whole feed.
_DISTINCT_FEED_SQL = REVIEW_FIELDS_SQL.replace(
    "FROM review_lines", "FROM (SELECT DISTINCT ON (source_file, line_no) * FROM review_lines)"
)

STREAMING_REVIEW_MEANS_SQL = f"""
WITH {_DISTINCT_FEED_SQL}
SELECT business_id, count(*) AS n, sum(rating) / count(*) AS avg_rating FROM review GROUP BY business_id"""

STREAMING_TOP_RATED_SQL = f"""
WITH {_DISTINCT_FEED_SQL},
m AS (SELECT business_id, sum(rating) / count(*) AS avg_rating FROM review GROUP BY business_id)
SELECT CAST(row_number() OVER (ORDER BY isnan(avg_rating) DESC, avg_rating DESC, business_id) AS INTEGER) AS rank,
       business_id, avg_rating
FROM m ORDER BY isnan(avg_rating) DESC, avg_rating DESC, business_id LIMIT 10"""

STREAMING_DAILY_REVIEW_COUNTS_SQL = f"""
WITH {_DISTINCT_FEED_SQL}
SELECT business_id, CAST(timezone('UTC', written_at) AS DATE) AS day, count(*) AS n_lines
FROM review JOIN (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, value FROM review_lines) v
  USING (source_file, line_no)
WHERE written_at IS NOT NULL AND v.value <> 'review_id^user_id^business_id^stars'
  AND epoch_us(landed_at) - epoch_us(written_at) <= 604800000000
GROUP BY 1, 2"""

STREAMING_REVIEW_UPSERT_SQL = REVIEW_UPSERT_SQL
