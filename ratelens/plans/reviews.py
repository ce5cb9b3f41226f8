"""Review jobs: rankings, the current review table and per-business statistics.

``review_lines`` rows are raw feed lines (``value``) with their storage columns
``source_file``, ``line_no``, ``written_at`` and ``landed_at``. The feed's
counting rules keep every 4-field line (header and re-sent lines included); the
*current* review table keeps the latest landed version of each review id.

Aggregations per business combine partially inside each task, so one business
holding a large share of the feed never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.rating import is_star
from ratelens.functions.time import seconds_between, utc_date, utc_month
from ratelens.operators.ranking import top_k
from ratelens.plans.sql_parts import REVIEW_FIELDS_SQL
from ratelens.sources.reviews import is_header, parse_reviews
from ratelens.sources.tables import read_table

LATE_AFTER_SECONDS = 7 * 24 * 3600


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines")


def parse_reviews_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_reviews(_lines(spark, tables_dir))


PARSE_REVIEWS_SQL = f"""
WITH {REVIEW_FIELDS_SQL}
SELECT source_file, line_no, written_at, landed_at, review_id, user_id, business_id, rating, rating_text FROM review"""


# ---------------------------------------------------------------- every kept feed line counts


def mean_rating_by_business(lines: DataFrame) -> DataFrame:
    """Per business id: kept 4-field lines and their mean rating (junk ratings are 0.0)."""
    return parse_reviews(lines).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")
    )


def mean_rating_by_business_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_rating_by_business(_lines(spark, tables_dir))


MEAN_RATING_BY_BUSINESS_SQL = f"""
WITH {REVIEW_FIELDS_SQL}
SELECT business_id, count(*) AS n, sum(rating) / count(*) AS avg_rating FROM review GROUP BY business_id"""


def top_rated(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest mean ratings, NaN above +Infinity, ties by business id."""
    means = mean_rating_by_business(lines).select("business_id", "avg_rating")
    return top_k(means, [F.col("avg_rating").desc(), F.col("business_id").asc()], k)


def top_rated_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated(_lines(spark, tables_dir))


def bottom_rated(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest mean ratings, -Infinity first and NaN last, ties by business id."""
    means = mean_rating_by_business(lines).select("business_id", "avg_rating")
    return top_k(means, [F.col("avg_rating").asc(), F.col("business_id").asc()], k)


def bottom_rated_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bottom_rated(_lines(spark, tables_dir))


_MEANS_SQL = f"""
WITH {REVIEW_FIELDS_SQL},
m AS (SELECT business_id, sum(rating) / count(*) AS avg_rating FROM review GROUP BY business_id)"""

TOP_RATED_SQL = (
    _MEANS_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY isnan(avg_rating) DESC, avg_rating DESC, business_id) AS INTEGER) AS rank,
       business_id, avg_rating
FROM m ORDER BY isnan(avg_rating) DESC, avg_rating DESC, business_id LIMIT 10"""
)

BOTTOM_RATED_SQL = (
    _MEANS_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY isnan(avg_rating), avg_rating, business_id) AS INTEGER) AS rank,
       business_id, avg_rating
FROM m ORDER BY isnan(avg_rating), avg_rating, business_id LIMIT 10"""
)


# ---------------------------------------------------------------- current reviews


def review_versions(lines: DataFrame) -> DataFrame:
    """Parsed review rows eligible for the current table (no header, non-empty id)."""
    return parse_reviews(lines).where((F.col("review_id") != "") & ~is_header())


# Columns a current review row can carry besides its id and times.
REVIEW_PAYLOAD = ("user_id", "business_id", "rating", "rating_text", "written_at")


def reduce_reviews(versions: DataFrame, payload: tuple[str, ...] = REVIEW_PAYLOAD) -> DataFrame:
    """Latest version per review id by (landed_at, source_file, line_no), with its version count.

    Exact copies of a line (same source_file and line_no) collapse into one
    version first; the versions are then reduced per review id. ``payload`` names the columns to carry: callers that need only
    a few keep the shuffled rows narrow.
    """
    # Rows sharing (source_file, line_no) are copies, so a hash distinct collapses them.
    # Both steps group by review, so dealing the rows out by it once serves both.
    rows = versions.select("review_id", "source_file", "line_no", "landed_at", *payload)
    one_per_line = rows.repartition("review_id").distinct()
    latest = F.max(F.struct("landed_at", "source_file", "line_no", *payload)).alias("_c")
    agg = one_per_line.groupBy("review_id").agg(latest, F.count(F.lit(1)).alias("n_versions"))
    return agg.select(
        "review_id",
        *[F.col(f"_c.{c}").alias(c) for c in payload],
        F.col("_c.landed_at").alias("updated_at"),
        "n_versions",
    )


def review_upsert(lines: DataFrame) -> DataFrame:
    """One current row per review id: the latest landed version wins; repeated rows change nothing."""
    return reduce_reviews(review_versions(lines))


def review_upsert_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_upsert(_lines(spark, tables_dir))


REVIEW_UPSERT_SQL = f"""
WITH {REVIEW_FIELDS_SQL},
v AS (
  SELECT * FROM review WHERE review_id <> ''
    AND NOT (review_id = 'review_id' AND user_id = 'user_id' AND business_id = 'business_id' AND rating_text = 'stars')
),
nv AS (SELECT review_id, count(*) AS n_versions FROM (SELECT DISTINCT review_id, source_file, line_no FROM v) GROUP BY review_id),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn FROM v
  ) WHERE rn = 1
)
SELECT cur.review_id, user_id, business_id, rating, rating_text, written_at, landed_at AS updated_at, n_versions
FROM cur JOIN nv USING (review_id)"""

# Current reviews with a whole-star rating, as reference SQL for the jobs built on them.
STAR_REVIEWS_SQL = (
    "WITH "
    + REVIEW_FIELDS_SQL.strip()
    + """,
v AS (
  SELECT * FROM review WHERE review_id <> ''
    AND NOT (review_id = 'review_id' AND user_id = 'user_id' AND business_id = 'business_id' AND rating_text = 'stars')
),
review_current AS (
  SELECT review_id, user_id, business_id, rating, rating_text, written_at, landed_at AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn FROM v
  ) WHERE rn = 1
),
star_review AS (SELECT * FROM review_current WHERE rating IN (1.0, 2.0, 3.0, 4.0, 5.0))"""
)


def current_reviews(lines: DataFrame, payload: tuple[str, ...] = REVIEW_PAYLOAD) -> DataFrame:
    """Current reviews whose rating is exactly 1, 2, 3, 4 or 5, carrying ``payload`` (rating included)."""
    cols = payload if "rating" in payload else (*payload, "rating")
    return reduce_reviews(review_versions(lines), cols).where(is_star("rating"))


def business_review_stats(lines: DataFrame) -> DataFrame:
    """Per business id over current star reviews: ``n_reviews``, ``rating_sum``, ``avg_rating``."""
    return current_reviews(lines, ("business_id", "rating")).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("avg_rating"),
    )


# ---------------------------------------------------------------- statistics of current reviews


def rating_distribution(lines: DataFrame) -> DataFrame:
    """Per business: number of current reviews at each star value and their total."""
    stars = [F.count_if(F.col("rating") == float(s)).alias(f"n{s}") for s in range(1, 6)]
    return current_reviews(lines, ("business_id", "rating")).groupBy("business_id").agg(*stars, F.count(F.lit(1)).alias("n_reviews"))


def rating_distribution_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_distribution(_lines(spark, tables_dir))


RATING_DISTRIBUTION_SQL = (
    STAR_REVIEWS_SQL
    + """
SELECT business_id, count(*) FILTER (WHERE rating = 1) AS n1, count(*) FILTER (WHERE rating = 2) AS n2,
       count(*) FILTER (WHERE rating = 3) AS n3, count(*) FILTER (WHERE rating = 4) AS n4,
       count(*) FILTER (WHERE rating = 5) AS n5, count(*) AS n_reviews
FROM star_review GROUP BY business_id"""
)


def reviewer_stats(lines: DataFrame) -> DataFrame:
    """Per user: current reviews, distinct businesses, mean rating, first and last written time."""
    return current_reviews(lines, ("user_id", "business_id", "rating", "written_at")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("rating").alias("avg_rating"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


def reviewer_stats_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_stats(_lines(spark, tables_dir))


REVIEWER_STATS_SQL = (
    STAR_REVIEWS_SQL
    + """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, avg(rating) AS avg_rating,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM star_review GROUP BY user_id"""
)


def monthly_mean_rating(lines: DataFrame) -> DataFrame:
    """Per business and UTC month of writing: number and mean of current reviews."""
    rows = current_reviews(lines, ("business_id", "rating", "written_at")).where(F.col("written_at").isNotNull())
    return rows.groupBy("business_id", utc_month("written_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating")
    )


def monthly_mean_rating_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_mean_rating(_lines(spark, tables_dir))


MONTHLY_MEAN_RATING_SQL = (
    STAR_REVIEWS_SQL
    + """
SELECT business_id, CAST(date_trunc('month', timezone('UTC', written_at)) AS DATE) AS month,
       count(*) AS n_reviews, avg(rating) AS avg_rating
FROM star_review WHERE written_at IS NOT NULL GROUP BY 1, 2"""
)


def rolling_mean_rating(lines: DataFrame, days: int = 30) -> DataFrame:
    """Per business and day with reviews: count and mean over the trailing ``days`` days.

    Reviews are first reduced to one row per business and day, so the window
    per business runs over at most one row per calendar day.
    """
    daily = (
        current_reviews(lines, ("business_id", "rating", "written_at"))
        .where(F.col("written_at").isNotNull())
        .groupBy("business_id", utc_date("written_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    w = Window.partitionBy("business_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "business_id",
        "day",
        F.sum("n").over(w).alias("n_30d"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("avg_30d"),
    )


def rolling_mean_rating_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_mean_rating(_lines(spark, tables_dir))


ROLLING_MEAN_RATING_SQL = (
    STAR_REVIEWS_SQL
    + """,
d AS (
  SELECT business_id, CAST(timezone('UTC', written_at) AS DATE) AS day, count(*) AS n, sum(rating) AS s
  FROM star_review WHERE written_at IS NOT NULL GROUP BY 1, 2
)
SELECT a.business_id, a.day, sum(b.n) AS n_30d, sum(b.s) / sum(b.n) AS avg_30d
FROM d a JOIN d b ON a.business_id = b.business_id AND b.day BETWEEN a.day - INTERVAL 29 DAY AND a.day
GROUP BY a.business_id, a.day"""
)


def first_last_review(lines: DataFrame) -> DataFrame:
    """Per business: number of current reviews, first and last written time, first review id."""
    written = F.when(F.col("written_at").isNotNull(), F.struct("written_at", "review_id"))
    agg = current_reviews(lines, ("business_id", "rating", "written_at")).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.min(written).alias("_first"),
    )
    return agg.select(
        "business_id", "n_reviews", "first_written", "last_written", F.col("_first.review_id").alias("first_review_id")
    )


def first_last_review_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_last_review(_lines(spark, tables_dir))


FIRST_LAST_REVIEW_SQL = (
    STAR_REVIEWS_SQL
    + """
SELECT business_id, count(*) AS n_reviews, min(written_at) AS first_written, max(written_at) AS last_written,
       arg_min(review_id, (written_at, review_id)) FILTER (WHERE written_at IS NOT NULL) AS first_review_id
FROM star_review GROUP BY business_id"""
)


def review_arrival_lag(lines: DataFrame) -> DataFrame:
    """Per UTC landing day: distinct feed lines, lines without a written time, late lines, largest lag."""
    one = lines.groupBy("source_file", "line_no").agg(F.first("landed_at").alias("landed_at"), F.first("written_at").alias("written_at"))
    lag = seconds_between("landed_at", "written_at")
    rows = one.select(utc_date("landed_at").alias("day"), F.col("written_at"), lag.alias("lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("written_at").isNull()).alias("n_no_time"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("n_late"),
        F.max("lag").alias("max_lag_seconds"),
    )


def review_arrival_lag_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_arrival_lag(_lines(spark, tables_dir))


REVIEW_ARRIVAL_LAG_SQL = """
WITH one AS (SELECT DISTINCT source_file, line_no, landed_at, written_at FROM review_lines),
r AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, written_at,
         CAST(floor((epoch_us(landed_at) - epoch_us(written_at)) / 1000000.0) AS BIGINT) AS lag
  FROM one
)
SELECT day, count(*) AS n_lines, count(*) FILTER (WHERE written_at IS NULL) AS n_no_time,
       count(*) FILTER (WHERE lag > 604800) AS n_late, max(lag) AS max_lag_seconds
FROM r GROUP BY day"""


def top_rated_min_reviews(lines: DataFrame, min_reviews: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` best mean ratings among businesses with at least ``min_reviews`` current reviews."""
    stats = business_review_stats(lines).where(F.col("n_reviews") >= min_reviews)
    return top_k(
        stats.select("business_id", "n_reviews", "avg_rating"),
        [F.col("avg_rating").desc(), F.col("business_id").asc()],
        k,
    )


def top_rated_min_reviews_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_min_reviews(_lines(spark, tables_dir))


TOP_RATED_MIN_REVIEWS_SQL = (
    STAR_REVIEWS_SQL
    + """,
s AS (SELECT business_id, count(*) AS n_reviews, avg(rating) AS avg_rating FROM star_review GROUP BY business_id HAVING count(*) >= 10)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, business_id) AS INTEGER) AS rank, business_id, n_reviews, avg_rating
FROM s ORDER BY avg_rating DESC, business_id LIMIT 10"""
)


# ---------------------------------------------------------------- sketches


def approx_distinct_reviewers(lines: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per business: estimate of distinct users and the exact line count.

    The sketch of a business with few reviewers stays small; a full one has
    ``2 ** log_buckets`` buckets and a standard error of about 1%.
    """
    return parse_reviews(lines).groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).alias("reviewers_est"), F.count(F.lit(1)).alias("n_lines")
    )


def approx_distinct_reviewers_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_reviewers(_lines(spark, tables_dir))


def approx_median_rating(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per business: exact count and an approximate median of finite current ratings.

    The estimate is always one of the business's ratings; its rank error is at
    most ``n / accuracy``.
    """
    finite = reduce_reviews(review_versions(lines), ("business_id", "rating")).where(
        ~F.isnan("rating") & (F.abs("rating") != float("inf"))
    )
    return finite.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.percentile_approx("rating", 0.5, accuracy).alias("median_est")
    )


def approx_median_rating_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_rating(_lines(spark, tables_dir))


def apply_review_file(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Merge one landed feed file (or any set of lines) into the stored review table.

    The stored table keeps each review's current line and the set of its
    version keys (source_file, line_no), so replaying a file changes nothing
    and files may arrive in any order. Returns the review-table view of the
    new committed version.
    """
    from ratelens.operators.stored import read_stored, write_stored
    from ratelens.streaming.reviews import merge_review_lines, review_table_view

    merged = merge_review_lines(read_stored(spark, table_dir), lines)
    return review_table_view(spark.read.parquet(write_stored(merged, table_dir)))


def review_burst_days(lines: DataFrame, ratio: float = 3.0, min_reviews: int = 5, days: int = 30) -> DataFrame:
    """Days on which a business received far more current reviews than usual.

    Current star reviews are counted per business and UTC day of writing. A
    day is a burst when it has at least ``min_reviews`` reviews and at least
    ``ratio`` times the business's mean daily count over the previous ``days``
    days (days without reviews count as zero). Reviews are first reduced to
    one row per business and day, so the window per business runs over at
    most one row per calendar day.
    """
    daily = (
        current_reviews(lines, ("business_id", "rating", "written_at"))
        .where(F.col("written_at").isNotNull())
        .groupBy("business_id", utc_date("written_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    w = Window.partitionBy("business_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    prior = F.coalesce(F.sum("n_reviews").over(w), F.lit(0)) / F.lit(float(days))
    scored = daily.select("business_id", "day", "n_reviews", prior.alias("trailing_daily_mean"))
    burst = (F.col("n_reviews") >= min_reviews) & (F.col("n_reviews") >= F.lit(ratio) * F.col("trailing_daily_mean"))
    return scored.where(burst)


def review_burst_days_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_burst_days(_lines(spark, tables_dir))


REVIEW_BURST_DAYS_SQL = (
    STAR_REVIEWS_SQL
    + """,
d AS (
  SELECT business_id, CAST(timezone('UTC', written_at) AS DATE) AS day, count(*) AS n_reviews
  FROM star_review WHERE written_at IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT a.business_id, a.day, a.n_reviews, coalesce(sum(b.n_reviews), 0) / 30.0 AS trailing_daily_mean
  FROM d a LEFT JOIN d b ON a.business_id = b.business_id AND b.day BETWEEN a.day - INTERVAL 30 DAY AND a.day - INTERVAL 1 DAY
  GROUP BY a.business_id, a.day, a.n_reviews
)
SELECT business_id, day, n_reviews, trailing_daily_mean FROM s
WHERE n_reviews >= 5 AND n_reviews >= 3.0 * trailing_daily_mean"""
)


def reviewer_rating_bias(lines: DataFrame, min_reviews: int = 1) -> DataFrame:
    """Per user: how far their ratings sit from the mean rating of each business they reviewed.

    Over current star reviews, ``bias`` is the mean of (rating - the
    business's mean rating); ``n_reviews`` counts the user's reviews. Business
    means are one row per business; Spark picks the join by their size and
    splits skewed partitions of a shuffle join, so a business holding a large share of the reviews
    does not land in one task.
    """
    from ratelens.operators.workspace import ensure_checkpoint_dir

    # Both the business means and the per-user step read these rows: save them once.
    ensure_checkpoint_dir(lines.sparkSession)
    rows = current_reviews(lines, ("user_id", "business_id", "rating")).checkpoint(eager=True)
    means = rows.groupBy("business_id").agg(F.avg("rating").alias("business_mean"))
    joined = rows.join(means, "business_id")
    out = joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.col("rating") - F.col("business_mean")).alias("bias"),
    )
    return out.where(F.col("n_reviews") >= min_reviews)


def reviewer_rating_bias_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_rating_bias(_lines(spark, tables_dir))


REVIEWER_RATING_BIAS_SQL = (
    STAR_REVIEWS_SQL
    + """,
m AS (SELECT business_id, avg(rating) AS business_mean FROM star_review GROUP BY business_id)
SELECT user_id, count(*) AS n_reviews, avg(rating - business_mean) AS bias
FROM star_review JOIN m USING (business_id) GROUP BY user_id"""
)


def reviewer_retention(lines: DataFrame) -> DataFrame:
    """Of the users who wrote their first review in a month, how many write again in each later month.

    Over current star reviews with a written time, by UTC month. Each user is reduced to their
    distinct months, inside each task first, so a user with very many reviews is as small as any other.
    """
    written = current_reviews(lines, ("user_id", "rating", "written_at")).where(F.col("written_at").isNotNull())
    months = written.groupBy("user_id").agg(F.collect_set(utc_month("written_at")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    # All users of a cohort are active in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention")
    )


def reviewer_retention_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_retention(_lines(spark, tables_dir))


REVIEWER_RETENTION_SQL = (
    STAR_REVIEWS_SQL
    + """,
m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', written_at)) AS DATE) AS month
  FROM star_review WHERE written_at IS NOT NULL
),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS n_active, count(*) / cohort_size AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""
)
