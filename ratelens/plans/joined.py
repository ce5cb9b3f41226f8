"""Jobs that join current listings with current reviews.

Reviews are reduced to one row per business before any join, so the join
inputs have one row per key on both sides; a business holding a large share of
the feed is already a single pre-aggregated row when it reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.address import address_segment, category_array, state_code
from ratelens.functions.time import utc_date
from ratelens.operators.ranking import top_k, top_k_per_group
from ratelens.operators.workspace import scratch_dir
from ratelens.plans.listings import BUSINESS_ADDRESS_HISTORY_SQL, business_address_history, business_upsert, find_businesses
from ratelens.plans.reviews import STAR_REVIEWS_SQL, business_review_stats, current_reviews, reduce_reviews, review_versions
from ratelens.plans.sql_parts import CURRENT_LISTING_SQL, LISTING_FIELDS_SQL, TOKENS_SQL
from ratelens.plans.text import tokens
from ratelens.sources.listings import listing_rows
from ratelens.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "business_lines"), read_table(spark, tables_dir, "review_lines")


_BOTH_SQL = STAR_REVIEWS_SQL + "," + LISTING_FIELDS_SQL + "," + CURRENT_LISTING_SQL


def orphan_reviews(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Business ids that current star reviews point to but no listing line names."""
    per_business = (
        current_reviews(review_lines, ("business_id", "rating")).groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    listed = listing_rows(business_lines).select("business_id").distinct()
    return per_business.join(listed, "business_id", "left_anti")


def orphan_reviews_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_reviews(*_tables(spark, tables_dir))


ORPHAN_REVIEWS_SQL = (
    _BOTH_SQL
    + """
SELECT business_id, count(*) AS n_reviews FROM star_review
WHERE business_id NOT IN (SELECT business_id FROM listing WHERE n_fields >= 3)
GROUP BY business_id"""
)


def businesses_without_reviews(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Current listings with no current star review."""
    reviewed = current_reviews(review_lines, ("business_id", "rating")).select("business_id").distinct()
    listings = business_upsert(business_lines).select("business_id", "address", "categories")
    return listings.join(reviewed, "business_id", "left_anti")


def businesses_without_reviews_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return businesses_without_reviews(*_tables(spark, tables_dir))


BUSINESSES_WITHOUT_REVIEWS_SQL = (
    _BOTH_SQL
    + """
SELECT business_id, address, categories FROM listing_current
WHERE business_id NOT IN (SELECT business_id FROM star_review)"""
)


def mean_rating_by_segment(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Per second address piece of current listings: reviewed businesses, reviews, mean rating."""
    listings = business_upsert(business_lines).select(
        "business_id", address_segment("address", 1).alias("segment")
    ).where(F.col("segment").isNotNull())
    joined = listings.join(business_review_stats(review_lines), "business_id")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.sum("n_reviews").alias("n_reviews"),
        (F.sum("rating_sum") / F.sum("n_reviews")).alias("avg_rating"),
    )


def mean_rating_by_segment_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_rating_by_segment(*_tables(spark, tables_dir))


MEAN_RATING_BY_SEGMENT_SQL = (
    _BOTH_SQL
    + """
SELECT segment, count(DISTINCT l.business_id) AS n_businesses, count(*) AS n_reviews, avg(rating) AS avg_rating
FROM (SELECT business_id, string_split(rtrim(address, ','), ',')[2] AS segment FROM listing_current) l
JOIN star_review r ON l.business_id = r.business_id
WHERE segment IS NOT NULL GROUP BY segment"""
)


def mean_rating_by_category(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Per category of current listings: reviewed businesses, reviews, mean rating."""
    listings = business_upsert(business_lines).select(
        "business_id", F.explode(F.array_distinct(category_array("categories"))).alias("category")
    )
    joined = listings.join(business_review_stats(review_lines), "business_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.sum("n_reviews").alias("n_reviews"),
        (F.sum("rating_sum") / F.sum("n_reviews")).alias("avg_rating"),
    )


def mean_rating_by_category_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_rating_by_category(*_tables(spark, tables_dir))


MEAN_RATING_BY_CATEGORY_SQL = (
    _BOTH_SQL
    + """,
cat AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, unnest(string_split(categories[6:-2], ', ')) AS category FROM listing_current
    WHERE starts_with(categories, 'List(') AND ends_with(categories, ')') AND length(categories) >= 6
  ) WHERE category <> ''
)
SELECT category, count(DISTINCT c.business_id) AS n_businesses, count(*) AS n_reviews, avg(rating) AS avg_rating
FROM cat c JOIN star_review r ON c.business_id = r.business_id GROUP BY category"""
)


def rank_within_state(business_lines: DataFrame, review_lines: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` current listings per state by mean rating, then review count, then id."""
    listings = business_upsert(business_lines).select("business_id", state_code("address").alias("state")).where(
        F.col("state").isNotNull()
    )
    joined = listings.join(business_review_stats(review_lines), "business_id")
    order = [F.col("avg_rating").desc(), F.col("n_reviews").desc(), F.col("business_id").asc()]
    ranked = top_k_per_group(joined, ["state"], order, k)
    return ranked.select("state", "rank", "business_id", "n_reviews", "avg_rating")


def rank_within_state_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_within_state(*_tables(spark, tables_dir))


RANK_WITHIN_STATE_SQL = (
    _BOTH_SQL
    + """,
s AS (SELECT business_id, count(*) AS n_reviews, avg(rating) AS avg_rating FROM star_review GROUP BY business_id),
l AS (
  SELECT business_id, regexp_extract(address, ', ([A-Z]{2}) [0-9]{5}$', 1) AS state FROM listing_current
  WHERE regexp_matches(address, ', [A-Z]{2} [0-9]{5}$')
),
r AS (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY avg_rating DESC, n_reviews DESC, l.business_id) AS INTEGER) AS rank,
         l.business_id, n_reviews, avg_rating
  FROM l JOIN s ON l.business_id = s.business_id
)
SELECT * FROM r WHERE rank <= 5"""
)


def top_rated_in_place(
    business_lines: DataFrame, review_lines: DataFrame, place: str = "NY", category: str = "Restaurants", k: int = 10
) -> DataFrame:
    """The ``k`` best-rated listings among those matching a place and a category."""
    listings = find_businesses(business_lines, place, category)
    joined = listings.join(business_review_stats(review_lines), "business_id")
    cols = joined.select("business_id", "address", "n_reviews", "avg_rating")
    return top_k(cols, [F.col("avg_rating").desc(), F.col("business_id").asc()], k)


def top_rated_in_place_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_in_place(*_tables(spark, tables_dir))


TOP_RATED_IN_PLACE_SQL = (
    _BOTH_SQL
    + """,
f AS (
  SELECT business_id, min(address) AS address FROM listing
  WHERE n_fields >= 3 AND contains(address, 'NY') AND contains(categories, 'Restaurants') GROUP BY business_id
),
s AS (SELECT business_id, count(*) AS n_reviews, avg(rating) AS avg_rating FROM star_review GROUP BY business_id)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, f.business_id) AS INTEGER) AS rank, f.business_id, address, n_reviews, avg_rating
FROM f JOIN s ON f.business_id = s.business_id ORDER BY avg_rating DESC, f.business_id LIMIT 10"""
)


def business_review_summary(
    business_lines: DataFrame, review_lines: DataFrame, texts: DataFrame, lexicon_lines: DataFrame
) -> DataFrame:
    """One row per current listing with its review and opinion-word figures, for a listing page.

    Every side is reduced to one row per business before the joins: rating
    statistics over current star reviews, and positive and negative word
    totals over the texts of its current reviews. Listings without reviews
    keep zeros and a null mean.
    """
    from ratelens.plans.text import sentiment_by_business

    listings = business_upsert(business_lines).select("business_id", "address", "categories")
    stats = business_review_stats(review_lines).select("business_id", "n_reviews", "avg_rating")
    words = sentiment_by_business(texts, review_lines, lexicon_lines).select(
        "business_id", F.col("n_reviews").alias("n_with_text"), "n_positive", "n_negative"
    )
    out = listings.join(stats, "business_id", "left").join(words, "business_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "business_id",
        "address",
        "categories",
        F.coalesce("n_reviews", zero).alias("n_reviews"),
        "avg_rating",
        F.coalesce("n_with_text", zero).alias("n_with_text"),
        F.coalesce("n_positive", zero).alias("n_positive"),
        F.coalesce("n_negative", zero).alias("n_negative"),
    )


def business_review_summary_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_review_summary(
        *_tables(spark, tables_dir),
        read_table(spark, tables_dir, "review_texts"),
        read_table(spark, tables_dir, "lexicon_lines"),
    )


def _business_review_summary_sql() -> str:
    from ratelens.plans.text import _REVIEW_SENTIMENT_SQL

    return (
        _BOTH_SQL
        + ",\n"
        + _REVIEW_SENTIMENT_SQL
        + """,
s AS (SELECT business_id, count(*) AS n_reviews, avg(rating) AS avg_rating FROM star_review GROUP BY business_id),
w AS (
  SELECT c.business_id, count(*) AS n_with_text, sum(n_positive) AS n_positive, sum(n_negative) AS n_negative
  FROM rs JOIN review_current c ON rs.review_id = c.review_id GROUP BY c.business_id
)
SELECT l.business_id, address, categories, coalesce(s.n_reviews, 0) AS n_reviews, s.avg_rating,
       coalesce(w.n_with_text, 0) AS n_with_text, CAST(coalesce(w.n_positive, 0) AS BIGINT) AS n_positive,
       CAST(coalesce(w.n_negative, 0) AS BIGINT) AS n_negative
FROM listing_current l LEFT JOIN s ON l.business_id = s.business_id LEFT JOIN w ON l.business_id = w.business_id"""
    )


# Per-listing summary as reference SQL.
BUSINESS_REVIEW_SUMMARY_SQL = _business_review_summary_sql()


def business_category_trends(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Per business category and UTC month of writing: reviewed businesses, reviews and mean rating.

    Current star reviews with a written time are first reduced to one row per
    business and month; each current listing's distinct categories are then
    joined to those rows, so a busy business or category never moves its
    reviews through the join.
    """
    from ratelens.functions.time import utc_month

    monthly = (
        current_reviews(review_lines, ("business_id", "rating", "written_at"))
        .where(F.col("written_at").isNotNull())
        .groupBy("business_id", utc_month("written_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    cats = business_upsert(business_lines).select(
        "business_id", F.explode(F.array_distinct(category_array("categories"))).alias("category")
    )
    joined = cats.join(monthly, "business_id")
    return joined.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.sum("n").alias("n_reviews"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


def business_category_trends_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_category_trends(*_tables(spark, tables_dir))


# Category trends as reference SQL.
BUSINESS_CATEGORY_TRENDS_SQL = (
    _BOTH_SQL
    + """,
cat AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, unnest(string_split(categories[6:-2], ', ')) AS category FROM listing_current
    WHERE starts_with(categories, 'List(') AND ends_with(categories, ')') AND length(categories) >= 6
  ) WHERE category <> ''
),
m AS (
  SELECT business_id, CAST(date_trunc('month', timezone('UTC', written_at)) AS DATE) AS month, rating
  FROM star_review WHERE written_at IS NOT NULL
)
SELECT category, month, count(DISTINCT c.business_id) AS n_businesses, count(*) AS n_reviews, avg(rating) AS avg_rating
FROM cat c JOIN m ON c.business_id = m.business_id GROUP BY category, month"""
)


def change_calendar(changes: DataFrame) -> DataFrame:
    """``day, before, times``: for every UTC day from the first to the last change, the changes before it and those on it.

    ``changes`` has distinct times ``at``. With the calendar, the changes up to any moment
    are counted by looking up its day, however many there are.
    """
    on_day = changes.groupBy(utc_date("at").alias("day")).agg(F.collect_list("at").alias("times"))
    days = changes.agg(F.explode(F.sequence(F.min(utc_date("at")), F.max(utc_date("at")))).alias("day"))
    # One row per calendar day.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    all_days = days.join(on_day, "day", "left").withColumn("times", F.coalesce("times", F.array().cast("array<timestamp>")))
    return all_days.withColumn("before", F.coalesce(F.sum(F.size("times")).over(earlier), F.lit(0)))


def rating_by_listing_version(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Mean rating of each version of a listing, beside that of the version before it.

    A current star review belongs to the version of its business that was valid when it was
    written, or to the first one if it is older. Listings change only when a snapshot is
    loaded, so reviews are first summed up per business and time between two loads, inside
    each task; only these sums meet the versions, also for a business with very many reviews.
    """
    versions = business_address_history(business_lines).drop("is_current")
    loads = versions.select(F.col("valid_from").alias("at")).distinct()
    calendar = change_calendar(loads)
    written = current_reviews(review_lines, ("business_id", "rating", "written_at")).where(F.col("written_at").isNotNull())
    on_day = F.size(F.filter("times", lambda at: at <= F.col("written_at")))
    # The calendar has one row per day and the loads one per snapshot, so both are small whatever the reviews.
    dated = written.withColumn("day", utc_date("written_at")).join(F.broadcast(calendar), "day", "left")
    n_loads, first_day = loads.agg(F.count(F.lit(1)), F.min(utc_date("at"))).first()
    after = F.when(F.col("day") < F.lit(first_day), 0).otherwise(n_loads)
    sums = dated.groupBy("business_id", F.coalesce(F.col("before") + on_day, after).alias("epoch")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )

    numbers = loads.select(F.col("at").alias("valid_from"), F.row_number().over(Window.orderBy("at")).alias("since"))
    order = Window.partitionBy("business_id").orderBy("valid_from")
    spans = versions.join(F.broadcast(numbers), "valid_from").select(
        "*", F.lead("since").over(order).alias("until"), (F.row_number().over(order) == 1).alias("is_first")
    )
    spans = spans.withColumn("since", F.when(F.col("is_first"), 0).otherwise(F.col("since")))
    s, v = sums.alias("s"), spans.alias("v")
    within = (F.col("s.epoch") >= F.col("v.since")) & (F.col("v.until").isNull() | (F.col("s.epoch") < F.col("v.until")))
    matched = v.join(s, (F.col("s.business_id") == F.col("v.business_id")) & within, "left")
    columns = ["business_id", "address", "categories", "valid_from", "valid_to"]
    rated = matched.groupBy(*[F.col(f"v.{c}") for c in columns]).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_reviews"), (F.sum("total") / F.sum("n")).alias("avg_rating")
    )
    return rated.withColumn("prev_avg_rating", F.lag("avg_rating").over(order))


def rating_by_listing_version_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_by_listing_version(*_tables(spark, tables_dir))


# Each review is matched by comparing its time with every version of its business.
RATING_BY_LISTING_VERSION_SQL = (
    STAR_REVIEWS_SQL
    + f""",
version AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY valid_from) AS k FROM ({BUSINESS_ADDRESS_HISTORY_SQL})
),
rated AS (
  SELECT v.business_id, address, categories, valid_from, valid_to, count(r.review_id) AS n_reviews, avg(rating) AS avg_rating
  FROM version v LEFT JOIN star_review r ON r.business_id = v.business_id
    AND (k = 1 OR written_at >= valid_from) AND written_at < coalesce(valid_to, 'infinity')
  GROUP BY ALL
)
SELECT *, lag(avg_rating) OVER (PARTITION BY business_id ORDER BY valid_from) AS prev_avg_rating FROM rated"""
)


def business_words(texts: DataFrame, reviewed: DataFrame) -> DataFrame:
    """How often each word occurs in a business's review texts: ``business_id, word, n``.

    Whole texts are matched to their reviews and only then split, since a text takes less room
    in a shuffle than its words with a review id each.
    """
    matched = texts.select("review_id", "text").join(reviewed, "review_id")
    return tokens(matched, ("business_id",)).groupBy("business_id", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


# A word is usual if it is more than one in so many words. There are always fewer usual words than this.
USUAL_WORDS = 10_000


def with_word_totals(counts: DataFrame, all_words: int) -> DataFrame:
    """``counts`` (with ``word, n``) and ``c``, the sum of ``n`` over all rows of the word.

    Usual words make up most rows, and one such word can stand in a row of every business. Their
    totals are sent to the tasks instead, so only rows of rarer words are shuffled by word.
    """
    of_word = counts.groupBy("word").agg(F.sum("n").alias("c"))
    usual = F.broadcast(of_word.where(F.col("c") > all_words / USUAL_WORDS))
    rarer = counts.join(usual, "word", "left_anti").join(of_word, "word")
    return counts.join(usual, "word").unionByName(rarer)


def business_keywords(texts: DataFrame, review_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each business's review texts apart from all review texts.

    A word scores by how often it occurs, times the log of how much more usual it is there
    than overall. Words are counted per business inside each task, and every further
    figure comes from these counts.
    """
    spark = texts.sparkSession
    reviewed = reduce_reviews(review_versions(review_lines), ("business_id",)).select("review_id", "business_id")
    path = scratch_dir(spark, "business-words")
    business_words(texts, reviewed).write.parquet(path)
    counts = spark.read.parquet(path)
    of_business = counts.groupBy("business_id").agg(F.sum("n").alias("t"))
    all_words = counts.agg(F.sum("n")).first()[0] or 1
    ratio = (F.col("n") / F.col("t")) / (F.col("c") / F.lit(all_words))
    scored = with_word_totals(counts, all_words).join(of_business, "business_id").select(
        "business_id", "word", "n", F.round(F.col("n") * F.log(ratio), 6).alias("score")
    )
    best = top_k_per_group(scored.where(F.col("score") > 0), ["business_id"], [F.desc("score"), F.col("word")], k)
    return best.select("business_id", "rank", "word", "n", "score")


def business_keywords_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_keywords(read_table(spark, tables_dir, "review_texts"), read_table(spark, tables_dir, "review_lines"))


BUSINESS_KEYWORDS_SQL = (
    STAR_REVIEWS_SQL
    + f""", {TOKENS_SQL},
bw AS (
  SELECT business_id, token AS word, count(*) AS n FROM token JOIN review_current USING (review_id) GROUP BY ALL
),
scored AS (
  SELECT business_id, word, n,
         round(n * ln((n / sum(n) OVER (PARTITION BY business_id)) / (sum(n) OVER (PARTITION BY word) / sum(n) OVER ())), 6) AS score
  FROM bw
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank FROM scored WHERE score > 0
)
SELECT business_id, rank, word, n, score FROM ranked WHERE rank <= 10"""
)
