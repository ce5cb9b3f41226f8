"""Data-quality jobs: quarantines of unusable lines and checks of download requests.

Each job labels every input row with at most one reason, so the usable rows
and the quarantine together account for every line. The ``split_*`` helpers
write both sides as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.fields import field, split_fields
from ratelens.functions.rating import trim_control
from ratelens.sources.reviews import HEADER
from ratelens.sources.tables import read_table

# A plain decimal number: sign, digits, optional fraction and exponent.
PLAIN_DECIMAL = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _with_business_reason(lines: DataFrame) -> DataFrame:
    f = split_fields("value", "^")
    n = F.size(f)
    reason = (
        F.when(n < 3, F.lit("too_few_fields"))
        .when(field(f, 0) == "", F.lit("empty_id"))
        .when(n > 3, F.lit("extra_fields"))
    )
    return lines.withColumns({"n_fields": n, "reason": reason, "quarantined": (n < 3) | (field(f, 0) == "")})


def quarantine_business_lines(lines: DataFrame) -> DataFrame:
    """Every listing line with ``n_fields`` and a reason: too_few_fields, empty_id, extra_fields or null."""
    return _with_business_reason(lines).select("source_file", "line_no", "n_fields", "reason", "quarantined")


def quarantine_business_lines_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_business_lines(read_table(spark, tables_dir, "business_lines"))


QUARANTINE_BUSINESS_LINES_SQL = """
SELECT source_file, line_no, CAST(n AS INTEGER) AS n_fields,
       CASE WHEN n < 3 THEN 'too_few_fields' WHEN f[1] = '' THEN 'empty_id' WHEN n > 3 THEN 'extra_fields' END AS reason,
       (n < 3 OR f[1] = '') AS quarantined
FROM (SELECT *, string_split(rtrim(value, '^'), '^') AS f, len(string_split(rtrim(value, '^'), '^')) AS n FROM business_lines)"""


def _with_review_reason(lines: DataFrame) -> DataFrame:
    f = split_fields("value", "^")
    rating_text = trim_control(field(f, 3))
    rating = rating_text.try_cast("double")
    bad_rating = ~rating_text.rlike(PLAIN_DECIMAL) | rating.isNull() | (rating < 1) | (rating > 5)
    reason = (
        F.when(F.size(f) != 4, F.lit("field_count"))
        .when(F.col("value") == HEADER, F.lit("header"))
        .when(field(f, 2) == "", F.lit("empty_business"))
        .when(bad_rating, F.lit("bad_rating"))
    )
    return lines.withColumn("reason", reason)


def quarantine_review_lines(lines: DataFrame) -> DataFrame:
    """Every review line with the first applicable reason, or null for a clean line.

    Reasons in order: field_count (not four fields), header, empty_business,
    bad_rating (not a plain decimal number between 1 and 5 after trimming).
    """
    labelled = _with_review_reason(lines)
    return labelled.select("source_file", "line_no", "reason", F.col("reason").isNotNull().alias("quarantined"))


def quarantine_review_lines_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_review_lines(read_table(spark, tables_dir, "review_lines"))


QUARANTINE_REVIEW_LINES_SQL = r"""
WITH r AS (
  SELECT source_file, line_no, value, f, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM (SELECT *, string_split(rtrim(value, '^'), '^') AS f FROM review_lines)
),
c AS (
  SELECT *, CASE
    WHEN len(f) <> 4 THEN 'field_count'
    WHEN value = 'review_id^user_id^business_id^stars' THEN 'header'
    WHEN f[3] = '' THEN 'empty_business'
    WHEN NOT regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         OR TRY_CAST(t AS DOUBLE) < 1 OR TRY_CAST(t AS DOUBLE) > 5 THEN 'bad_rating' END AS reason
  FROM r
)
SELECT source_file, line_no, reason, reason IS NOT NULL AS quarantined FROM c"""


def write_business_quarantine(lines: DataFrame, parsed_path: str, quarantine_path: str) -> None:
    """Write usable listing lines, parsed, and quarantined lines with their reason.

    Every line, repeated ones included, lands in exactly one of the two tables;
    neither folder may exist yet.
    """
    from ratelens.sources.listings import parse_businesses

    labelled = _with_business_reason(lines)
    unusable = F.coalesce("quarantined", F.lit(True))
    parse_businesses(labelled.where(~unusable)).write.mode("errorifexists").parquet(parsed_path)
    bad = labelled.where(unusable).select(*lines.columns, F.coalesce("reason", F.lit("too_few_fields")).alias("reason"))
    bad.write.mode("errorifexists").parquet(quarantine_path)


def write_review_quarantine(lines: DataFrame, reviews_path: str, quarantine_path: str) -> None:
    """Write clean review lines, parsed, and quarantined lines with their reason; each line is in one table."""
    from ratelens.sources.reviews import parse_reviews

    labelled = _with_review_reason(lines)
    clean = labelled.where("reason is null").drop("reason")
    parse_reviews(clean).write.mode("errorifexists").parquet(reviews_path)
    labelled.where("reason is not null").write.mode("errorifexists").parquet(quarantine_path)


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """Each download request with its first problem, or null.

    Problems in order: no_dest, bad_url, bad_kind, shared_dest (an earlier
    request has the same dest), unknown_codec (file dest without .bz2, .gz or
    .deflate), not_zip_name (archive dest without .zip).
    """
    first = (
        manifest.where(F.col("dest").isNotNull())
        .groupBy("dest")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
        .select("dest", F.col("_first.request_id").alias("_first_id"))
    )
    m = manifest.join(first, "dest", "left")
    url = F.col("url")
    dest = F.col("dest")
    codec_ok = dest.endswith(".bz2") | dest.endswith(".gz") | dest.endswith(".deflate")
    problem = (
        F.when(dest.isNull(), F.lit("no_dest"))
        .when(~(url.startswith("https://") | url.startswith("http://")), F.lit("bad_url"))
        .when(~F.col("kind").isin("file", "archive"), F.lit("bad_kind"))
        .when(F.col("_first_id") != F.col("request_id"), F.lit("shared_dest"))
        .when((F.col("kind") == "file") & ~codec_ok, F.lit("unknown_codec"))
        .when((F.col("kind") == "archive") & ~dest.endswith(".zip"), F.lit("not_zip_name"))
    )
    return m.select("request_id", problem.alias("problem"))


def validate_manifest_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_manifest(read_table(spark, tables_dir, "fetch_manifest"))


VALIDATE_MANIFEST_SQL = """
WITH f AS (SELECT dest, arg_min(request_id, (requested_at, request_id)) AS first_id FROM fetch_manifest WHERE dest IS NOT NULL GROUP BY dest)
SELECT m.request_id, CASE
  WHEN m.dest IS NULL THEN 'no_dest'
  WHEN NOT (starts_with(url, 'https://') OR starts_with(url, 'http://')) THEN 'bad_url'
  WHEN kind NOT IN ('file', 'archive') THEN 'bad_kind'
  WHEN f.first_id <> m.request_id THEN 'shared_dest'
  WHEN kind = 'file' AND NOT (ends_with(m.dest, '.bz2') OR ends_with(m.dest, '.gz') OR ends_with(m.dest, '.deflate')) THEN 'unknown_codec'
  WHEN kind = 'archive' AND NOT ends_with(m.dest, '.zip') THEN 'not_zip_name'
END AS problem
FROM fetch_manifest m LEFT JOIN f ON m.dest = f.dest"""


def write_rejected_requests(manifest: DataFrame, path: str) -> None:
    """Write requests with a problem, and the problem, as a Parquet side table."""
    checked = validate_manifest(manifest)
    manifest.join(checked.where(F.col("problem").isNotNull()), "request_id").write.mode("errorifexists").parquet(path)


def quarantine_review_texts(texts: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Every review text line with a reason it cannot feed the text jobs, or null.

    Reasons, first that applies: 'no_review' when the review id has no row in
    the current review table, 'no_tokens' when the line holds no token.
    Current review ids are reduced to one row per id before the join, so the
    check costs one shuffle of ids.
    """
    from ratelens.functions.text import token_count
    from ratelens.plans.reviews import review_versions

    # A review id is in the current table exactly when it has a usable version.
    known = review_versions(review_lines).select("review_id").distinct().withColumn("_known", F.lit(True))
    joined = texts.join(known, "review_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("no_review")).when(token_count("text") == 0, F.lit("no_tokens"))
    return joined.select("review_id", "line_no", reason.alias("reason")).withColumn(
        "quarantined", F.col("reason").isNotNull()
    )


def quarantine_review_texts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_review_texts(read_table(spark, tables_dir, "review_texts"), read_table(spark, tables_dir, "review_lines"))


def _quarantine_review_texts_sql() -> str:
    from ratelens.plans.reviews import REVIEW_UPSERT_SQL

    return (
        "WITH cur AS (" + REVIEW_UPSERT_SQL.strip() + ")\n"
        + r"""SELECT t.review_id, t.line_no,
       CASE WHEN t.review_id NOT IN (SELECT review_id FROM cur) THEN 'no_review'
            WHEN len(regexp_extract_all(t.text, '[^ \t\n\r\f]+')) = 0 THEN 'no_tokens' END AS reason,
       (t.review_id NOT IN (SELECT review_id FROM cur) OR len(regexp_extract_all(t.text, '[^ \t\n\r\f]+')) = 0) AS quarantined
FROM review_texts t"""
    )


# Review text lines labelled with their quarantine reason, as reference SQL.
QUARANTINE_REVIEW_TEXTS_SQL = _quarantine_review_texts_sql()
