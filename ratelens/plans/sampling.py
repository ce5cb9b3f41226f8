"""A reproducible stratified sample of reviews for manual reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.operators.workspace import ensure_checkpoint_dir
from ratelens.plans.reviews import current_reviews
from ratelens.sources.tables import read_table


def stratified_review_sample(review_lines: DataFrame, per_stratum: int = 2, seed: int = 7) -> DataFrame:
    """Up to ``per_stratum`` current star reviews from every (business, star) stratum.

    Each review gets a fixed pseudo-random key from a hash of its id and the
    seed; the sample keeps the reviews with the smallest keys per stratum, so
    it is the same on every run and every partitioning. ``row_number() <= k``
    lets Spark cut each stratum to k rows inside every task before the
    shuffle, so a business with a large share of the reviews costs no more
    than any other. ``stratum_size`` and ``weight`` (stratum size over sampled
    rows) let readers scale findings back to the whole feed.
    """
    ensure_checkpoint_dir(review_lines.sparkSession)
    # The sample and the stratum sizes both read these rows: save them once.
    rows = current_reviews(review_lines, ("business_id", "user_id", "rating", "written_at")).select(
        "review_id",
        "business_id",
        F.col("rating").cast("int").alias("stars"),
        "user_id",
        "written_at",
        F.xxhash64("review_id", F.lit(seed)).alias("_key"),
    ).checkpoint(eager=True)
    w = Window.partitionBy("business_id", "stars").orderBy("_key", "review_id")
    picked = rows.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= per_stratum)
    sizes = rows.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("stratum_size"))
    out = picked.join(sizes, ["business_id", "stars"])
    taken = F.least(F.col("stratum_size"), F.lit(per_stratum))
    return out.select(
        "business_id",
        "stars",
        "sample_rank",
        "review_id",
        "user_id",
        "written_at",
        "stratum_size",
        (F.col("stratum_size") / taken).alias("weight"),
    )


def stratified_review_sample_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_review_sample(read_table(spark, tables_dir, "review_lines"))
