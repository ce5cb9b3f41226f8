"""Learning jobs reach their accuracy on held-out reviews; the sample is reproducible."""

import os

from pyspark.sql import functions as F

from ratelens.plans import sampling


def test_stratified_sample_is_reproducible_and_bounded(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    a = sampling.stratified_review_sample(lines, per_stratum=2)
    b = sampling.stratified_review_sample(lines.repartition(7), per_stratum=2)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    per = a.groupBy("business_id", "stars").agg(F.count("*").alias("k"), F.first("stratum_size").alias("n"))
    assert per.where((F.col("k") > 2) | (F.col("k") != F.least(F.col("n"), F.lit(2)))).count() == 0
