"""Consecutive row numbers without a global sort or a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Spark's increasing ids hold the row's place within its partition in the lower 33 bits.
PLACE_BITS = 33


def number_rows(df: DataFrame, path: str, name: str = "number") -> DataFrame:
    """``df`` with numbers 0, 1, 2, ... in the order of its partitions and of the rows in them.

    Rows are saved at ``path`` with their place, so repeated tasks see the same
    numbers; one small row per partition then tells how many rows precede it.
    """
    df.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_id", PLACE_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    # As many rows as the table has partitions, of which Spark's driver keeps a record anyway.
    return rows.join(F.broadcast(starts), "_part").withColumn(name, number).drop("_part", "_id", "_start")
