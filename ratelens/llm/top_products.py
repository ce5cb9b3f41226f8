"""Exact top-k by inner product with vectors grouped by their length.

Vectors are dealt to buckets of similar length. The bucket of the longest
ones gives every query a first threshold. For each further bucket the
threshold turns into a cosine that a vector there would need: above 1 the
whole bucket is left out before any data moves. Otherwise a high cosine prunes
by single coordinates (a similar direction needs a similar value in the
query's largest coordinate) and a low one by length alone. What remains is
verified by its integer product, so the result is exact.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.rows import map_rows
from ratelens.operators.workspace import scratch_dir, ship_library
from ratelens.sources.tables import read_table

SCALE = 256
BEST = 5
QUERY_STEP = 50
ROWS_PER_BUCKET = 4096
# From this local cosine on, single coordinates prune better than lengths.
COORDINATE_COSINE = 0.6
# Products of doubles are exact below this sum of magnitudes.
EXACT_DOUBLE = float(1 << 53)


def scaled(vector: list[float] | None) -> np.ndarray | None:
    """``floor(256 * x)`` of every component, or None for a null vector or null or non-finite components."""
    if vector is None or None in vector:
        return None
    values = np.floor(np.array(vector, dtype=np.float64) * SCALE)
    return values if np.isfinite(values).all() else None


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; sums beyond 64 bits are not supported."""
    if len(rows) and float((np.abs(rows) @ np.abs(query)).max()) >= EXACT_DOUBLE:
        return rows.astype(np.int64) @ query.astype(np.int64)
    return (rows @ query).astype(np.int64)


class Bucket:
    """Vectors of one bucket, longest first, with the search that prunes among them."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        lengths = np.sqrt((rows * rows).sum(axis=1))
        order = np.lexsort((ids, -lengths))
        self.ids, self.rows, self.lengths = ids[order], rows[order], lengths[order]
        self.directions = self.rows / np.maximum(self.lengths, 1e-12)[:, None]

    def search(self, query_id: int, query: np.ndarray, threshold: float) -> list[tuple[int, int]]:
        """The best ``(score, vec_id)`` among the vectors that can reach the threshold."""
        length = math.sqrt(float((query * query).sum()))
        rows = slice(None)
        if length and threshold > 0 and len(self.ids):
            needed = threshold / length * (1 - 1e-9)
            local = needed / max(self.lengths[0], 1e-12)
            if local > 1:
                return []
            if local >= COORDINATE_COSINE:
                c = int(np.abs(query).argmax())
                q = query[c] / length
                there = self.directions[:, c]
                # Cauchy-Schwarz on the other coordinates bounds the cosine.
                bound = q * there + math.sqrt(max(0.0, 1 - q * q)) * np.sqrt(np.maximum(0.0, 1 - there * there))
                rows = np.flatnonzero(bound * self.lengths >= needed - 1e-6)
            else:
                rows = slice(0, int(np.searchsorted(-self.lengths, -needed + 1e-6, side="right")))
        ids = self.ids[rows]
        scores = products(self.rows[rows], query)
        other = ids != query_id
        ids, scores = ids[other], scores[other]
        if len(ids) > BEST:
            least = np.partition(scores, len(scores) - BEST)[len(scores) - BEST]
            ids, scores = ids[scores >= least], scores[scores >= least]
        best = np.lexsort((ids, -scores))[:BEST]
        return [(int(scores[i]), int(ids[i])) for i in best]


def top_products(vectors: DataFrame) -> DataFrame:
    """The 5 best inner products of every query: ``query_id, rank, vec_id, score``.

    Components count as ``floor(256 * x)``. Queries are the vectors whose id is
    divisible by 50, each once, and candidates are all rows with another id.
    Ties go to the smaller id, and a query with fewer candidates gets them all.
    Vectors that are null or have null or non-finite components, and rows
    without an id, take no part; vectors of another length than the query's
    are no candidates. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_library(spark)

    def start():
        def describe(vec_id: int | None, vector: list[float] | None) -> Iterator[tuple]:
            values = scaled(vector)
            if values is not None and vec_id is not None:
                yield vec_id, len(values), math.sqrt(float((values * values).sum())), values.tobytes()

        return describe

    fields = {"vec_id": "long", "size": "int", "length": "double", "vector": "binary"}
    path = scratch_dir(spark, "scaled-vectors")
    map_rows(vectors.select("vec_id", "embedding"), start, fields).write.parquet(path)
    rows = spark.read.parquet(path)
    found = None
    for size, n in sorted(rows.groupBy("size").count().collect()):
        best = _best_of_size(rows.where(F.col("size") == size), n)
        found = best if found is None else found.union(best)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _best_of_size(rows: DataFrame, n: int) -> DataFrame:
    """The best scores of every query in every bucket that can hold any."""
    spark = rows.sparkSession
    n_buckets = max(1, math.ceil(n / ROWS_PER_BUCKET))
    cuts = [i / n_buckets for i in range(1, n_buckets)]
    borders = rows.agg(F.percentile_approx("length", cuts, 100 * n_buckets).alias("b")).first()["b"] if cuts else []

    first = rows.orderBy(F.desc("length"), "vec_id").limit(ROWS_PER_BUCKET).select("vec_id", "vector").collect()
    longest = np.array([r["vec_id"] for r in first]), np.stack([np.frombuffer(r["vector"]) for r in first])
    longest = spark.sparkContext.broadcast(longest)

    def start_thresholds():
        bucket = Bucket(*longest.value)

        def threshold(vec_id: int, length: float, vector: bytes) -> Iterator[tuple]:
            best = bucket.search(vec_id, np.frombuffer(vector), 0)
            yield vec_id, length, vector, float(best[-1][0]) if len(best) == BEST else None

        return threshold

    queries = rows.where(F.col("vec_id") % QUERY_STEP == 0).select("vec_id", "length", "vector").distinct()
    fields = {"vec_id": "long", "length": "double", "vector": "binary", "threshold": "double"}
    path = scratch_dir(spark, "first-thresholds")
    map_rows(queries, start_thresholds, fields).write.parquet(path)
    queries = spark.read.parquet(path)

    def start_buckets():
        def place(vec_id: int, length: float, vector: bytes) -> Iterator[tuple]:
            # Equal borders mean that many vectors share a length; those are spread over their buckets.
            low, high = bisect.bisect_left(borders, length), bisect.bisect_right(borders, length)
            yield vec_id, low + vec_id % (high - low + 1), length, vector

        return place

    fields = {"vec_id": "long", "bucket": "int", "length": "double", "vector": "binary"}
    placed = map_rows(rows.select("vec_id", "length", "vector"), start_buckets, fields)
    longest_there = placed.groupBy("bucket").agg(F.max("length").alias("longest")).collect()
    buckets = F.array(*(F.struct(F.lit(r["bucket"]).alias("bucket"), F.lit(r["longest"]).alias("longest")) for r in longest_there))
    blocks = max(1, math.ceil(n / QUERY_STEP / ROWS_PER_BUCKET))
    asked = queries.select("*", F.explode(buckets).alias("b")).where(
        "threshold is null or threshold <= 0 or b.longest * length * (1 + 1e-9) >= threshold"
    )
    asked = asked.select(
        F.col("b.bucket").alias("bucket"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "vector",
        F.coalesce("threshold", F.lit(0.0)).alias("threshold"),
    )
    stored = placed.select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "vec_id", "vector",
        F.lit(None).cast("double").alias("threshold"),
    )

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asking = cell["threshold"].notna()
        there = cell[~asking]
        bucket = Bucket(there["vec_id"].to_numpy(), np.stack([np.frombuffer(v) for v in there["vector"]])) if len(there) else None
        out = []
        for row in cell[asking].itertuples() if bucket else ():
            out += [(row.vec_id, v, s) for s, v in bucket.search(row.vec_id, np.frombuffer(row.vector), row.threshold)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    cells = stored.union(asked).groupBy("bucket", "block")
    return cells.applyInPandas(search, "query_id long, vec_id long, score long")


def top_products_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(read_table(spark, tables_dir, "embeddings"))
