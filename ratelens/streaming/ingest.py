"""Streaming ingest: download requests handled as they are appended to the manifest.

Each micro-batch admits its requests against the stored destination claims
(the earliest request per dest wins, across all batches so far), runs file
and archive ingest for them on the executors, and writes the batch's status
rows as one committed version named after the batch id. A replayed batch
finds its version committed and does nothing, so no request is fetched twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.workspace import scratch_dir
from ratelens.plans.ingest import STATUS_COLUMNS, STATUS_SCHEMA, fetched, ingest_requests
from ratelens.sources.tables import read_table, table_path
from ratelens.streaming.mergelog import MergeLog
from ratelens.operators.stored import committed_attempts, version_committed, write_stored
from ratelens.streaming.runner import run_to_end, stream_table


def _first_claims(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dest").agg(F.min("first").alias("first"))


def _admit_against(claims: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(batch with admit_error, this batch's claims) where a claim is the first request per dest."""
    new_claims = _first_claims(
        batch.where(F.col("dest").isNotNull()).select("dest", F.struct("requested_at", "request_id").alias("first"))
    )
    merged = new_claims if claims is None else _first_claims(claims.unionByName(new_claims))
    joined = batch.join(merged.select("dest", F.col("first.request_id").alias("_first_id")), "dest", "left")
    err = F.when(F.col("dest").isNull(), F.lit("no destination")).when(
        F.col("_first_id") != F.col("request_id"), F.lit("destination taken by an earlier request")
    )
    return joined.withColumn("admit_error", err).drop("_first_id"), new_claims


def run_streaming_ingest(
    spark: SparkSession,
    manifest_path: str,
    objects: DataFrame,
    root: str,
    state_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Run (or resume) ingest over the manifest stream; return all status rows so far."""
    status_dir = posixpath.join(state_dir, "status")
    claims = MergeLog(spark, posixpath.join(state_dir, "claims"), _first_claims)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version_committed(status_dir, version):
            return
        earlier = claims.read(upto=batch_id - 1) if batch_id > 0 else None
        admitted, new_claims = _admit_against(earlier, batch)
        admitted = admitted.cache()
        claims.add(new_claims, batch_id)
        with fetched(admitted, objects) as requests:
            write_stored(ingest_requests(requests, root), status_dir, version=version)
        admitted.unpersist()

    run_to_end(stream_table(spark, manifest_path, max_files=max_files), on_batch, posixpath.join(state_dir, "checkpoint"))
    paths = sorted(committed_attempts(status_dir, "v").values())
    if not paths:
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.parquet(*paths).select(*STATUS_COLUMNS)


def streaming_ingest_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = scratch_dir(spark, "ingest-stream")
    return run_streaming_ingest(
        spark,
        table_path(tables_dir, "fetch_manifest"),
        read_table(spark, tables_dir, "remote_objects"),
        posixpath.join(state, "storage"),
        state,
    )
