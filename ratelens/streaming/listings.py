"""Streaming listing upsert: snapshot files merged into the current listing table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators.workspace import scratch_dir
from ratelens.plans.listings import BUSINESS_UPSERT_SQL, listing_candidates, reduce_listings
from ratelens.sources.tables import table_path
from ratelens.streaming.mergelog import MergeLog
from ratelens.streaming.runner import run_to_end, stream_table


def run_business_upsert(spark: SparkSession, feed_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the listing stream; each batch is merged into the stored listing table.

    The merge keeps the latest line per business and the earliest load time,
    both of which are unchanged by replays and independent of batch order.
    """
    table = MergeLog(spark, posixpath.join(state_dir, "listings"), reduce_listings)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(reduce_listings(listing_candidates(batch)), batch_id)

    run_to_end(stream_table(spark, feed_path, max_files=max_files), on_batch, posixpath.join(state_dir, "checkpoint"))
    stored = table.read()
    return stored.select("business_id", "address", "categories", "updated_at", "first_seen")


def streaming_business_upsert_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_business_upsert(spark, table_path(tables_dir, "business_lines"), scratch_dir(spark, "business-upsert"))


# The final stored table equals the batch upsert over all snapshot lines.
STREAMING_BUSINESS_UPSERT_SQL = BUSINESS_UPSERT_SQL
