"""Stored tables kept as a compacted base plus one folder per micro-batch.

A stream's result table is a reduction (sum, latest-wins, set union) over
everything seen so far. Rewriting the whole table after every micro-batch
would cost the table's size per batch; instead each batch appends its own
already-reduced rows under ``batches/b=<id>``, readers reduce the newest
compacted base together with the batches after it, and every
``compact_every`` batches the log is folded into a new base. Writes are named
after the batch id and skipped when already committed, so a replayed batch
changes nothing; reductions are commutative and idempotent where the job
needs order independence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators.stored import committed_attempts, new_attempt_path


class MergeLog:
    """A stored table under ``root`` built from per-batch reduced rows."""

    def __init__(self, spark: SparkSession, root: str, reduce: Callable[[DataFrame], DataFrame], compact_every: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reduce = reduce
        self.compact_every = compact_every

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch's reduced rows (once per batch id), compacting now and then."""
        batches = f"{self.root}/batches"
        if batch_id not in committed_attempts(batches, "b="):
            rows.write.mode("errorifexists").parquet(new_attempt_path(batches, "b=", batch_id, 9))
        bases = f"{self.root}/base"
        if (batch_id + 1) % self.compact_every == 0 and batch_id not in committed_attempts(bases, "upto="):
            table = self.read(upto=batch_id)
            if table is not None:
                table.write.mode("errorifexists").parquet(new_attempt_path(bases, "upto=", batch_id, 9))

    def read(self, upto: int | None = None) -> DataFrame | None:
        """The reduced table over all committed batches (up to ``upto``), or None if empty."""
        bases = {b: p for b, p in committed_attempts(f"{self.root}/base", "upto=").items() if upto is None or b <= upto}
        start = max(bases) if bases else -1
        batches = committed_attempts(f"{self.root}/batches", "b=")
        paths = ([bases[start]] if bases else []) + [
            p for b, p in sorted(batches.items()) if b > start and (upto is None or b <= upto)
        ]
        if not paths:
            return None
        return self.reduce(self.spark.read.parquet(*paths))
