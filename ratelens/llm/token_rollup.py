"""Token counts by source, language and tokenizer version, kept up to date by changes.

Totals are additive: a new document adds its counts, a deleted one subtracts
them and a revised one does both. A batch of changes is summed per group and
stored under its batch id; the totals are the sums over all committed batches,
and committing a batch again changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from ratelens.llm.rows import map_rows
from ratelens.llm.token_ids import RememberedIds, read_file, tokenizer_path
from ratelens.operators.stored import committed_attempts, new_attempt_path
from ratelens.operators.workspace import scratch_dir
from ratelens.sources.tables import read_table

GROUP = ["source", "lang", "tokenizer"]
TOTALS = ["n_docs", "n_chars", "n_tokens"]


def count_tokens(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Characters and tokens of every whole text, one row per input row.

    Returns ``source, lang, tokenizer, n_docs, n_chars, n_tokens``. The version
    of the tokenizer is the name of its rank file. A null text counts as empty;
    null sources and languages are groups of their own.
    """
    ranks_path = ranks_path or tokenizer_path("byte_bpe_50k.tiktoken")
    version = os.path.basename(ranks_path).rpartition(".")[0]
    rank_file = documents.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def start():
        import tiktoken

        encoding = tiktoken.Encoding(version, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file.value), special_tokens={})
        # Only numbers of ids are needed: one byte stands for each.
        memory = RememberedIds(lambda texts: [bytes(len(encoding.encode_ordinary(t))) for t in texts])

        def count(source: str | None, lang: str | None, text: str | None) -> Iterator[tuple]:
            yield source, lang, version, 1, len(text or ""), len(memory.encode(text or ""))

        return count

    fields = {"source": "string", "lang": "string", "tokenizer": "string", **dict.fromkeys(TOTALS, "long")}
    return map_rows(documents.select("source", "lang", "text"), start, fields)


def changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Signed counts: ``added`` as they are and ``removed`` negated. A revised document is in both."""
    parts = [df.select(*GROUP, *(sign * F.col(c) for c in TOTALS)) for df, sign in ((added, 1), (removed, -1)) if df is not None]
    signed = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    return signed.toDF(*GROUP, *TOTALS)


def commit_batch(store: str, batch: int, signed: DataFrame) -> bool:
    """Store a batch of signed counts; False if that batch was committed before, which leaves it as it is."""
    if batch in committed_attempts(store, "batch-"):
        return False
    sums = signed.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in TOTALS))
    sums.write.parquet(new_attempt_path(store, "batch-", batch))
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals of every group with documents: ``source, lang, tokenizer, n_docs, n_chars, n_tokens``.

    Each batch counts once, even if two writers stored it at the same time.
    """
    paths = list(committed_attempts(store, "batch-").values())
    schema = ", ".join([f"{c} string" for c in GROUP] + [f"{c} long" for c in TOTALS])
    stored = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return stored.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in TOTALS)).where("n_docs <> 0")


def token_totals_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all documents into a new store as its first batch and return the totals."""
    store = scratch_dir(spark, "token-counts")
    commit_batch(store, 0, changes(added=count_tokens(read_table(spark, tables_dir, "documents"))))
    return totals(spark, store)
