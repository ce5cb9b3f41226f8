"""Turn raw documents into packed training sequences, stage by stage.

``run(spark, tables_dir)`` applies all stages to the ``documents`` table. Each
stage is written as Parquet to the session's shared checkpoint folder and read
back, so a lost executor never repeats earlier stages. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.llm.near_copies import drop_copies
from ratelens.llm.packing import pack_documents
from ratelens.llm.quality_net import keep_accepted
from ratelens.llm.secret_scan import remove_secrets
from ratelens.operators.workspace import scratch_dir
from ratelens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_accepted(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of exact or near copies."""
    return drop_copies(docs)


def take_out_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets that the documents hold."""
    return remove_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", drop_near_copies),
    ("secret scan", take_out_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``tables_dir`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
