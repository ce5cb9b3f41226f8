"""Top-k and ranking operators.

Global top-k uses ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
are merged, so the sort never moves the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column in front."""
    best = df.orderBy(*order).limit(k)
    # The window runs over at most k rows that are already in one partition.
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k without shared ranks.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group that holds a large share of the rows sends at most
    ``k`` rows per input partition through the exchange.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
