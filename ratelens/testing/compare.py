"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = (
    "business_lines",
    "review_lines",
    "review_texts",
    "review_text_feed",
    "lexicon_lines",
    "pos_dictionary_lines",
    "fetch_manifest",
    "remote_objects",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, date):
        return v
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    na = [tuple(_norm(x) for x in r) for r in a]
    nb = [tuple(_norm(x) for x in r) for r in b]
    if not ordered:
        na, nb = sorted(na, key=repr), sorted(nb, key=repr)
    if na == nb:
        return True, ""
    sa, sb = set(na), set(nb)
    only_a = [r for r in na if r not in sb][:5]
    only_b = [r for r in nb if r not in sa][:5]
    return False, f"rows {len(na)} vs {len(nb)}; only spark: {only_a}; only duckdb: {only_b}"


def assert_matches(df: DataFrame, tables_dir: str, sql: str, ordered: bool = False) -> None:
    cols, rows = spark_rows(df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    assert cols == dcols, f"columns {cols} vs {dcols}"
    ok, msg = same_rows(rows, drows, ordered)
    assert ok, msg


def frame(cols: list[str], rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=cols)
