"""Run a Python row function over DataFrame rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ratelens.operators.workspace import ship_library

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
ROWS_AT_ONCE = 512


def map_rows(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], fields: dict[str, str]) -> DataFrame:
    """Give each row's column values to a function and return the tuples it yields as rows.

    ``start`` runs once in every task (to load a model or open a tokenizer) and
    returns the row function; if that has a method ``finish``, the rows it yields
    come after those of the task's last row. Rows are converted a few hundred at a time, so
    memory follows the longest rows and not the partition. Nothing is shuffled.
    """
    ship_library(df.sparkSession)
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields.items()])

    def packed(out: list[tuple]) -> Iterator[pa.RecordBatch]:
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = [c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns]
                yield from packed([made for values in zip(*columns) for made in each(*values)])
        yield from packed(list(getattr(each, "finish", tuple)()))

    return df.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in fields.items()))
