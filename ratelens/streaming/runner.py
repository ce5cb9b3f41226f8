"""Running a stream to completion and merging batches into stored tables."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators.files import filesystem



def stream_table(spark: SparkSession, path: str, like: DataFrame | None = None, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files at ``path`` (a file or a folder of files).

    Files are taken oldest first; ``max_files`` limits files per micro-batch.
    """
    from pyarrow import fs as pafs

    schema = (like if like is not None else spark.read.parquet(path)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    try:
        fs, local = filesystem(path)
        is_file = fs.get_file_info(local).type == pafs.FileType.File
    except (OSError, ValueError):
        # Storage without a Python client here (e.g. HDFS without libhdfs): treat as a folder.
        is_file = False
    if is_file:
        # The file source watches folders; a single file is watched through its folder.
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process everything available now, in as many micro-batches as the source makes, then stop."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
