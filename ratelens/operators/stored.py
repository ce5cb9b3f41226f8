"""Stored tables that are replaced atomically.

A stored table is a folder of numbered versions. Each write goes to a new,
uniquely named attempt folder (``v000003-<id>``) and Spark marks it with a
``_SUCCESS`` file when the write commits. Readers take the newest committed
version, so a job stopped mid-write leaves the previous table in force, and
an unfinished attempt is simply ignored; nothing is ever overwritten.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators.files import filesystem


def committed_attempts(folder: str, prefix: str) -> dict[int, str]:
    """Committed attempt folders under ``folder`` named ``<prefix><number>[-<id>]``: number -> path."""
    from pyarrow import fs as pafs

    fs, base = filesystem(folder)
    try:
        infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    except FileNotFoundError:
        return {}
    found: dict[int, str] = {}
    for info in sorted(infos, key=lambda i: i.path):
        name = posixpath.basename(info.path)
        if info.type != pafs.FileType.Directory or not name.startswith(prefix):
            continue
        number = name[len(prefix):].split("-", 1)[0]
        if not number.isdigit() or int(number) in found:
            continue
        if fs.get_file_info(posixpath.join(info.path, "_SUCCESS")).type == pafs.FileType.File:
            found[int(number)] = folder.rstrip("/") + "/" + name
    return found


def new_attempt_path(folder: str, prefix: str, number: int, width: int = 6) -> str:
    return f"{folder.rstrip('/')}/{prefix}{number:0{width}d}-{uuid.uuid4().hex[:12]}"


def latest_version_path(table_dir: str) -> str | None:
    versions = committed_attempts(table_dir, "v")
    return versions[max(versions)] if versions else None


def version_committed(table_dir: str, version: int) -> bool:
    return version in committed_attempts(table_dir, "v")


def read_stored(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a stored table, or None when it has none."""
    path = latest_version_path(table_dir)
    return spark.read.parquet(path) if path else None


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame | None:
    path = committed_attempts(table_dir, "v").get(version)
    return spark.read.parquet(path) if path else None


def write_stored(df: DataFrame, table_dir: str, version: int | None = None) -> str:
    """Write ``df`` as the next version (or as ``version``) in a new attempt folder; return its path."""
    if version is None:
        versions = committed_attempts(table_dir, "v")
        version = max(versions) + 1 if versions else 1
    path = new_attempt_path(table_dir, "v", version)
    df.write.mode("errorifexists").parquet(path)
    return path
