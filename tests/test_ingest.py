"""Ingest jobs on files built in a fresh folder: codecs, archives and failures."""

import bz2
import gzip
import hashlib
import io
import os
import zipfile
import zlib
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from ratelens.operators import files as fx


def _objects(spark, items):
    return spark.createDataFrame([(u, bytearray(c)) for u, c in items], "url string, content binary")


def _manifest(spark, rows):
    return spark.createDataFrame(
        [(i + 1, kind, url, dest, datetime(2020, 1, 1) + timedelta(seconds=i)) for i, (kind, url, dest) in enumerate(rows)],
        "request_id long, kind string, url string, dest string, requested_at timestamp",
    )


def _md5(b):
    return hashlib.md5(b).hexdigest()


# Made-up file contents for the test.
TEXT = b"first line\nsecond\tline\r\nthird"
TAR_BYTES = b"pretend tar bytes\x00\x01"


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def _model_ingest(tables):
    """Plain-Python statement of file and archive ingest over the manifest."""
    import posixpath

    man = pq.read_table(os.path.join(tables, "fetch_manifest.parquet")).to_pylist()
    objs = {r["url"]: r["content"] for r in pq.read_table(os.path.join(tables, "remote_objects.parquet")).to_pylist()}
    first = {}
    for r in sorted(man, key=lambda r: (r["requested_at"], r["request_id"])):
        if r["dest"] is not None:
            first.setdefault(r["dest"], r["request_id"])
    rows = set()
    for r in man:
        rid, url, dest = r["request_id"], r["url"], r["dest"]
        ok_to_run = dest is not None and first[dest] == rid and url in objs
        if r["kind"] == "file":
            if not ok_to_run:
                rows.add((rid, url, None, None, None, None, "error"))
                continue
            data = objs[url]
            for suffix, fn in ((".bz2", bz2.decompress), (".gz", gzip.decompress), (".deflate", zlib.decompress)):
                if dest.endswith(suffix):
                    try:
                        out = fn(data)
                        rows.add((rid, url, None, dest[: -len(suffix)], len(out), _md5(out), "ok"))
                    except Exception:
                        rows.add((rid, url, None, None, None, None, "error"))
                    break
            else:
                rows.add((rid, url, None, dest, len(data), _md5(data), "no_codec"))
        elif r["kind"] == "archive":
            if not ok_to_run:
                rows.add((rid, url, None, None, None, None, "error"))
                continue
            try:
                with zipfile.ZipFile(io.BytesIO(objs[url])) as zf:
                    last = {i.filename: i for i in zf.infolist() if not i.filename.endswith("/")}
                    parent = posixpath.dirname(dest)
                    for name, info in last.items():
                        target = posixpath.normpath(posixpath.join(parent, name))
                        if name.startswith("/") or not target.startswith(parent + "/"):
                            rows.add((rid, url, name, None, None, None, "error"))
                        else:
                            data = zf.read(info)
                            rows.add((rid, url, name, target, len(data), _md5(data), "ok"))
            except zipfile.BadZipFile:
                rows.add((rid, url, None, None, None, None, "error"))
    return rows


def test_lines_and_tokens_of_pieces():
    text = b"one two\r\nthree\x0bfour\r\rfive\n\xff six"
    for size in (1, 2, 3, 5, 100):
        pieces = [text[i : i + size] for i in range(0, len(text), size)]
        assert fx.lines_and_tokens(pieces) == (5, 6)
    assert fx.lines_and_tokens([]) == (0, 0)
    assert fx.lines_and_tokens([b"a\r"]) == (1, 1)
