"""Executor-side file operations for ingest jobs.

These helpers run inside Python workers (``mapInPandas``) and write through
``pyarrow.fs``, so the same code reaches a local disk, HDFS or an object store.
Every write goes to a unique temporary name beside the target and is then
moved into place, so a retried or speculative task never leaves a partial
file, and the last complete attempt wins.
"""

from __future__ import annotations

import bz2
import functools
import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

CHUNK = 1 << 20
# A run of bytes other than space, tab, line feed, carriage return and form feed.
TOKEN = re.compile(rb"[^ \t\n\r\f]+")

# Suffix of a destination -> codec that removes one layer of compression.
CODEC_SUFFIXES = (".bz2", ".gz", ".deflate")


class DecodeError(Exception):
    """Compressed bytes that do not decode completely."""


def filesystem(root: str):
    """(filesystem, base path) for a storage root URI or local folder."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if "://" in root:
        fs, base = pafs.FileSystem.from_uri(root)
    else:
        fs, base = pafs.LocalFileSystem(), posixpath.abspath(root)
    return fs, base.rstrip("/")


def physical(base: str, logical: str) -> str:
    """Map a logical absolute path (``/landing/x``) under the storage base."""
    return base + "/" + logical.lstrip("/")


def write_atomic(fs, path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
    """Write chunks to ``path`` through a temporary name; return (bytes, md5 hex)."""
    parent = posixpath.dirname(path)
    fs.create_dir(parent, recursive=True)
    tmp = posixpath.join(parent, f".{posixpath.basename(path)}.tmp-{uuid.uuid4().hex}")
    digest = hashlib.md5()
    size = 0
    try:
        with fs.open_output_stream(tmp, compression=None) as out:
            for chunk in chunks:
                if chunk:
                    out.write(chunk)
                    digest.update(chunk)
                    size += len(chunk)
        fs.move(tmp, path)
    except BaseException:
        try:
            fs.delete_file(tmp)
        except Exception:
            pass
        raise
    return size, digest.hexdigest()


def read_chunks(fs, path: str) -> Iterator[bytes]:
    with fs.open_input_stream(path, compression=None) as src:
        while True:
            chunk = src.read(CHUNK)
            if not chunk:
                return
            yield chunk


@functools.lru_cache(maxsize=16)
def _storage_of(folder: str):
    return filesystem(folder)


def locate(path: str):
    """(filesystem, path in it) of a file given by its full location; clients are kept for later files."""
    fs, base = _storage_of(posixpath.dirname(path))
    return fs, posixpath.join(base, posixpath.basename(path))


def bytes_chunks(data: bytes) -> Iterator[bytes]:
    for i in range(0, len(data), CHUNK):
        yield data[i : i + CHUNK]


def size_and_md5(chunks: Iterable[bytes]) -> tuple[int, str]:
    digest = hashlib.md5()
    size = 0
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
    return size, digest.hexdigest()


def lines_and_tokens(chunks: Iterable[bytes]) -> tuple[int, int]:
    """Lines (ended by LF, CR, CRLF or the end of the file) and tokens of a text read in pieces."""
    lines = tokens = 0
    last = b""
    for chunk in filter(None, chunks):
        lines += chunk.count(b"\n") + chunk.count(b"\r") - chunk.count(b"\r\n") - (last == b"\r" and chunk[:1] == b"\n")
        tokens += len(TOKEN.findall(chunk)) - bool(TOKEN.match(last) and TOKEN.match(chunk))
        last = chunk[-1:]
    return lines + (last not in (b"", b"\n", b"\r")), tokens


def codec_of(name: str) -> str | None:
    for suffix in CODEC_SUFFIXES:
        if name.endswith(suffix):
            return suffix
    return None


def _decompressor(suffix: str):
    if suffix == ".bz2":
        return bz2.BZ2Decompressor()
    if suffix == ".gz":
        return zlib.decompressobj(16 + zlib.MAX_WBITS)
    return zlib.decompressobj(zlib.MAX_WBITS)


def decompress_chunks(suffix: str, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Remove one layer of ``suffix`` compression, streaming.

    Concatenated members (as ``cat a.gz b.gz`` makes) decode one after the
    other. Truncated or corrupt input raises :class:`DecodeError`.
    """
    dec = _decompressor(suffix)
    seen_any = False
    # Only the decoder's own errors mean bad data; an error while reading fails the task, which Spark retries.
    for data in chunks:
        while data:
            seen_any = True
            try:
                out = dec.decompress(data)
            except (OSError, EOFError, ValueError, zlib.error) as exc:
                raise DecodeError(str(exc)) from exc
            if out:
                yield out
            data = b""
            if dec.eof:
                data = dec.unused_data
                if data:
                    dec = _decompressor(suffix)
    if not seen_any or not dec.eof:
        raise DecodeError("compressed stream ended early")


def decompress_bytes(suffix: str, data: bytes) -> bytes:
    return b"".join(decompress_chunks(suffix, bytes_chunks(data)))


def zip_entries(data_or_file) -> list:
    """``ZipInfo`` entries in stored order; raises ``zipfile.BadZipFile`` when unreadable."""
    import zipfile

    src = io.BytesIO(data_or_file) if isinstance(data_or_file, (bytes, bytearray)) else data_or_file
    with zipfile.ZipFile(src) as zf:
        return list(zf.infolist())


def escapes_folder(name: str) -> bool:
    """True when a member name is absolute or has a ``..`` path segment."""
    n = name.replace("\\", "/")
    return n.startswith("/") or ".." in n.split("/")


def member_target(parent: str, name: str) -> str | None:
    """``parent/name`` normalised, or None when it would leave ``parent``."""
    n = name.replace("\\", "/")
    if n.startswith("/"):
        return None
    target = posixpath.normpath(posixpath.join(parent, n))
    if not target.startswith(parent.rstrip("/") + "/"):
        return None
    return target
