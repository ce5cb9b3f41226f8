"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file states its version in its first record; the version decides which
fields a record's header line holds. The last field is the length of what follows.
Conversion reads by these lengths and writes the same content as WARC records,
with identifiers, timestamps, types and digests made from what the old record holds.
Content that is there already is written once, and other records refer to it.

Each task reads and writes whole archive files in a stream, one record at a
time, so contents are never shuffled: the first pass returns digests only, and the second
is told which records repeat another one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.rows import ARROW_TYPES
from ratelens.operators.files import filesystem, write_atomic
from ratelens.operators.workspace import scratch_dir, ship_library

# The fields of a record's header line after URL, address, date and type, by version.
HEADER_LINES = {
    b"1": re.compile(rb"(?P<url>\S.*) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<type>\S.*) (?P<length>\d+)\s*"),
    b"2": re.compile(
        rb"(?P<url>\S.*) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<type>\S.*) (?P<status>\S+) (?P<checksum>\S+)"
        rb" (?P<location>\S+) (?P<offset>\d+) (?P<file>\S+) (?P<length>\d+)\s*"
    ),
}
REPEATED_CONTENT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
ROWS_AT_ONCE, BYTES_AT_ONCE = 512, 16 << 20


class OldRecord(NamedTuple):
    number: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes
    complete: bool


def is_packed(path: str) -> bool:
    return path.endswith(".gz")


def open_archive(path: str) -> BinaryIO:
    """A stream of an archive's content, unpacked if its name ends with ``.gz``."""
    fs, local = filesystem(path)
    source = fs.open_input_stream(local, compression=None)
    return gzip.GzipFile(fileobj=source) if is_packed(path) else source


def read_old_records(stream: BinaryIO) -> Iterator[OldRecord]:
    """The records of an ARC file, its version block first.

    Lines between records that are no header of the stated version are passed over,
    so reading goes on behind a record with a wrong length. A record that the end of the file cuts short is
    returned as far as it goes, with ``complete`` false.
    """
    source, header, number = io.BufferedReader(stream, 1 << 20), HEADER_LINES[b"1"], 0
    while line := source.readline():
        found = header.fullmatch(line)
        if not found:
            continue
        length = int(found["length"])
        block = source.read(length)
        if number == 0 and found["url"].startswith(b"filedesc:"):
            header = HEADER_LINES.get(block[:1], header)
        text = {k: found[k].decode("utf-8", "replace") for k in ("url", "ip", "date", "type")}
        yield OldRecord(number, text["url"], text["ip"], text["date"], text["type"], block, len(block) == length)
        number += 1


def payload_start(block: bytes) -> int:
    """Where the content behind the HTTP headers starts; 0 for a block without such headers."""
    if not block.startswith(b"HTTP/"):
        return 0
    ends = [(at + len(end)) for end in (b"\r\n\r\n", b"\n\n") if (at := block.find(end)) >= 0]
    return min(ends, default=len(block))


def digest(data: bytes | memoryview) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(path: str, number: int) -> str:
    """The same identifier whenever a record is converted: from the archive's name and the record's number."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{posixpath.basename(path)}#{number}')}"


def timestamp(date: str) -> str:
    """``YYYYMMDD[hh[mm[ss]]]`` as WARC writes it."""
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def new_record(path: str, old: OldRecord, repeats: dict[int, tuple[str, str, str]]) -> bytes:
    """The WARC record for an ARC record; ``repeats`` names what a repeated content refers to."""
    start = payload_start(old.block)
    fields = {"WARC-Record-ID": f"<{record_id(path, old.number)}>", "WARC-Date": timestamp(old.date)}
    block = old.block
    if old.url.startswith("filedesc:"):
        kind, content_type = "warcinfo", "application/warc-fields"
        fields["WARC-Filename"] = posixpath.basename(path)
        origin = " ".join(block.decode("utf-8", "replace").split("\n")[0].split())
        block = f"description: converted from ARC\r\nformat: {origin}\r\n".encode()
    else:
        kind = "response" if start else "resource"
        content_type = "application/http; msgtype=response" if start else old.content_type
        fields |= {"WARC-Target-URI": old.url, "WARC-IP-Address": old.ip, "WARC-Payload-Digest": f"sha1:{digest(memoryview(block)[start:])}"}
        if old.ip in ("0.0.0.0", "-"):
            del fields["WARC-IP-Address"]
        if not old.complete:
            fields["WARC-Truncated"] = "unspecified"
        if old.number in repeats:
            kind, block = "revisit", block[:start]
            first, url, date = repeats[old.number]
            fields |= {"WARC-Profile": REPEATED_CONTENT, "WARC-Refers-To": f"<{first}>"}
            fields |= {"WARC-Refers-To-Target-URI": url, "WARC-Refers-To-Date": timestamp(date)}
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in ({"WARC-Type": kind} | fields).items())
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_new_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by names in lower case, and block of every record of a WARC file."""
    source = io.BufferedReader(stream, 1 << 20)
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, source.read(int(fields["content-length"]))


def per_archive(archives: DataFrame, each: Callable[..., Iterator[tuple]], fields: dict[str, str]) -> DataFrame:
    """Call ``each`` with the values of every row of ``archives``, each archive in a task of its own, and return what it yields."""
    ship_library(archives.sparkSession)
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields.items()])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for values in batch.to_pylist():
                for made in each(**values):
                    rows.append(made)
                    size += sum(len(v) for v in made if isinstance(v, bytes))
                    if len(rows) == ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
                        yield packed(rows)
                        rows, size = [], 0
        if rows:
            yield packed(rows)

    # A number of its own keeps Spark from merging these tasks, whose input is only a path.
    spread = archives.repartition(max(1, archives.count()))
    return spread.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def describe_old_records(archives: DataFrame) -> DataFrame:
    """One row per record of the ARC files at ``path``, without its content.

    ``path, number, record_id, url, date, http_head, payload_bytes, payload_digest``;
    ``http_head`` is null for records that are no HTTP responses.
    """

    def each(path: str) -> Iterator[tuple]:
        with open_archive(path) as stream:
            for old in read_old_records(stream):
                if not old.url.startswith("filedesc:"):
                    start = payload_start(old.block)
                    head = old.block[:start].decode("utf-8", "replace") if start else None
                    content = memoryview(old.block)[start:]
                    yield path, old.number, record_id(path, old.number), old.url, old.date, head, len(content), digest(content)

    fields = {"path": "string", "number": "long", "record_id": "string", "url": "string", "date": "string"}
    fields |= {"http_head": "string", "payload_bytes": "long", "payload_digest": "string"}
    return per_archive(archives.select("path"), each, fields)


def convert_archives(archives: DataFrame, folder: str, first_by: Column | None = None, smallest_repeat: int = 0) -> DataFrame:
    """Write every ARC file at ``path`` as a packed WARC file in ``folder``; return ``path`` and counts of the new files.

    Of HTTP responses with equal content of at least ``smallest_repeat`` bytes, the first by ``first_by`` (an
    expression over :func:`describe_old_records`, by default the date) is kept whole, and
    others become ``revisit`` records that refer to it. File names must differ, since
    they name the new files and records. An archive without records gives an empty file.
    """
    spark = archives.sparkSession
    order = F.struct((F.col("date") if first_by is None else first_by).alias("by"), "path", "number")
    path = scratch_dir(spark, "old-records")
    described = describe_old_records(archives).where((F.col("payload_bytes") >= smallest_repeat) & F.col("http_head").isNotNull())
    described.select("path", "number", "record_id", "url", "date", "payload_digest", order.alias("order")).write.parquet(path)
    records = spark.read.parquet(path)
    firsts = records.groupBy("payload_digest").agg(
        F.min_by(F.struct("record_id", "url", "date"), "order").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    repeats = records.join(firsts.where("copies > 1"), "payload_digest").where(F.col("record_id") != F.col("first.record_id"))
    # No more than one file's records come together.
    by_file = repeats.groupBy("path").agg(
        F.collect_list(F.struct("number", F.col("first.record_id").alias("id"), F.col("first.url").alias("url"), F.col("first.date").alias("date"))).alias("repeats")
    )

    def each(path: str, repeats: list[dict] | None) -> Iterator[tuple]:
        known = {r["number"]: (r["id"], r["url"], r["date"]) for r in repeats or []}
        name = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(path)) + ".warc.gz"
        fs, base = filesystem(folder)
        n_records = 0

        def written(stream: BinaryIO) -> Iterator[bytes]:
            nonlocal n_records
            for old in read_old_records(stream):
                n_records += 1
                yield gzip.compress(new_record(path, old, known), mtime=0)

        with open_archive(path) as stream:
            size, _ = write_atomic(fs, posixpath.join(base, name), written(stream))
        yield f"{folder.rstrip('/')}/{name}", n_records, len(known), size

    out = scratch_dir(spark, "converted-archives")
    told = archives.select("path").distinct().join(by_file, "path", "left")
    fields = {"path": "string", "n_records": "long", "n_revisits": "long", "n_bytes": "long"}
    per_archive(told, each, fields).write.parquet(out)
    return spark.read.parquet(out)


def read_archives(archives: DataFrame, contents: bool = True) -> DataFrame:
    """One row per record of the WARC files at ``path``, but for their descriptions of themselves.

    ``record_id, record_type, url, date, http_head, payload, payload_bytes, payload_digest, refers_to``. The digest of content that is there
    is computed anew. A ``revisit`` has the digest of the content it refers to, and neither ``payload`` nor
    ``payload_bytes``. Without ``contents``, ``payload`` is null throughout.
    """

    def each(path: str) -> Iterator[tuple]:
        with open_archive(path) as stream:
            for fields, block in read_new_records(stream):
                kind = fields["warc-type"]
                if kind == "warcinfo":
                    continue
                start = payload_start(block)
                head = block[:start].decode("utf-8", "replace") if start else None
                content, size = block[start:], len(block) - start
                found = digest(content)
                if kind == "revisit":
                    content = size = None
                    found = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                refers_to = fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None
                ids = fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), fields["warc-date"]
                yield *ids, head, content if contents else None, size, found, refers_to

    fields = {"record_id": "string", "record_type": "string", "url": "string", "date": "string", "http_head": "string"}
    fields |= {"payload": "binary", "payload_bytes": "long", "payload_digest": "string", "refers_to": "string"}
    return per_archive(archives.select("path"), each, fields)


def resolve_repeats(records: DataFrame, key: Column) -> DataFrame:
    """Give every ``revisit`` the size of the content it refers to, and replace ``refers_to`` by the ``key`` of that record.

    ``records`` is the output of :func:`read_archives`.
    """
    referred = records.where("refers_to is not null").select("refers_to").distinct()
    there = records.where("record_type != 'revisit'").select(F.col("record_id").alias("refers_to"), key.alias("first_key"), F.col("payload_bytes").alias("first_bytes"))
    there = there.join(referred, "refers_to", "left_semi")
    joined = records.join(there, "refers_to", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "first_bytes"))
    return joined.withColumn("refers_to", F.col("first_key")).drop("first_key", "first_bytes")
