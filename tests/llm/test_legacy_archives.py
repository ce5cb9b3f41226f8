"""Converting ARC files to WARC and back to their contents. All archives are made up for the test."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from ratelens.llm import legacy_archives as la

FIRST = b"filedesc://old.arc 0.0.0.0 19970101000000 text/plain 74\n1 0 Some Crawler\nURL IP-address Archive-date Content-type Archive-length\n\n"
FIELDS_2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
PAGE = b"HTTP/1.0 200 OK\r\nContent-type: text/html\r\n\r\n"


def version_1(records):
    return FIRST + b"".join(b"\n%s 10.0.0.1 %s %s %d\n%s" % (url, date, kind, len(block), block) for url, date, kind, block in records)


def version_2(records):
    block = b"2 0 Other Crawler\n" + FIELDS_2 + b"\n\n"
    out = gzip.compress(b"filedesc://new.arc 0.0.0.0 20010101 text/plain %d\n%s" % (len(block), block))
    for url, date, kind, block in records:
        out += gzip.compress(b"\n%s 10.0.0.2 %s %s 200 abc - 17 new.arc %d\n%s" % (url, date, kind, len(block), block))
    return out


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def convert(spark, folder, files, **options):
    paths = []
    for name, data in files.items():
        with open(f"{folder}/{name}", "wb") as out:
            out.write(data)
        paths.append((f"{folder}/{name}", "x"))
    new = la.convert_archives(spark.createDataFrame(paths, "path string, repeats string"), folder + "/new", **options)
    rows = la.read_archives(new).collect()
    return {r["url"]: r for r in rows}, new


def test_both_versions_keep_their_contents(spark, tmp_folder):
    long_page = PAGE + b"\nhttp://not.a/header 1.1.1.1 19990101000000 text/html 5\n" * 30000
    old = [
        (b"http://a.example/one", b"19970304050607", b"text/html", PAGE + b"first\n\n"),
        (b"http://a.example/with space", b"199703040506", b"text/html; charset=x", PAGE),
        (b"dns:a.example", b"19970304050607", b"text/dns", b"a.example 10.0.0.1"),
        (b"http://a.example/long", b"19970304050607", b"text/html", long_page),
    ]
    new = [
        (b"http://b.example/same", b"20010304050607", b"text/html", PAGE + b"first\n\n"),
        (b"http://b.example/plain-ends", b"20010304050607", b"text/html", b"HTTP/1.1 200 OK\nA: b\n\nr\xc3\xa9sum\xc3\xa9 \xff"),
    ]
    got, files = convert(spark, tmp_folder, {"old.arc": version_1(old), "new.arc.gz": version_2(new), "none.arc": b""})
    assert sorted((r["path"].rsplit("/")[-1], r["n_records"], r["n_revisits"]) for r in files.collect()) == [
        ("new.warc.gz", 3, 1), ("none.warc.gz", 0, 0), ("old.warc.gz", 5, 0)
    ]
    for url, _, kind, block in old + new[1:]:
        start = block.index(b"\n\n") + 2 if b"plain" in url else len(PAGE) if block.startswith(b"HTTP") else 0
        record = got[url.decode()]
        assert record["record_type"] == ("response" if start else "resource")
        assert bytes(record["payload"]) == block[start:] and record["payload_digest"] == sha1(block[start:])
        assert record["payload_bytes"] == len(block) - start
    assert got["http://a.example/one"]["date"] == "1997-03-04T05:06:07Z"
    assert got["http://a.example/with space"]["date"] == "1997-03-04T05:06:00Z"
    again = got["http://b.example/same"]
    assert (again["record_type"], again["payload"], again["payload_digest"]) == ("revisit", None, sha1(b"first\n\n"))
    assert again["refers_to"] == got["http://a.example/one"]["record_id"]
    resolved = la.resolve_repeats(la.read_archives(files), F.col("url")).where("refers_to is not null").collect()
    assert [(r["url"], r["refers_to"], r["payload_bytes"]) for r in resolved] == [("http://b.example/same", "http://a.example/one", 7)]


def test_records_are_valid_members_with_true_lengths(spark, tmp_folder):
    page = (b"http://a.example/", b"19970304050607", b"text/html", PAGE + b"x")
    _, files = convert(spark, tmp_folder, {"old.arc": version_1([page, page])})
    data = open(files.first()["path"], "rb").read()
    text = gzip.decompress(data)
    assert data.count(b"\x1f\x8b\x08") == 3 and text.count(b"WARC/1.0\r\n") == 3
    for record in text.split(b"WARC/1.0\r\n")[1:]:
        head, block = record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n"))
        assert int(fields[b"Content-Length"]) == len(block) - 4 and block.endswith(b"\r\n\r\n")
        assert fields[b"WARC-Block-Digest"].decode() == "sha1:" + sha1(block[:-4])


def test_damaged_archives_lose_only_what_is_damaged(spark, tmp_folder):
    pages = [(b"http://a.example/%d" % i, b"19970304050607", b"text/html", PAGE + b"page %d" % i) for i in range(4)]
    whole = version_1(pages)
    wrong_length = whole.replace(b"text/html 51\n", b"text/html 20\n", 1)
    got, _ = convert(spark, tmp_folder, {"cut.arc": whole[:-3], "wrong.arc": wrong_length.replace(b"a.example", b"b.example")})
    assert bytes(got["http://a.example/2"]["payload"]) == b"page 2" and bytes(got["http://a.example/3"]["payload"]) == b"pag"
    assert [got[f"http://b.example/{i}"]["record_type"] for i in (1, 2)] == ["revisit", "revisit"]


def test_short_contents_may_repeat_and_order_chooses_the_first(spark, tmp_folder):
    pages = [(b"http://a.example/%d" % i, b"1997030405060%d" % i, b"text/html", PAGE + t) for i, t in enumerate((b"ab", b"ab", b"abcdef", b"abcdef"))]
    got, _ = convert(spark, tmp_folder, {"old.arc": version_1(pages)}, smallest_repeat=3, first_by=-F.substring("url", -1, 1).cast("int"))
    assert [got[f"http://a.example/{i}"]["record_type"] for i in range(4)] == ["response", "response", "revisit", "response"]


def test_no_archives(spark, tmp_folder):
    none = spark.createDataFrame([], "path string")
    new = la.convert_archives(none, tmp_folder)
    assert new.count() == 0 and la.read_archives(new).count() == 0
