"""Report jobs write ordered tab-separated lines and refuse an existing folder."""

import glob
import os

import pytest

from ratelens.plans import reports


def _read(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_count_by_address_report(spark, sf0001, tmp_folder):
    out = os.path.join(tmp_folder, "r1")
    reports.write_count_by_address(spark, os.path.join(sf0001, "business_lines.parquet"), out)
    lines = _read(out)
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8")) and all("\t" in line for line in lines)
    with pytest.raises(Exception):
        reports.write_count_by_address(spark, os.path.join(sf0001, "business_lines.parquet"), out)


def test_rating_report_in_rank_order(spark, sf0001, tmp_folder):
    out = os.path.join(tmp_folder, "r2")
    reports.write_rating_report(spark, os.path.join(sf0001, "review_lines.parquet"), out, "bottom")
    expected = [r.line for r in reports.rating_report_lines(
        spark.read.parquet(os.path.join(sf0001, "review_lines.parquet")), "bottom").orderBy("rank").collect()]
    assert _read(out) == expected and len(expected) == 10


def test_pos_report_in_length_order(spark, sf0001, tmp_folder):
    out = os.path.join(tmp_folder, "r3")
    reports.write_pos_report(
        spark, os.path.join(sf0001, "review_texts.parquet"), os.path.join(sf0001, "pos_dictionary_lines.parquet"), out
    )
    lengths = [int(line.split("\t")[0][len("Length:"):]) for line in _read(out)]
    assert lengths == sorted(lengths) and lengths


def test_text_lines_input(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)
    # Invented listing lines, made up for the test, with CRLF endings.
    with open(os.path.join(src, "a.txt"), "wb") as f:
        f.write(b"x1^1 Elm St Palo Alto, CA 94301^List(A)\r\nx2^1 Elm St Palo Alto, CA 94301^List(B)\r\nx3^Troy^List(C)\r\n")
    out = os.path.join(tmp_folder, "r4")
    reports.write_count_by_address(spark, src, out)
    assert _read(out) == ["1 Elm St Palo Alto, CA 94301\t2"]


def test_text_jobs_read_text_files(spark, tmp_folder):
    # Invented words, made up for the test: CRLF word lists and a text with a byte that is no valid UTF-8.
    files = {"text": b"good day\xff\nbad good\n", "positive": b"good\r\nfine\r\n", "negative": b"bad\r\n", "dictionary": b"level\\N\r\n"}
    paths = {name: os.path.join(tmp_folder, f"{name}.txt") for name in files}
    for name, data in files.items():
        with open(paths[name], "wb") as f:
            f.write(data)
    out = os.path.join(tmp_folder, "totals")
    reports.write_sentiment_report(spark, paths["text"], f"{paths['positive']},{paths['negative']}", out)
    assert _read(out) == ["Total count of positive words:\t2", "Total count of negative words:\t1"]
    with open(paths["text"], "wb") as f:
        f.write(b"a level \xff level\n")
    out = os.path.join(tmp_folder, "profile")
    reports.write_pos_report(spark, paths["text"], paths["dictionary"], out)
    assert _read(out) == ["Length:5\t{Total Count: 2 ={Palindromes: 2 ={Noun=2}}}"]


def test_quarantine_writes_both_sides(spark, sf0001, tmp_folder):
    from ratelens.plans import quality

    lines = spark.read.parquet(os.path.join(sf0001, "business_lines.parquet"))
    lines = lines.union(lines.limit(50))  # repeated lines
    good, bad = os.path.join(tmp_folder, "good"), os.path.join(tmp_folder, "bad")
    quality.write_business_quarantine(lines, good, bad)
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == lines.count()
    assert spark.read.parquet(bad).where("reason is null").count() == 0
