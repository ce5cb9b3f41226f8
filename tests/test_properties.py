"""Property tests: parsing and token rules against plain Python, and invariants."""

import math
import os
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratelens.plans import reviews, text
from ratelens.sources.listings import parse_businesses
from ratelens.sources.reviews import parse_reviews

PIECES = st.sampled_from(["b1", "", " ", "^", "^^", "NY", "a,b", " ", "\t", "\u000b", "xé", "\U0001F600", "List(A, B)"])
LINES = st.lists(st.lists(PIECES, max_size=6).map("".join), min_size=1, max_size=30)
RATINGS = st.sampled_from(["5", "4.0", " 3 ", "\t2.5\n", "1e0", ".5", "5.", "-1", "+4", "NaN", "-Infinity", "inf",
                           "0x1p2", "4,0", "3d", "2F", "", "five", "1_0", "NaNd", "7e-1"])

FAST = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_fields(value):
    return value.rstrip("^").split("^")


def py_rating(text_value):
    t = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", text_value)
    if not re.fullmatch(r"[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)", t, flags=re.ASCII):
        return 0.0
    return float(re.sub(r"[fFdD]$", "", t))


def _frame(spark, values, schema_extra=""):
    from datetime import datetime

    rows = [("f", i + 1, datetime(2020, 1, 1), datetime(2020, 1, 2), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no long, written_at timestamp, landed_at timestamp, value string")


@FAST
@given(values=LINES)
def test_listing_fields_follow_the_split_rule(spark, values):
    df = _frame(spark, values).drop("written_at").withColumnRenamed("landed_at", "loaded_at")
    got = [(r.business_id, r.address, r.categories, r.n_fields) for r in parse_businesses(df).orderBy("line_no").collect()]
    expect = []
    for v in values:
        f = py_fields(v)
        expect.append((f[0], f[1] if len(f) > 1 else None, f[2] if len(f) > 2 else None, len(f)))
    assert got == expect


@FAST
@given(ratings=st.lists(RATINGS, min_size=1, max_size=20))
def test_ratings_follow_the_decimal_rule(spark, ratings):
    df = _frame(spark, [f"r^u^b^{r}" for r in ratings])
    got = [r.rating for r in parse_reviews(df).orderBy("line_no").collect()]
    expect = [py_rating(r) for r in ratings if len(py_fields(f"r^u^b^{r}")) == 4]
    assert len(got) == len(expect)
    for g, e in zip(got, expect):
        assert (math.isnan(g) and math.isnan(e)) or g == e


@FAST
@given(values=LINES)
def test_word_counts_follow_the_token_rule(spark, values):
    df = spark.createDataFrame([("r", i + 1, v) for i, v in enumerate(values)], "review_id string, line_no int, text string")
    got = {r.token: r.n for r in text.word_counts(df).collect()}
    expect = Counter(t for v in values for t in re.findall(r"[^ \t\n\r\f]+", v))
    assert got == dict(expect)


def test_rankings_survive_repartitioning(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    a = [tuple(r) for r in reviews.bottom_rated(lines).collect()]
    b = [tuple(r) for r in reviews.bottom_rated(lines.repartition(13)).collect()]
    assert a == b


def test_pos_histogram_sums_to_total(spark, sf0001):
    texts = spark.read.parquet(os.path.join(sf0001, "review_texts.parquet"))
    dictionary = spark.read.parquet(os.path.join(sf0001, "pos_dictionary_lines.parquet"))
    for r in text.pos_profile(texts, dictionary).collect():
        assert sum(r.pos_counts.values()) == r.total and r.palindromes <= r.total
