"""Review ranking jobs on hand-made lines with junk ratings, ties and a header."""

import math

from ratelens.plans import reports, reviews

# Invented feed lines, made up for the test.
REVIEW_LINES = [
    "review_id^user_id^business_id^stars",
    "r01^u1^A^5.0",
    "r02^u2^A^4.0",
    "r03^u1^B^5",
    "r04^u2^B^oops",
    "r05^u1^C^ 3.0d",
    "r06^u1^D^",
    "r07^u1^E^2.5^^",
    "r08^u1^F^5.0^extra",
    "r09^u1^^1e0",
    "r10^u1^G^inf",
    "r11^u1^H^NaN",
    "r12^u1^I^5.0",
    "r13^u1^J^5.0",
    "r14^u1^K^-1",
    "r15^u1^L^Infinity",
]


def lines(spark, values=REVIEW_LINES):
    from datetime import datetime

    rows = [("f.txt", i + 1, datetime(2020, 1, 1), datetime(2020, 1, 2), v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "source_file string, line_no long, written_at timestamp, landed_at timestamp, value string"
    )


def _norm(rows):
    return [(r[1], "nan" if math.isnan(r[2]) else r[2]) for r in rows]


def test_top_rated(spark):
    got = _norm(reviews.top_rated(lines(spark)).collect())
    assert got == [("H", "nan"), ("L", math.inf), ("I", 5.0), ("J", 5.0), ("A", 4.5),
                   ("C", 3.0), ("B", 2.5), ("E", 2.5), ("", 1.0), ("G", 0.0)]


def test_bottom_rated(spark):
    got = _norm(reviews.bottom_rated(lines(spark)).collect())
    assert got == [("K", -1.0), ("G", 0.0), ("business_id", 0.0), ("", 1.0), ("B", 2.5),
                   ("E", 2.5), ("C", 3.0), ("A", 4.5), ("I", 5.0), ("J", 5.0)]


def test_rating_parse_rules(spark):
    values = ["5", "5.0", " 3.0d", "oops", "inf", "NaN", "-Infinity", "+Infinity", "1e0", "5.", ".5",
              "0x1p2", "4,0", "1_0", "3F", "\t4\n", "-NaN", "NaNd"]
    df = lines(spark, [f"r^u^b^{v}" for v in values])
    got = [r.rating for r in reviews.parse_reviews(df).orderBy("line_no").collect()]
    expect = [5.0, 5.0, 3.0, 0.0, 0.0, "nan", -math.inf, math.inf, 1.0, 5.0, 0.5, 0.0, 0.0, 0.0, 3.0,
              4.0, "nan", 0.0]
    assert ["nan" if isinstance(g, float) and math.isnan(g) else g for g in got] == expect


def test_rating_report_lines(spark):
    got = [r.line for r in reports.rating_report_lines(lines(spark)).orderBy("rank").collect()]
    assert got[:3] == ["H\tNaN", "L\tInfinity", "I\t5.0"]
    assert got[4] == "A\t4.5"


def test_review_upsert_latest_landed_wins(spark):
    from datetime import datetime

    rows = [
        ("a.txt", 1, datetime(2020, 1, 1), datetime(2020, 1, 2), "r1^u^b^3"),
        ("b.txt", 4, datetime(2020, 1, 1), datetime(2020, 3, 1), "r1^u^b^5"),
        ("b.txt", 4, datetime(2020, 1, 1), datetime(2020, 3, 1), "r1^u^b^5"),
        ("a.txt", 2, None, datetime(2020, 1, 2), "review_id^user_id^business_id^stars"),
        ("a.txt", 3, None, datetime(2020, 1, 2), "^u^b^4"),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, written_at timestamp, landed_at timestamp, value string")
    got = [(r.review_id, r.rating, r.n_versions) for r in reviews.review_upsert(df).collect()]
    assert got == [("r1", 5.0, 2)]


def test_review_burst_days(spark):
    from datetime import datetime, timedelta

    # Made-up feed for the test: one review every ten days, then six on one day.
    rows = []
    day0 = datetime(2021, 1, 1, 12)
    for i in range(6):
        rows.append(("a.txt", i + 1, day0 + timedelta(days=10 * i), day0 + timedelta(days=10 * i, hours=1), f"q{i}^u{i}^B^4"))
    burst_day = day0 + timedelta(days=55)
    for i in range(6):
        rows.append(("b.txt", i + 1, burst_day, burst_day + timedelta(hours=1), f"z{i}^v{i}^B^5"))
    df = spark.createDataFrame(rows, "source_file string, line_no long, written_at timestamp, landed_at timestamp, value string")
    got = [(r.day.isoformat(), r.n_reviews) for r in reviews.review_burst_days(df).collect()]
    assert got == [("2021-02-25", 6)]
