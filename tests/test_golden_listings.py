"""Listing jobs on small hand-made lines with malformed rows, copies and ties."""

from ratelens.plans import listings

# Invented listing lines, made up for the test.
BUSINESS_LINES = [
    "b01^1 Elm St Palo Alto, CA 94301^List(Restaurants, Thai)",
    "b02^1 Elm St Palo Alto, CA 94301^List(Books)",
    "b02^1 Elm St Palo Alto, CA 94301^List(Books)",
    "b03^2 Oak St Palo Alto, CA 94301^List(Bars)^^",
    "b04^3 Ash St Palo Alto, CA 94301^List(Bars)^extra",
    "b05^4 Fir St Palo Alto, CA 94301^",
    "b06^5 Bay St palo alto, CA 94306^List(Cafes)",
    "b07^9 Main St Troy, NY 12180^List(Restaurants)",
    "b07^8 Main St Troy, NY 12180^List(Restaurants)",
    "b07^0 Main St Troy, NY 12180^List(Books)",
    "b08^SUNY Plaza, Suite 4, Austin, TX 78701^List(Pop-Up Restaurants)",
    'b09^"7 Pier St Troy, NY 12180^List(Restaurants)^extra',
    "b10^Nowhere^List(Parks)",
    "b11^Trailing,,^List(Parks)",
    "b12^Gap,,CA^List(Parks)",
    "b13^only two",
]


def lines(spark, values=BUSINESS_LINES):
    from datetime import datetime

    rows = [("f1.txt", i + 1, datetime(2020, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no long, loaded_at timestamp, value string")


def test_parse_counts_fields(spark):
    got = {(r.business_id, r.n_fields) for r in listings.parse_businesses(lines(spark)).collect()}
    assert ("b03", 3) in got and ("b05", 2) in got and ("b04", 4) in got and ("b13", 2) in got


def test_empty_line_has_one_field(spark):
    got = listings.parse_businesses(lines(spark, ["", "^^^"])).collect()
    assert [(r.business_id, r.address, r.n_fields) for r in got] == [("", None, 1), ("", None, 1)]


def test_count_by_address(spark):
    got = sorted(tuple(r) for r in listings.count_by_address(lines(spark)).collect())
    assert got == [("1 Elm St Palo Alto, CA 94301", 3), ("2 Oak St Palo Alto, CA 94301", 1)]


def test_find_businesses_filters_before_dedupe(spark):
    got = sorted(tuple(r) for r in listings.find_businesses(lines(spark)).collect())
    assert got == [
        ("b07", "8 Main St Troy, NY 12180"),
        ("b08", "SUNY Plaza, Suite 4, Austin, TX 78701"),
        ("b09", '"7 Pier St Troy, NY 12180'),
    ]


def test_top_address_segments_skips_missing_pieces(spark):
    got = [tuple(r) for r in listings.top_address_segments(lines(spark)).collect()]
    assert got == [
        (1, " CA 94301", 5),
        (2, " NY 12180", 4),
        (3, "", 1),
        (4, " CA 94306", 1),
        (5, " Suite 4", 1),
    ]


def test_business_upsert_latest_wins_and_repeats_change_nothing(spark):
    from datetime import datetime

    rows = [
        ("s1/a.txt", 1, datetime(2020, 1, 1), "x^old addr^List(A)"),
        ("s2/a.txt", 1, datetime(2021, 1, 1), "x^new addr^List(B)"),
        ("s2/a.txt", 1, datetime(2021, 1, 1), "x^new addr^List(B)"),
        ("s2/b.txt", 5, datetime(2021, 1, 1), "y^y addr^List(C)"),
        ("s2/c.txt", 2, datetime(2021, 1, 1), "y^y later file^List(C)"),
        ("s3/a.txt", 1, datetime(2022, 1, 1), "^empty id^List(D)"),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, loaded_at timestamp, value string")
    got = {r.business_id: (r.address, r.first_seen.year) for r in listings.business_upsert(df).collect()}
    assert got == {"x": ("new addr", 2020), "y": ("y later file", 2021)}
    # Merging snapshots one at a time, in any order, gives the same table.
    parts = [df.where(f"source_file like '{p}%'") for p in ("s3", "s1", "s2")]
    current = None
    for part in parts + parts[:1]:
        current = listings.merge_listing_snapshot(current, part).cache()
    merged = {r.business_id: (r.address, r.first_seen.year) for r in current.collect()}
    assert merged == got


def test_address_history_versions(spark):
    from datetime import datetime

    rows = [
        ("a", 1, datetime(2020, 1, 1), "x^A^List(1)"),
        ("b", 1, datetime(2020, 2, 1), "x^A^List(1)"),
        ("c", 1, datetime(2020, 3, 1), "x^B^List(1)"),
        ("d", 1, datetime(2020, 4, 1), "x^A^List(1)"),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, loaded_at timestamp, value string")
    got = [(r.address, r.valid_from.month, r.valid_to.month if r.valid_to else None, r.is_current)
           for r in listings.business_address_history(df).orderBy("valid_from").collect()]
    assert got == [("A", 1, 3, False), ("B", 3, 4, False), ("A", 4, None, True)]


def test_missing_segment_can_fail_the_job(spark):
    import pytest

    with pytest.raises(Exception, match="no second comma-separated piece"):
        listings.top_address_segments(lines(spark), on_error="fail").collect()


def test_stored_tables_ignore_repeats_and_order(spark, sf0001, tmp_folder):
    import os

    from ratelens.plans import reviews
    from ratelens.testing.compare import same_rows

    blines = spark.read.parquet(os.path.join(sf0001, "business_lines.parquet"))
    files = [r.source_file for r in blines.select("source_file").distinct().orderBy("source_file").collect()]
    order = files[::-1] + files[:2]
    table, state = os.path.join(tmp_folder, "listings"), os.path.join(tmp_folder, "history")
    for f in order:
        part = blines.where(blines.source_file == f)
        current = listings.apply_listing_snapshot(spark, table, part)
        history = listings.apply_history_snapshot(spark, state, part)
    ok, msg = same_rows([tuple(r) for r in current.collect()], [tuple(r) for r in listings.business_upsert(blines).collect()])
    assert ok, msg
    ok, msg = same_rows([tuple(r) for r in history.collect()], [tuple(r) for r in listings.business_address_history(blines).collect()])
    assert ok, msg

    rlines = spark.read.parquet(os.path.join(sf0001, "review_lines.parquet"))
    rfiles = [r.source_file for r in rlines.select("source_file").distinct().orderBy("source_file").collect()]
    rtable = os.path.join(tmp_folder, "reviews")
    chunks = [rfiles[i::3] for i in range(3)]
    for chunk in chunks[::-1] + chunks[:1]:
        stored = reviews.apply_review_file(spark, rtable, rlines.where(rlines.source_file.isin(chunk)))
    ok, msg = same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in reviews.review_upsert(rlines).collect()])
    assert ok, msg
