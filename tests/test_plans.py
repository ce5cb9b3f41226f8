"""Plan shapes: no Python in the line and text jobs, broadcast lookups, bounded top-k."""

from ratelens.plans import joined, listings, reviews, text


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_use_take_ordered(spark, sf0001):
    for df in (reviews.top_rated_in(spark, sf0001), reviews.bottom_rated_in(spark, sf0001),
               listings.top_address_segments_in(spark, sf0001)):
        df.collect()
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan or "TakeOrdered" in plan


def test_text_lookups_broadcast_and_stay_in_the_jvm(spark, sf0001):
    for df in (text.sentiment_totals_in(spark, sf0001), text.pos_profile_in(spark, sf0001)):
        df.collect()
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = listings.count_by_address_in(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_texts_are_matched_to_reviews_before_they_are_split(spark):
    texts = spark.createDataFrame(
        [("a", 1, "good food good"), ("a", 2, " good\t"), ("a", 2, " good\t"), ("b", 1, "food"),
         ("b", 2, None), ("b", 3, ""), ("c", 1, "other"), ("unknown", 1, "good"), (None, 1, "good")],
        "review_id string, line_no int, text string",
    )
    reviewed = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", None), ("silent", "y")], "review_id string, business_id string")
    words = joined.business_words(texts, reviewed)
    assert {tuple(r) for r in words.collect()} == {("x", "good", 4), ("x", "food", 2), (None, "other", 1)}
    plan = _plan(words)
    assert plan.index("Generate explode") < plan.index("Join")


def test_only_rarer_words_are_shuffled_for_their_totals(spark):
    counts = spark.createDataFrame(
        [("x", "the", 6), ("y", "the", 5), ("x", "odd", 1), ("y", "odd", 2), ("y", None, 1), (None, "the", 1)],
        "business_id string, word string, n long",
    )
    totals = joined.with_word_totals(counts, 10 * joined.USUAL_WORDS)
    expected = {("x", "the", 6, 12), ("y", "the", 5, 12), (None, "the", 1, 12), ("x", "odd", 1, 3), ("y", "odd", 2, 3)}
    rows = totals.select("business_id", "word", "n", "c").collect()
    assert len(rows) == 5 and {tuple(r) for r in rows} == expected
    plan = _plan(totals)
    assert "LeftAnti" in plan and "BroadcastHashJoin" in plan
