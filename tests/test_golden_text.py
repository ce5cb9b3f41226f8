"""Text jobs on hand-made corpora: tokens, opinion words and the part-of-speech profile."""

import os

from ratelens.plans import reports, text


def texts(spark, lines):
    return spark.createDataFrame([("r1", i + 1, t) for i, t in enumerate(lines)], "review_id string, line_no int, text string")


def lexicon(spark, positive, negative):
    rows = [("positive", i + 1, w) for i, w in enumerate(positive)] + [
        ("negative", i + 1, w) for i, w in enumerate(negative)
    ]
    return spark.createDataFrame(rows, "list_name string, line_no int, value string")


CORPUS = ["good Good good, good", " bad\tsharp\fa+ ", "", "good\u000bbad good bad top-notch"]


def test_sentiment_totals(spark):
    lex = lexicon(spark, ["good", "good", "sharp", "a+", "top-notch"], ["bad", "sharp", "bad\r"])
    got = sorted(tuple(r) for r in text.sentiment_totals(texts(spark, CORPUS), lex).collect())
    assert got == [("negative", 2), ("positive", 5)]


def test_label_without_matches_has_no_row(spark):
    lex = lexicon(spark, ["good"], ["bad"])
    got = [tuple(r) for r in text.sentiment_totals(texts(spark, CORPUS[:1]), lex).collect()]
    assert got == [("positive", 2)]


def test_sentiment_report_lines(spark):
    lex = lexicon(spark, ["good"], ["bad"])
    got = sorted(r.line for r in reports.sentiment_report_lines(texts(spark, CORPUS[:2]), lex).collect())
    assert got == ["Total count of negative words:\t1", "Total count of positive words:\t2"]


DICTIONARY = [
    "level\\V", "level\\NA", "refer\\t", "quick\\Av", "often\\v", "about\\P", "while\\C", "hello\\!",
    "their\\r", "sleep\\i", "write\\V", "today\\h", "stats\\N", "stats\\pN", "noon\\N", "Level\\N",
    "racecar\\N", "ice cream\\h", "ab\U0001F600c\\N", "blank\\", "", "nobackslash", "weird\\Dx",
]
POS_CORPUS = [
    "level level Level refer quick often about while hello their",
    "sleep write today stats noon racecar level, unknown ice cream ab\U0001F600c weird",
]


def dictionary(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(DICTIONARY)], "line_no int, value string")


def test_pos_profile(spark):
    got = {r.length: (r.total, r.palindromes, dict(r.pos_counts)) for r in
           text.pos_profile(texts(spark, POS_CORPUS), dictionary(spark)).collect()}
    assert got == {
        5: (14, 3, {"Adjective": 1, "Adverb": 1, "Conjunction": 1, "Interjection": 1, "Noun": 5,
                    "Preposition": 1, "Pronoun": 1, "Verb": 3}),
        7: (1, 1, {"Noun": 1}),
    }


def test_pos_report_last_line(spark):
    got = [r.line for r in reports.pos_report_lines(texts(spark, POS_CORPUS), dictionary(spark)).orderBy("length").collect()]
    assert got[-1] == "Length:7\t{Total Count: 1 ={Palindromes: 1 ={Noun=1}}}"


def test_dictionary_last_line_wins_and_skips_short_lines(spark):
    from ratelens.sources.dictionary import read_pos_dictionary

    got = {r.word: (r.tags, r.pos) for r in read_pos_dictionary(dictionary(spark)).collect()}
    assert got["level"] == ("NA", "Noun") and got["stats"] == ("pN", None) and got["weird"] == ("Dx", None)
    assert "blank" not in got and "" not in got and "nobackslash" not in got


def test_token_lengths_in_utf16_units(spark):
    got = {r.length: r.n_occurrences for r in text.token_length_histogram(texts(spark, ["ab\U0001F600c x"])).collect()}
    assert got == {5: 1, 1: 1}


def test_dictionary_from_text_file_keeps_line_order(spark, tmp_folder):
    import os

    from ratelens.sources.dictionary import dictionary_lines_from_text, read_pos_dictionary

    path = os.path.join(tmp_folder, "dict.txt")
    with open(path, "wb") as f:
        f.write(b"level\\V\r\nlevel\\NA\rrefer\\t\nx\n")
    df = dictionary_lines_from_text(spark, path)
    assert [tuple(r) for r in df.collect()] == [(1, "level\\V"), (2, "level\\NA"), (3, "refer\\t"), (4, "x")]
    assert {r.word: r.line_no for r in read_pos_dictionary(df).collect()} == {"level": 2, "refer": 3}


def test_lexicon_from_text_files(spark, tmp_folder):
    import os

    from ratelens.sources.lexicon import lexicon_from_texts, read_lexicon

    pos, neg = os.path.join(tmp_folder, "p.txt"), os.path.join(tmp_folder, "n.txt")
    with open(pos, "wb") as f:
        f.write(b"good\r\ngood\r\nsharp\r\n")
    with open(neg, "wb") as f:
        f.write(b"bad\nsharp\n")
    got = sorted(tuple(r) for r in read_lexicon(lexicon_from_texts(spark, {"positive": pos, "negative": neg})).collect())
    assert got == [("bad", "negative"), ("good", "positive"), ("sharp", "negative"), ("sharp", "positive")]


def test_read_lines_numbers_split_files(spark, tmp_folder):
    import os

    from ratelens.sources.tables import read_lines

    path = os.path.join(tmp_folder, "big.txt")
    # Made-up lines for the test, with all three line endings.
    lines = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    ends = ["\n", "\r\n", "\r"]
    with open(path, "w", newline="") as f:
        for i, line in enumerate(lines):
            f.write(line + ends[i % 3])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, path)
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_read_lines_replaces_invalid_bytes(spark, tmp_folder):
    from ratelens.sources.tables import read_lines

    path = os.path.join(str(tmp_folder), "made-up-bytes.txt")
    with open(path, "wb") as out:
        out.write(b"caf\xc3\xa9\nbad \xff byte\n")  # deliberately invalid, made up for the test
    assert [r.value for r in read_lines(spark, path).orderBy("line_no").collect()] == ["café", "bad � byte"]
