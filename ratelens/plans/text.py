"""Text jobs over review bodies: sentiment words, parts of speech, token statistics.

Texts are split into tokens inside each task (:func:`token_array`) and exploded;
the small side tables (opinion words, dictionary) are joined by broadcast after
a size check, so the token stream is probed in place and only matches reach
the shuffle. Per-word properties (length, class, palindrome) are computed once
on the dictionary side instead of once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.rating import is_star
from ratelens.functions.text import is_palindrome, token_array, token_count, utf16_length
from ratelens.functions.time import utc_month
from ratelens.operators.ranking import top_k
from ratelens.plans.reviews import STAR_REVIEWS_SQL, reduce_reviews, review_versions
from ratelens.plans.sql_parts import DICTIONARY_SQL, LEXICON_SQL, TOKENS_SQL
from ratelens.sources.dictionary import dictionary_entries, read_pos_dictionary
from ratelens.sources.lexicon import label_flags, read_lexicon
from ratelens.sources.tables import read_table

MIN_LONG_WORD = 5


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_texts")


def _lexicon_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon_lines")


def _dictionary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_dictionary_lines")


def tokens(texts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``*keep, token``."""
    return texts.select(*keep, F.explode(token_array("text")).alias("token"))


# ---------------------------------------------------------------- token statistics


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every distinct token, compared byte for byte."""
    return tokens(texts).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def word_counts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(_texts(spark, tables_dir))


WORD_COUNTS_SQL = f"WITH {TOKENS_SQL}\nSELECT token, count(*) AS n FROM token GROUP BY token"


def token_length_histogram(texts: DataFrame) -> DataFrame:
    """Per length in UTF-16 units: token occurrences and distinct tokens."""
    counts = word_counts(texts).select(utf16_length("token").alias("length"), "n")
    return counts.groupBy("length").agg(
        F.sum("n").cast("long").alias("n_occurrences"), F.count(F.lit(1)).alias("n_distinct")
    )


def token_length_histogram_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_length_histogram(_texts(spark, tables_dir))


TOKEN_LENGTH_HISTOGRAM_SQL = f"""
WITH {TOKENS_SQL},
w AS (SELECT token, count(*) AS n FROM token GROUP BY token)
SELECT CAST(length(token) + length(regexp_replace(token, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER) AS length,
       CAST(sum(n) AS BIGINT) AS n_occurrences, count(*) AS n_distinct
FROM w GROUP BY 1"""


def palindrome_counts(texts: DataFrame, min_length: int = MIN_LONG_WORD) -> DataFrame:
    """Palindromic tokens of at least ``min_length`` UTF-16 units and their occurrences."""
    pal = tokens(texts).where(is_palindrome("token") & (utf16_length("token") >= min_length))
    return pal.groupBy("token").agg(F.count(F.lit(1)).alias("n")).select(
        "token", utf16_length("token").alias("length"), "n"
    )


def palindrome_counts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return palindrome_counts(_texts(spark, tables_dir))


_U16 = "(length(token) + length(regexp_replace(token, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

PALINDROME_COUNTS_SQL = f"""
WITH {TOKENS_SQL}
SELECT token, CAST({_U16} AS INTEGER) AS length, count(*) AS n FROM token
WHERE token = reverse(token) AND {_U16} >= 5 GROUP BY token"""


def approx_top_words(texts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with their counts.

    The counts come from a combining aggregation (partial counts per task,
    merged per token), so they are exact and well within any stated error.
    """
    counts = word_counts(texts)
    top = top_k(counts, [F.col("n").desc(), F.col("token").asc()], k)
    return top.select("token", F.col("n").alias("n_est"))


def approx_top_words_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_words(_texts(spark, tables_dir))


def approx_vocabulary_size(texts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per UTF-16 length, plus a row with null length for all tokens."""
    t = tokens(texts).select("token", utf16_length("token").alias("length"))
    return t.rollup("length").agg(F.approx_count_distinct("token", rsd).alias("distinct_est"))


def approx_vocabulary_size_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_vocabulary_size(_texts(spark, tables_dir))


# ---------------------------------------------------------------- sentiment words


def sentiment_matches(texts: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token occurrences that equal an opinion word: ``*keep, token, label`` (one row per label)."""
    return tokens(texts, keep).join(lexicon.select(F.col("word").alias("token"), "label"), "token")


def sentiment_totals(texts: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """Corpus-wide occurrences of positive and of negative words; labels without matches have no row."""
    matches = sentiment_matches(texts, read_lexicon(lexicon_lines))
    return matches.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def sentiment_totals_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_totals(_texts(spark, tables_dir), _lexicon_lines(spark, tables_dir))


SENTIMENT_TOTALS_SQL = f"""
WITH {TOKENS_SQL}, {LEXICON_SQL}
SELECT label, count(*) AS n FROM token JOIN lexicon ON token.token = lexicon.word GROUP BY label"""


def review_sentiment_counts(texts: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """Per review id in the texts: lines, tokens, positive and negative occurrences and net."""
    flags = label_flags(read_lexicon(lexicon_lines)).withColumnRenamed("word", "token")
    # A line without tokens still gives one row, with neither place nor token.
    words = texts.select(
        "review_id", F.col("text").isNotNull().alias("has_text"), F.posexplode_outer(token_array("text")).alias("place", "token")
    )
    out = words.join(flags, "token", "left").groupBy("review_id").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_lines"),
        F.sum(F.when(F.col("has_text"), F.col("token").isNotNull().cast("long"))).alias("n_tokens"),
        F.sum(F.coalesce("is_positive", F.lit(0).cast("long"))).alias("n_positive"),
        F.sum(F.coalesce("is_negative", F.lit(0).cast("long"))).alias("n_negative"),
    )
    return out.withColumn("net", F.col("n_positive") - F.col("n_negative"))


def review_sentiment_counts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_sentiment_counts(_texts(spark, tables_dir), _lexicon_lines(spark, tables_dir))


_REVIEW_SENTIMENT_SQL = f"""{TOKENS_SQL}, {LEXICON_SQL},
hits AS (
  SELECT review_id, count(*) FILTER (WHERE label = 'positive') AS p, count(*) FILTER (WHERE label = 'negative') AS q
  FROM token JOIN lexicon ON token.token = lexicon.word GROUP BY review_id
),
per AS (
  SELECT review_id, count(*) AS n_lines,
         CAST(sum(len(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+'))) AS BIGINT) AS n_tokens
  FROM review_texts GROUP BY review_id
),
rs AS (
  SELECT per.review_id, n_lines, n_tokens, coalesce(p, 0) AS n_positive, coalesce(q, 0) AS n_negative,
         coalesce(p, 0) - coalesce(q, 0) AS net
  FROM per LEFT JOIN hits ON per.review_id = hits.review_id
)"""

REVIEW_SENTIMENT_COUNTS_SQL = f"WITH {_REVIEW_SENTIMENT_SQL}\nSELECT * FROM rs"


def sentiment_by_business(texts: DataFrame, review_lines: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """Per business: reviews with text, positive and negative totals, mean star rating."""
    per_review = review_sentiment_counts(texts, lexicon_lines)
    current = reduce_reviews(review_versions(review_lines), ("business_id", "rating"))
    joined = per_review.join(current.select("review_id", "business_id", "rating"), "review_id")
    return joined.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("n_positive").alias("n_positive"),
        F.sum("n_negative").alias("n_negative"),
        F.avg(F.when(is_star("rating"), F.col("rating"))).alias("avg_rating"),
    )


def sentiment_by_business_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_by_business(
        _texts(spark, tables_dir), read_table(spark, tables_dir, "review_lines"), _lexicon_lines(spark, tables_dir)
    )


def _with_reviews_sql(tail: str) -> str:
    return STAR_REVIEWS_SQL + ",\n" + _REVIEW_SENTIMENT_SQL + "\n" + tail


SENTIMENT_BY_BUSINESS_SQL = _with_reviews_sql(
    """SELECT business_id, count(*) AS n_reviews, sum(n_positive) AS n_positive, sum(n_negative) AS n_negative,
       avg(rating) FILTER (WHERE rating IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS avg_rating
FROM rs JOIN review_current c ON rs.review_id = c.review_id GROUP BY business_id"""
)


def sentiment_by_star(texts: DataFrame, review_lines: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """Per star value: reviews with text and mean positive, negative and token counts per review."""
    per_review = review_sentiment_counts(texts, lexicon_lines)
    stars = (
        reduce_reviews(review_versions(review_lines), ("rating",))
        .where(is_star("rating"))
        .select("review_id", F.col("rating").cast("int").alias("stars"))
    )
    joined = per_review.join(stars, "review_id")
    return joined.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("n_positive").alias("avg_positive"),
        F.avg("n_negative").alias("avg_negative"),
        F.avg("n_tokens").alias("avg_tokens"),
    )


def sentiment_by_star_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_by_star(
        _texts(spark, tables_dir), read_table(spark, tables_dir, "review_lines"), _lexicon_lines(spark, tables_dir)
    )


SENTIMENT_BY_STAR_SQL = _with_reviews_sql(
    """SELECT CAST(rating AS INTEGER) AS stars, count(*) AS n_reviews, avg(n_positive) AS avg_positive,
       avg(n_negative) AS avg_negative, avg(n_tokens) AS avg_tokens
FROM rs JOIN star_review s ON rs.review_id = s.review_id GROUP BY 1"""
)


def sentiment_by_month(texts: DataFrame, review_lines: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """Per UTC month of writing and label: matching token occurrences in review texts."""
    per_review = (
        sentiment_matches(texts, read_lexicon(lexicon_lines), ("review_id",))
        .groupBy("review_id", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    months = (
        reduce_reviews(review_versions(review_lines), ("written_at",))
        .where(F.col("written_at").isNotNull())
        .select("review_id", utc_month("written_at").alias("month"))
    )
    joined = per_review.join(months, "review_id")
    return joined.groupBy("month", "label").agg(F.sum("n").cast("long").alias("n"))


def sentiment_by_month_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_by_month(
        _texts(spark, tables_dir), read_table(spark, tables_dir, "review_lines"), _lexicon_lines(spark, tables_dir)
    )


SENTIMENT_BY_MONTH_SQL = (
    STAR_REVIEWS_SQL
    + f""",
{TOKENS_SQL}, {LEXICON_SQL}
SELECT CAST(date_trunc('month', timezone('UTC', c.written_at)) AS DATE) AS month, label, count(*) AS n
FROM token JOIN lexicon ON token.token = lexicon.word JOIN review_current c ON token.review_id = c.review_id
WHERE c.written_at IS NOT NULL GROUP BY 1, 2"""
)


def lexicon_coverage(texts: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """Every lexicon entry with its occurrences as a whole token, zero included."""
    lexicon = read_lexicon(lexicon_lines)
    words = lexicon.select(F.col("word").alias("token")).distinct()
    counts = tokens(texts).join(words, "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    out = lexicon.join(counts.withColumnRenamed("token", "word"), "word", "left")
    return out.select("word", "label", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def lexicon_coverage_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_coverage(_texts(spark, tables_dir), _lexicon_lines(spark, tables_dir))


LEXICON_COVERAGE_SQL = f"""
WITH {TOKENS_SQL}, {LEXICON_SQL},
c AS (SELECT token, count(*) AS n FROM token WHERE token IN (SELECT word FROM lexicon) GROUP BY token)
SELECT word, label, coalesce(n, 0) AS n FROM lexicon LEFT JOIN c ON lexicon.word = c.token"""


def lexicon_overlap(lexicon_lines: DataFrame) -> DataFrame:
    """Words with lines in both lists or more than one line in one list."""
    counts = lexicon_lines.groupBy(F.col("value").alias("word")).agg(
        F.count_if(F.col("list_name") == "positive").alias("n_positive"),
        F.count_if(F.col("list_name") == "negative").alias("n_negative"),
    )
    both = (F.col("n_positive") > 0) & (F.col("n_negative") > 0)
    return counts.where(both | (F.col("n_positive") > 1) | (F.col("n_negative") > 1))


def lexicon_overlap_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_overlap(_lexicon_lines(spark, tables_dir))


LEXICON_OVERLAP_SQL = """
SELECT value AS word, count(*) FILTER (WHERE list_name = 'positive') AS n_positive,
       count(*) FILTER (WHERE list_name = 'negative') AS n_negative
FROM lexicon_lines GROUP BY value
HAVING (n_positive > 0 AND n_negative > 0) OR n_positive > 1 OR n_negative > 1"""


def read_lexicon_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lexicon(_lexicon_lines(spark, tables_dir))


READ_LEXICON_SQL = "SELECT DISTINCT value AS word, list_name AS label FROM lexicon_lines"


# ---------------------------------------------------------------- parts of speech


def read_pos_dictionary_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pos_dictionary(_dictionary_lines(spark, tables_dir))


READ_POS_DICTIONARY_SQL = f"WITH {DICTIONARY_SQL}\nSELECT word, tags, line_no, pos FROM dict"


def dictionary_conflicts(dictionary_lines: DataFrame) -> DataFrame:
    """Words on two or more used dictionary lines: winning tags and all tags in line order."""
    entries = dictionary_entries(dictionary_lines)
    grouped = entries.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by("tags", "line_no").alias("winning_tags"),
        F.sort_array(F.collect_list(F.struct("line_no", "tags"))).alias("_all"),
    )
    return grouped.where(F.col("n_lines") >= 2).select(
        "word", "n_lines", "winning_tags", F.col("_all.tags").alias("all_tags")
    )


def dictionary_conflicts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary_conflicts(_dictionary_lines(spark, tables_dir))


DICTIONARY_CONFLICTS_SQL = f"""
WITH {DICTIONARY_SQL}
SELECT word, count(*) AS n_lines, arg_max(tags, line_no) AS winning_tags, list(tags ORDER BY line_no) AS all_tags
FROM dict_entry GROUP BY word HAVING count(*) >= 2"""


def classified_words(dictionary_lines: DataFrame) -> DataFrame:
    """Dictionary words with a class: ``word, pos``."""
    return read_pos_dictionary(dictionary_lines).where(F.col("pos").isNotNull()).select("word", "pos")


def tagged_token_counts(texts: DataFrame, dictionary_lines: DataFrame) -> DataFrame:
    """Occurrences of each classified dictionary word as a whole token, with its class."""
    side = classified_words(dictionary_lines).withColumnRenamed("word", "token")
    matched = tokens(texts).join(side, "token")
    return matched.groupBy("token", "pos").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("token").alias("word"), "pos", "n"
    )


def tagged_token_counts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_token_counts(_texts(spark, tables_dir), _dictionary_lines(spark, tables_dir))


TAGGED_TOKEN_COUNTS_SQL = f"""
WITH {TOKENS_SQL}, {DICTIONARY_SQL}
SELECT word, pos, count(*) AS n FROM token JOIN dict ON token.token = dict.word WHERE pos IS NOT NULL GROUP BY word, pos"""


def unknown_long_words(texts: DataFrame, dictionary_lines: DataFrame, min_length: int = MIN_LONG_WORD) -> DataFrame:
    """Tokens of at least ``min_length`` UTF-16 units that are no dictionary word, with counts."""
    known = read_pos_dictionary(dictionary_lines).select(F.col("word").alias("token"))
    long_tokens = tokens(texts).where(utf16_length("token") >= min_length)
    return long_tokens.join(known, "token", "left_anti").groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def unknown_long_words_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_long_words(_texts(spark, tables_dir), _dictionary_lines(spark, tables_dir))


UNKNOWN_LONG_WORDS_SQL = f"""
WITH {TOKENS_SQL}, {DICTIONARY_SQL}
SELECT token, count(*) AS n FROM token
WHERE {_U16} >= 5 AND token NOT IN (SELECT word FROM dict) GROUP BY token"""


def profile_dictionary(dictionary_lines: DataFrame, min_length: int = MIN_LONG_WORD) -> DataFrame:
    """Classified dictionary words of at least ``min_length`` units with length and palindrome flag."""
    words = classified_words(dictionary_lines).withColumn("length", utf16_length("word"))
    return words.where(F.col("length") >= min_length).select(
        F.col("word").alias("token"), "pos", "length", is_palindrome("word").alias("is_palindrome")
    )


def pos_profile(texts: DataFrame, dictionary_lines: DataFrame, min_length: int = MIN_LONG_WORD) -> DataFrame:
    """Per word length: dictionary-word occurrences, palindromes among them and a class histogram.

    Only occurrences of classified dictionary words of at least ``min_length``
    UTF-16 units count. ``pos_counts`` maps each present class to its
    occurrences.
    """
    matched = tokens(texts).join(profile_dictionary(dictionary_lines, min_length), "token")
    per_class = matched.groupBy("length", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_palindrome").alias("p")
    )
    return per_class.groupBy("length").agg(
        F.sum("n").cast("long").alias("total"),
        F.sum("p").cast("long").alias("palindromes"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("pos", "n")))).alias("pos_counts"),
    )


def pos_profile_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos_profile(_texts(spark, tables_dir), _dictionary_lines(spark, tables_dir))


# The class histogram is rendered as 'Class=n, ...' in class order for comparison.
POS_PROFILE_SQL = f"""
WITH {TOKENS_SQL}, {DICTIONARY_SQL},
m AS (
  SELECT {_U16} AS length, pos, token = reverse(token) AS pal
  FROM token JOIN dict ON token.token = dict.word WHERE pos IS NOT NULL AND {_U16} >= 5
),
c AS (SELECT length, pos, count(*) AS n, count(*) FILTER (WHERE pal) AS p FROM m GROUP BY length, pos)
SELECT CAST(length AS INTEGER) AS length, CAST(sum(n) AS BIGINT) AS total, CAST(sum(p) AS BIGINT) AS palindromes,
       map(list(pos ORDER BY pos), list(n ORDER BY pos)) AS pos_counts
FROM c GROUP BY length"""
