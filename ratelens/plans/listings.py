"""Listing jobs: filters, counts, deduplication and current state of businesses.

All jobs start from raw listing lines (``business_lines``: ``value`` plus the
storage columns ``source_file``, ``line_no``, ``loaded_at``) and parse them with
:func:`ratelens.sources.listings.parse_businesses`. Aggregations combine
partially inside each task before the shuffle, so a repeated address or a
business listed many times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.address import address_segment, category_array, state_code, zip_code
from ratelens.operators.ranking import top_k
from ratelens.plans.sql_parts import CURRENT_LISTING_SQL, LISTING_FIELDS_SQL
from ratelens.sources.listings import listing_rows, parse_businesses, used_listing_rows
from ratelens.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "business_lines")


# ---------------------------------------------------------------- parsing


def parse_businesses_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_businesses(_lines(spark, tables_dir))


PARSE_BUSINESSES_SQL = f"""
WITH {LISTING_FIELDS_SQL}
SELECT source_file, line_no, loaded_at, business_id, address, categories, CAST(n_fields AS INTEGER) AS n_fields
FROM listing"""


# ---------------------------------------------------------------- address filters and counts


def count_by_address(lines: DataFrame, contains: str = "Palo Alto") -> DataFrame:
    """Lines per full address among 3-field lines whose address contains ``contains``.

    The match is a case-sensitive literal substring; every line counts,
    repeated rows and snapshots included.
    """
    rows = listing_rows(lines, exact=3).where(F.col("address").contains(contains))
    return rows.groupBy("address").agg(F.count(F.lit(1)).alias("n"))


def count_by_address_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_address(_lines(spark, tables_dir))


COUNT_BY_ADDRESS_SQL = f"""
WITH {LISTING_FIELDS_SQL}
SELECT address, count(*) AS n FROM listing
WHERE n_fields = 3 AND contains(address, 'Palo Alto')
GROUP BY address"""


def find_businesses(lines: DataFrame, place: str = "NY", category: str = "Restaurants") -> DataFrame:
    """One address (the smallest) per business among lines matching place and category.

    Both texts are case-sensitive literal substrings, so ``SUNY`` matches
    ``NY``. Filtering happens before deduplication.
    """
    rows = listing_rows(lines).where(F.col("address").contains(place) & F.col("categories").contains(category))
    return rows.groupBy("business_id").agg(F.min("address").alias("address"))


def find_businesses_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_businesses(_lines(spark, tables_dir))


FIND_BUSINESSES_SQL = f"""
WITH {LISTING_FIELDS_SQL}
SELECT business_id, min(address) AS address FROM listing
WHERE n_fields >= 3 AND contains(address, 'NY') AND contains(categories, 'Restaurants')
GROUP BY business_id"""


def address_segment_counts(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Lines per second comma-separated address piece (untrimmed), all segments.

    A line whose address has no second piece is skipped (``on_error="drop"``)
    or fails the job with a clear message (``on_error="fail"``).
    """
    seg = listing_rows(lines).select(address_segment("address", 1).alias("segment"), "address")
    if on_error == "fail":
        message = F.concat(F.lit("address has no second comma-separated piece: "), F.col("address"))
        seg = seg.withColumn("segment", F.when(F.col("segment").isNull(), F.raise_error(message)).otherwise(F.col("segment")))
    seg = seg.where(F.col("segment").isNotNull())
    return seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))


def address_segment_counts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_segment_counts(_lines(spark, tables_dir))


ADDRESS_SEGMENT_COUNTS_SQL = f"""
WITH {LISTING_FIELDS_SQL}
SELECT segment, count(*) AS n FROM (
  SELECT string_split(rtrim(address, ','), ',')[2] AS segment FROM listing WHERE n_fields >= 3
) WHERE segment IS NOT NULL GROUP BY segment"""


def top_address_segments(lines: DataFrame, k: int = 10, on_error: str = "drop") -> DataFrame:
    """The ``k`` most frequent address segments; ties by segment ascending."""
    counts = address_segment_counts(lines, on_error)
    return top_k(counts, [F.col("n").desc(), F.col("segment").asc()], k)


def top_address_segments_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_address_segments(_lines(spark, tables_dir))


TOP_ADDRESS_SEGMENTS_SQL = f"""
WITH {LISTING_FIELDS_SQL},
seg AS (
  SELECT segment, count(*) AS n FROM (
    SELECT string_split(rtrim(address, ','), ',')[2] AS segment FROM listing WHERE n_fields >= 3
  ) WHERE segment IS NOT NULL GROUP BY segment
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, segment) AS INTEGER) AS rank, segment, n
FROM seg ORDER BY n DESC, segment LIMIT 10"""


def businesses_per_address(lines: DataFrame) -> DataFrame:
    """Per full address: listing lines and distinct business ids."""
    return listing_rows(lines).groupBy("address").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("business_id").alias("n_businesses")
    )


def businesses_per_address_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return businesses_per_address(_lines(spark, tables_dir))


BUSINESSES_PER_ADDRESS_SQL = f"""
WITH {LISTING_FIELDS_SQL}
SELECT address, count(*) AS n_lines, count(DISTINCT business_id) AS n_businesses
FROM listing WHERE n_fields >= 3 GROUP BY address"""


def dedupe_businesses(lines: DataFrame) -> DataFrame:
    """One row per business id: the smallest address and the number of its lines."""
    return listing_rows(lines).groupBy("business_id").agg(
        F.min("address").alias("address"), F.count(F.lit(1)).alias("n_lines")
    )


def dedupe_businesses_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_businesses(_lines(spark, tables_dir))


DEDUPE_BUSINESSES_SQL = f"""
WITH {LISTING_FIELDS_SQL}
SELECT business_id, min(address) AS address, count(*) AS n_lines
FROM listing WHERE n_fields >= 3 GROUP BY business_id"""


def business_category_counts(lines: DataFrame) -> DataFrame:
    """Distinct businesses per category of ``List(a, b, ...)`` category fields."""
    cats = listing_rows(lines).select("business_id", F.explode(category_array("categories")).alias("category"))
    return cats.groupBy("category").agg(F.count_distinct("business_id").alias("n_businesses"))


def business_category_counts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_category_counts(_lines(spark, tables_dir))


BUSINESS_CATEGORY_COUNTS_SQL = f"""
WITH {LISTING_FIELDS_SQL},
cat AS (
  SELECT business_id, unnest(string_split(categories[6:-2], ', ')) AS category
  FROM listing
  WHERE n_fields >= 3 AND starts_with(categories, 'List(') AND ends_with(categories, ')') AND length(categories) >= 6
)
SELECT category, count(DISTINCT business_id) AS n_businesses FROM cat WHERE category <> '' GROUP BY category"""


def businesses_per_state(lines: DataFrame) -> DataFrame:
    """Distinct businesses per state code ``, XX 99999`` at the end of the address."""
    rows = listing_rows(lines).select("business_id", state_code("address").alias("state")).where(
        F.col("state").isNotNull()
    )
    return rows.groupBy("state").agg(F.count_distinct("business_id").alias("n_businesses"))


def businesses_per_state_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return businesses_per_state(_lines(spark, tables_dir))


BUSINESSES_PER_STATE_SQL = f"""
WITH {LISTING_FIELDS_SQL}
SELECT regexp_extract(address, ', ([A-Z]{{2}}) [0-9]{{5}}$', 1) AS state, count(DISTINCT business_id) AS n_businesses
FROM listing WHERE n_fields >= 3 AND regexp_matches(address, ', [A-Z]{{2}} [0-9]{{5}}$')
GROUP BY 1"""


def businesses_per_zip(lines: DataFrame) -> DataFrame:
    """Distinct businesses and lines per five-digit ZIP code at the end of the address."""
    rows = listing_rows(lines).select("business_id", zip_code("address").alias("zip")).where(F.col("zip").isNotNull())
    return rows.groupBy("zip").agg(
        F.count_distinct("business_id").alias("n_businesses"), F.count(F.lit(1)).alias("n_lines")
    )


def businesses_per_zip_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return businesses_per_zip(_lines(spark, tables_dir))


BUSINESSES_PER_ZIP_SQL = f"""
WITH {LISTING_FIELDS_SQL}
SELECT right(address, 5) AS zip, count(DISTINCT business_id) AS n_businesses, count(*) AS n_lines
FROM listing WHERE n_fields >= 3 AND regexp_matches(address, ' [0-9]{{5}}$')
GROUP BY 1"""


def conflicting_business_addresses(lines: DataFrame) -> DataFrame:
    """Business ids seen with two or more distinct addresses, with those addresses sorted."""
    pairs = listing_rows(lines).select("business_id", "address").distinct()
    grouped = pairs.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_addresses"), F.sort_array(F.collect_list("address")).alias("addresses")
    )
    return grouped.where(F.col("n_addresses") >= 2)


def conflicting_business_addresses_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_business_addresses(_lines(spark, tables_dir))


CONFLICTING_BUSINESS_ADDRESSES_SQL = f"""
WITH {LISTING_FIELDS_SQL}
SELECT business_id, count(*) AS n_addresses, list_sort(list(address)) AS addresses
FROM (SELECT DISTINCT business_id, address FROM listing WHERE n_fields >= 3)
GROUP BY business_id HAVING count(*) >= 2"""


# ---------------------------------------------------------------- current listings


def listing_candidates(lines: DataFrame) -> DataFrame:
    """Used listing lines in the shape of the stored listing table."""
    return used_listing_rows(lines).select(
        "business_id",
        "address",
        "categories",
        F.col("loaded_at").alias("updated_at"),
        F.col("loaded_at").alias("first_seen"),
        "source_file",
        "line_no",
    )


def reduce_listings(candidates: DataFrame) -> DataFrame:
    """Keep the latest row per business id; the order is (updated_at, source_file, line_no).

    The result has the stored-table shape (with ``source_file`` and ``line_no``
    of the current line) so that merging more snapshots later stays exact,
    idempotent and independent of the order in which snapshots arrive.
    """
    latest = F.max(F.struct("updated_at", "source_file", "line_no", "address", "categories")).alias("_cur")
    agg = candidates.groupBy("business_id").agg(latest, F.min("first_seen").alias("first_seen"))
    return agg.select(
        "business_id",
        "_cur.address",
        "_cur.categories",
        "_cur.updated_at",
        "first_seen",
        "_cur.source_file",
        "_cur.line_no",
    )


def merge_listing_snapshot(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge new listing lines into a stored listing table (stored-table shape)."""
    cand = listing_candidates(lines)
    if current is not None:
        cand = current.select(*cand.columns).unionByName(cand)
    return reduce_listings(cand)


def business_upsert(lines: DataFrame) -> DataFrame:
    """One current row per business id: latest loaded line wins; first_seen is the earliest load."""
    stored = reduce_listings(listing_candidates(lines))
    return stored.select("business_id", "address", "categories", "updated_at", "first_seen")


def business_upsert_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_upsert(_lines(spark, tables_dir))


BUSINESS_UPSERT_SQL = f"""
WITH {LISTING_FIELDS_SQL}, {CURRENT_LISTING_SQL}
SELECT business_id, address, categories, updated_at, first_seen FROM listing_current"""


def history_observations(lines: DataFrame) -> DataFrame:
    """Per business and load time, the address and categories of its last line (by source_file, line_no)."""
    return (
        used_listing_rows(lines)
        .groupBy("business_id", "loaded_at")
        .agg(F.max(F.struct("source_file", "line_no", "address", "categories")).alias("_o"))
        .select("business_id", "loaded_at", "_o.source_file", "_o.line_no", "_o.address", "_o.categories")
    )


def reduce_observations(observations: DataFrame) -> DataFrame:
    """Keep one observation per (business_id, loaded_at): the largest (source_file, line_no)."""
    return (
        observations.groupBy("business_id", "loaded_at")
        .agg(F.max(F.struct("source_file", "line_no", "address", "categories")).alias("_o"))
        .select("business_id", "loaded_at", "_o.source_file", "_o.line_no", "_o.address", "_o.categories")
    )


def history_from_observations(observations: DataFrame) -> DataFrame:
    """Validity intervals: consecutive equal (address, categories) observations form one version.

    The window runs per business over one row per load time, so its size is
    bounded by the number of snapshots, not by how many lines a business has.
    """
    w = Window.partitionBy("business_id").orderBy("loaded_at")
    prev_a = F.lag("address").over(w)
    prev_c = F.lag("categories").over(w)
    changed = prev_a.isNull() | ~(prev_a.eqNullSafe(F.col("address")) & prev_c.eqNullSafe(F.col("categories")))
    starts = observations.withColumn("_start", changed).where("_start")
    return starts.select(
        "business_id",
        "address",
        "categories",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def business_address_history(lines: DataFrame) -> DataFrame:
    """Validity intervals of each business's (address, categories).

    Per business and load time the last line (by source_file, line_no) is the
    observation; consecutive equal observations form one version, and a version
    is valid until the next one starts. Absence from a snapshot does not end a
    version.
    """
    return history_from_observations(history_observations(lines))


def business_address_history_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_address_history(_lines(spark, tables_dir))


BUSINESS_ADDRESS_HISTORY_SQL = f"""
WITH {LISTING_FIELDS_SQL},
obs AS (
  SELECT business_id, loaded_at, address, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id, loaded_at ORDER BY source_file DESC, line_no DESC) AS rn
    FROM listing WHERE n_fields >= 3 AND business_id <> ''
  ) WHERE rn = 1
),
marked AS (
  SELECT *, lag(address) OVER (PARTITION BY business_id ORDER BY loaded_at) AS pa,
            lag(categories) OVER (PARTITION BY business_id ORDER BY loaded_at) AS pc,
            row_number() OVER (PARTITION BY business_id ORDER BY loaded_at) AS k
  FROM obs
),
starts AS (
  SELECT * FROM marked WHERE k = 1 OR pa IS DISTINCT FROM address OR pc IS DISTINCT FROM categories
)
SELECT business_id, address, categories, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY business_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY business_id ORDER BY loaded_at) IS NULL AS is_current
FROM starts"""


# ---------------------------------------------------------------- stored tables


def apply_listing_snapshot(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Merge snapshot lines into the stored current-listing table at ``table_dir``.

    The merge writes the table's next committed version; applying a snapshot
    twice, or snapshots in any order, gives the same table. Returns the
    listing view of the new version.
    """
    from ratelens.operators.stored import read_stored, write_stored

    merged = merge_listing_snapshot(read_stored(spark, table_dir), lines)
    stored = spark.read.parquet(write_stored(merged, table_dir))
    return stored.select("business_id", "address", "categories", "updated_at", "first_seen")


def apply_history_snapshot(spark: SparkSession, state_dir: str, lines: DataFrame) -> DataFrame:
    """Add snapshot lines to the stored address history under ``state_dir``.

    The per-load observations are kept as a stored table (``observations``),
    so a snapshot that arrives late still lands in the right place; the
    history (``history``) is rebuilt from them, closing a version where the
    next observation differs. Repeats and order change nothing.
    """
    import posixpath

    from ratelens.operators.stored import read_stored, write_stored

    obs_dir = posixpath.join(state_dir, "observations")
    previous = read_stored(spark, obs_dir)
    new = history_observations(lines)
    merged = reduce_observations(new if previous is None else previous.unionByName(new))
    observations = spark.read.parquet(write_stored(merged, obs_dir))
    history = history_from_observations(observations)
    return spark.read.parquet(write_stored(history, posixpath.join(state_dir, "history")))
