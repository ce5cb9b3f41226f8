"""Shared pieces of the DuckDB reference SQL used to check the jobs.

Each job module composes its reference SQL from these views of the raw line
tables, written the way the parsing rules read.
"""

# Listing lines split into fields: trailing '^' dropped, split on every '^'.
LISTING_FIELDS_SQL = """
listing AS (
  SELECT source_file, line_no, loaded_at,
         f[1] AS business_id, f[2] AS address, f[3] AS categories, len(f) AS n_fields
  FROM (SELECT *, string_split(rtrim(value, '^'), '^') AS f FROM business_lines)
)"""

# Review lines with exactly four fields and the rating read as a decimal number.
REVIEW_FIELDS_SQL = r"""
review AS (
  SELECT source_file, line_no, written_at, landed_at,
         f[1] AS review_id, f[2] AS user_id, f[3] AS business_id, f[4] AS rating_text,
         CASE WHEN regexp_full_match(t, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
              THEN coalesce(TRY_CAST(regexp_replace(t, '[fFdD]$', '') AS DOUBLE), 0.0)
              ELSE 0.0 END AS rating
  FROM (
    SELECT *, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
    FROM (SELECT *, string_split(rtrim(value, '^'), '^') AS f FROM review_lines)
    WHERE len(f) = 4
  )
)"""

# Current listings: latest loaded line per non-empty business id.
CURRENT_LISTING_SQL = """
listing_current AS (
  SELECT business_id, address, categories, loaded_at AS updated_at, first_seen
  FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) AS rn,
           min(loaded_at) OVER (PARTITION BY business_id) AS first_seen
    FROM listing WHERE n_fields >= 3 AND business_id <> ''
  ) WHERE rn = 1
)"""

# Tokens of every review text line: runs of characters other than space, tab, LF, CR, FF.
TOKENS_SQL = r"""
token AS (
  SELECT review_id, line_no, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM review_texts
)"""

# Opinion word list entries, verbatim, one row per distinct (word, label).
LEXICON_SQL = """
lexicon AS (SELECT DISTINCT value AS word, list_name AS label FROM lexicon_lines)"""

# Dictionary: last used line per word, with its class.
DICTIONARY_SQL = r"""
dict_entry AS (
  SELECT f[1] AS word, f[2] AS tags, CAST(line_no AS INTEGER) AS line_no
  FROM (SELECT line_no, string_split(rtrim(value, '\'), '\') AS f FROM pos_dictionary_lines)
  WHERE len(f) >= 2
),
dict AS (
  SELECT word, tags, line_no,
         CASE left(tags, 1) WHEN 'N' THEN 'Noun' WHEN 'h' THEN 'Noun' WHEN 'V' THEN 'Verb' WHEN 't' THEN 'Verb'
              WHEN 'i' THEN 'Verb' WHEN 'A' THEN 'Adjective' WHEN 'v' THEN 'Adverb' WHEN 'C' THEN 'Conjunction'
              WHEN 'P' THEN 'Preposition' WHEN '!' THEN 'Interjection' WHEN 'r' THEN 'Pronoun' END AS pos
  FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no DESC) AS rn FROM dict_entry) WHERE rn = 1
)"""
