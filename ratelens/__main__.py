"""Command-line entry for the report and ingest jobs.

    python -m ratelens count_by_address  BUSINESS_LINES OUT [--text "Palo Alto"]
    python -m ratelens find_businesses   BUSINESS_LINES OUT [--place NY --category Restaurants]
    python -m ratelens top_address_segments BUSINESS_LINES OUT
    python -m ratelens top_rated         REVIEW_LINES OUT
    python -m ratelens bottom_rated      REVIEW_LINES OUT
    python -m ratelens sentiment_totals  REVIEW_TEXTS LEXICON_LINES OUT
    python -m ratelens pos_profile       REVIEW_TEXTS POS_DICTIONARY_LINES OUT
    python -m ratelens ingest_compressed FETCH_MANIFEST REMOTE_OBJECTS STORAGE STATUS
    python -m ratelens ingest_archives   FETCH_MANIFEST REMOTE_OBJECTS STORAGE STATUS
    python -m ratelens ingested_text_profile FETCH_MANIFEST REMOTE_OBJECTS LEXICON_LINES POS_DICTIONARY_LINES STORAGE OUT

Inputs of the report jobs are Parquet tables (``.parquet``) or raw text files or
folders; word lists can be given as two text files, ``POSITIVE,NEGATIVE``. The
output folder must not exist yet. The ingest jobs read Parquet tables, write the
files under STORAGE and keep one row for each file in the STATUS folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ratelens.plans import ingest, reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratelens")
    parser.add_argument("job")
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--text", default="Palo Alto")
    parser.add_argument("--place", default="NY")
    parser.add_argument("--category", default="Restaurants")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ratelens {args.job}").getOrCreate()
    p = args.paths
    if args.job == "count_by_address":
        reports.write_count_by_address(spark, p[0], p[1], args.text)
    elif args.job == "find_businesses":
        reports.write_find_businesses(spark, p[0], p[1], args.place, args.category)
    elif args.job == "top_address_segments":
        reports.write_top_address_segments(spark, p[0], p[1])
    elif args.job in ("top_rated", "bottom_rated"):
        reports.write_rating_report(spark, p[0], p[1], "top" if args.job == "top_rated" else "bottom")
    elif args.job == "sentiment_totals":
        reports.write_sentiment_report(spark, p[0], p[1], p[2])
    elif args.job == "pos_profile":
        reports.write_pos_report(spark, p[0], p[1], p[2])
    elif args.job in ("ingest_compressed", "ingest_archives"):
        run = ingest.ingest_compressed if args.job == "ingest_compressed" else ingest.ingest_archives
        run(spark.read.parquet(p[0]), spark.read.parquet(p[1]), p[2], status_dir=p[3])
    elif args.job == "ingested_text_profile":
        reports.write_ingested_profile(spark, *p)
    else:
        parser.error(f"unknown job {args.job}")


if __name__ == "__main__":
    main()
