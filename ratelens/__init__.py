"""ratelens: business listings, reviews and free text as Spark DataFrame jobs.

The library reads raw listing lines, review feed lines, review texts, opinion
word lists, a part-of-speech dictionary and download manifests, and turns them
into typed tables, rankings, text statistics and ingested files. Every job is a
function that takes DataFrames (or paths) and returns a DataFrame, so Catalyst
plans the whole query and nothing passes through the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
