"""Jobs without reference SQL, checked against plain Python or planted signals."""

import gzip
import hashlib
import io
import os
import zipfile
from datetime import datetime

import pyarrow.parquet as pq

from ratelens.plans import  reviews
from ratelens.streaming import reviews as stream_reviews
from ratelens.testing.compare import same_rows


def test_streaming_top_rated_equals_batch(spark, sf0001):
    path = os.path.join(sf0001, "review_lines.parquet")
    state = os.path.join(spark.conf.get("spark.checkpoint.dir"), "test-top", str(os.getpid()))
    stream_reviews.run_review_means(spark, path, state, publish_top=10)
    from ratelens.operators.stored import read_stored

    got = read_stored(spark, os.path.join(state, "top"))
    lines = spark.read.parquet(path)
    ok, msg = same_rows([tuple(r) for r in got.collect()],
                        [tuple(r) for r in reviews.top_rated(lines.dropDuplicates(["source_file", "line_no"])).collect()])
    assert ok, msg


def _planted_reviews(spark, n=400):
    """Made-up reviews for the test: 'zorgle' only in 5-star texts, 'blarf' only in 1-star texts."""
    lines, texts = [], []
    for i in range(n):
        stars = 5 if i % 2 else 1
        word = "zorgle" if stars == 5 else "blarf"
        lines.append((f"f{i % 7}.txt", i + 1, datetime(2020, 1, 1), datetime(2020, 1, 2), f"r{i}^u{i % 13}^b{i % 17}^{stars}"))
        texts.append((f"r{i}", 1, f"the place was {word} and the food was here {i % 5}"))
    lines_df = spark.createDataFrame(lines, "source_file string, line_no long, written_at timestamp, landed_at timestamp, value string")
    texts_df = spark.createDataFrame(texts, "review_id string, line_no int, text string")
    return lines_df, texts_df
