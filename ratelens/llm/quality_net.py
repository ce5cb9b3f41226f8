"""Text quality from a small convolutional network over bytes, in numpy.

Filters a few bytes wide slide over the whole text. Their strongest response
is taken in every chunk of the text, chunks overlapping by half, and the mean
and the maximum over all chunks are combined into one probability. The filters
and the final weights are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.rows import map_rows
from ratelens.operators.workspace import ship_library
from ratelens.sources.tables import read_table

WIDTH = 5
FILTERS = 12
HALF_CHUNK = 256
BYTES_AT_ONCE = 1 << 16
# Bounds of the training sample: labelled documents, and characters taken of each.
TRAINING_DOCUMENTS = 2000
TRAINING_CHARACTERS = 8192
GOOD_FROM = 0.3


class ByteNet:
    """Weights of the filters (offset, byte, filter), of the pooled responses, and the bias."""

    def __init__(self, filters: np.ndarray, weights: np.ndarray, bias: float):
        self.filters = filters
        self.weights = weights
        self.bias = bias

    def responses(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each half chunk, and its place."""
        n = len(data) - WIDTH + 1
        out = self.filters[0][data[:n]]
        for j in range(1, WIDTH):
            out += self.filters[j][data[j : j + n]]
        starts = np.arange(0, n, HALF_CHUNK)
        return np.maximum.reduceat(out, starts), out

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean and maximum over all overlapping chunks of a whole text."""
        data = padded(text)
        # The bytes of one step reach into the next, so every place is covered.
        halves = np.concatenate(
            [
                self.responses(data[at : at + BYTES_AT_ONCE + WIDTH - 1])[0]
                for at in range(0, len(data) - WIDTH + 1, BYTES_AT_ONCE)
            ]
        )
        chunks = np.maximum(np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves, 0)
        return np.concatenate([chunks.mean(axis=0), chunks.max(axis=0)])

    def score(self, text: bytes) -> float:
        z = float(self.pooled(text) @ self.weights + self.bias)
        return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def padded(text: bytes) -> np.ndarray:
    return np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)


def train(texts: list[bytes], labels: list[int], epochs: int = 6, seed: int = 7) -> ByteNet:
    """Fit a network by Adam on the cross-entropy of each small batch of texts."""
    rng = np.random.default_rng(seed)
    net = ByteNet(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
        0.0,
    )
    params = [net.filters, net.weights, np.zeros(1, np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, batch = 0, 16
    columns = np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in params]
            for i in order[at : at + batch]:
                data = padded(texts[i])
                halves, out = net.responses(data)
                pairs = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
                chunks = np.maximum(pairs, 0)
                best = chunks.argmax(axis=0)
                features = np.concatenate([chunks.mean(axis=0), chunks[best, columns]])
                z = features @ net.weights + params[2][0]
                error = 1 / (1 + np.exp(-np.clip(z, -60, 60))) - labels[i]
                grads[1] += error * features
                grads[2] += error
                # Only the strongest place of each chunk passes a gradient to the filters.
                through = np.repeat((error * net.weights[:FILTERS] / len(chunks))[None], len(chunks), axis=0)
                through[best, columns] += error * net.weights[FILTERS:]
                through[pairs <= 0] = 0
                places = strongest_places(out, halves)
                if len(places) > 1:
                    places = np.where(halves[:-1] >= halves[1:], places[:-1], places[1:])
                for j in range(WIDTH):
                    np.add.at(grads[0][j], (data[places + j], columns), through)
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                g /= batch
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            net.bias = float(params[2][0])
    return net


def strongest_places(out: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """Where in the text each filter answers most strongly in each half chunk."""
    spare = len(halves) * HALF_CHUNK - len(out)
    blocks = np.pad(out, ((0, spare), (0, 0)), constant_values=-np.inf).reshape(len(halves), HALF_CHUNK, FILTERS)
    return blocks.argmax(axis=1) + np.arange(0, len(out), HALF_CHUNK)[:, None]


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels are never learned from; null ids are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> ByteNet:
    """Learn from a bounded sample of the labelled documents that are not held out.

    The sample holds the ``TRAINING_DOCUMENTS`` labelled ids with the smallest
    hashes, and of a longer text a stretch of ``TRAINING_CHARACTERS`` from
    anywhere in it. Without any usable label every text scores 0.5.
    """
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min(stretch("text")).alias("text"))
    rows = texts.orderBy("doc_id").collect()
    if not rows:
        return ByteNet(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(2 * FILTERS, np.float32), 0.0)
    return train([r["text"].encode("utf-8") for r in rows], [r["quality"] for r in rows])


def stretch(text: str) -> Column:
    spare = F.greatest(F.length(text) - TRAINING_CHARACTERS, F.lit(0)) + 1
    return F.substr(F.col(text), (F.pmod(F.xxhash64(text), spare) + 1).cast("int"), F.lit(TRAINING_CHARACTERS))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every whole text: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability of label 1 and ``predicted`` is 1 from a score
    of 0.3 on. One row per input row; a null text counts as empty. Only the
    text is an input of the score.
    """
    net = fit(documents, labels)

    def start():
        def score(doc_id: int, held: bool, text: str | None) -> Iterator[tuple]:
            value = float(net.score((text or "").encode("utf-8")))
            yield doc_id, held, value, int(value >= GOOD_FROM)

        return score

    fields = {"doc_id": "long", "held_out": "boolean", "score": "double", "predicted": "int"}
    return map_rows(documents.select("doc_id", held_out().alias("held_out"), "text"), start, fields)


def score_quality_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def keep_accepted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose quality score is 0.3 or more."""
    net = fit(documents, labels)
    ship_library(documents.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: float(net.score((text or "").encode("utf-8"))))

    return documents.where(score(F.coalesce("text", F.lit(""))) >= GOOD_FROM)
