"""Near-equal vectors by product quantisation with an exact check.

Vectors are dealt to coarse inverted lists and stored there as short codes:
what the list's centre leaves over is cut into subspaces and each part is
replaced by the nearest entry of a small codebook. A vector searches its own
list and every further list whose border is at most half as far as similar
vectors can be apart: of two similar vectors in different lists, one is always
that near to the border between them. Distances to the coded vectors are sums of table entries;
each stored vector knows its own coding error, so no similar vector is ruled
out by its code. What remains is compared by the exact cosine.

Equal vectors are searched once. Lists are compared in blocks of bounded size,
and a block returns counts and one link for each vector, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.rows import map_rows
from ratelens.operators.graph import connected_components
from ratelens.operators.workspace import scratch_dir, ship_library
from ratelens.sources.tables import read_table

LEAST_COSINE = 0.95
# Vectors, chosen by hash, from which centres and codebooks are learned.
TRAINING_VECTORS = 8192
SUBSPACES = 8
CODES = 64
# Largest distance of similar unit vectors, and of a border beyond which one of them searches, with room for rounding.
SIMILAR_DISTANCE = math.sqrt(2 - 2 * LEAST_COSINE) + 1e-4
BORDER_DISTANCE = SIMILAR_DISTANCE / 2 + 1e-4
ROWS_PER_BLOCK = 4096
LARGEST_ID = 2**63 - 1
QUERIES_AT_ONCE = 256


def centres(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres, starting from the first rows."""
    found = rows[:k].copy()
    for _ in range(rounds):
        nearest = (rows @ found.T - 0.5 * (found * found).sum(1)).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(found))
        found[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return found


class QuantisedLists:
    """Centres of the inverted lists and codebooks of the subspaces, learned from unit vectors."""

    def __init__(self, sample: np.ndarray, n_lists: int):
        self.centres = centres(sample, n_lists)
        gaps = ((self.centres[:, None] - self.centres[None]) ** 2).sum(-1)
        self.apart = np.sqrt(gaps) + 1e-9
        home = self.sides(sample).argmax(1)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        left = sample - self.centres[home]
        self.codebooks = [centres(np.ascontiguousarray(left[:, p]), CODES) for p in self.parts]

    def sides(self, unit: np.ndarray) -> np.ndarray:
        return unit @ self.centres.T - 0.5 * (self.centres**2).sum(1)

    def place(self, unit: np.ndarray) -> tuple[int, list[int], bytes, float]:
        """Own list, further lists to search, code and coding error of a unit vector."""
        sides = self.sides(unit[None])[0]
        home = int(sides.argmax())
        near = np.flatnonzero((sides[home] - sides) / self.apart[home] <= BORDER_DISTANCE)
        left = unit - self.centres[home]
        codes = [int(((book - left[p]) ** 2).sum(1).argmin()) for p, book in zip(self.parts, self.codebooks)]
        error = math.sqrt(sum(float(((book[c] - left[p]) ** 2).sum()) for p, book, c in zip(self.parts, self.codebooks, codes)))
        return home, [int(j) for j in near if j != home], bytes(codes), error

    def distances(self, number: int, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every query to every coded vector of a list, summed from one table for each subspace."""
        left = queries - self.centres[number]
        total = np.zeros((len(queries), len(codes)), np.float32)
        for j, (p, book) in enumerate(zip(self.parts, self.codebooks)):
            table = ((left[:, p][:, None] - book[None]) ** 2).sum(-1)
            total += table[:, codes[:, j]]
        return np.sqrt(total)


def usable(vector: list[float] | None) -> np.ndarray | None:
    """The vector as doubles, or None if it is null, empty or zero or has null or non-finite components."""
    if not vector or None in vector:
        return None
    values = np.array(vector, dtype=np.float64)
    return values if np.isfinite(values).all() and values.any() else None


def unit(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max()
    return values / np.sqrt((values * values).sum())


def packed(values: np.ndarray) -> bytes:
    """The vector's numbers in single precision if that holds them exactly, else in double."""
    with np.errstate(over="ignore"):
        short = values.astype(np.float32)
    return (short if (short == values).all() else values).tobytes()


def unpacked(vector: bytes, size: int) -> np.ndarray:
    """The unit vector, in double precision, of a packed vector."""
    return unit(np.frombuffer(vector, np.float32 if len(vector) == 4 * size else np.float64).astype(np.float64))


def _compare(index: QuantisedLists, size: int, block: pd.DataFrame) -> pd.DataFrame:
    """Links between the stored vectors of a block and the vectors that search it."""
    number = int(block["list"].iloc[0])
    stored = block[block["code"].notna()]
    searching = block[block["code"].isna()]
    n = len(stored)
    if not n or not len(searching):
        return pd.DataFrame({"node": [], "n": [], "root": []})
    there = np.stack([unpacked(v, size) for v in stored["vector"]])
    asking = np.stack([unpacked(v, size) for v in searching["vector"]])
    home = searching["home"].to_numpy()
    # How far each vector is from the border between this list and its own one, or any other one.
    sides = index.sides(asking.astype(np.float32))
    depth = (sides[np.arange(len(home)), home] - sides[:, number]) / index.apart[home, number]
    sides = index.sides(there.astype(np.float32))
    depth_there = (sides[:, number][:, None] - sides) / index.apart[number]
    order = np.lexsort((depth, home))
    asking, home, depth = asking[order], home[order], depth[order]
    nodes = np.array([bytes(k) for k in pd.concat([stored["node"], searching["node"].iloc[order]])], dtype=object)
    weight = np.concatenate([stored["weight"].to_numpy(), searching["weight"].to_numpy()[order]])
    codes = np.stack([np.frombuffer(c, np.uint8) for c in stored["code"]])
    reach = SIMILAR_DISTANCE + stored["error"].to_numpy()
    searches = np.zeros((n, len(index.centres)), bool)
    for i, further in enumerate(stored["further"]):
        searches[i, np.frombuffer(further, np.int32)] = True
    rank = np.unique(nodes, return_inverse=True)[1]
    links = np.zeros(len(nodes), np.int64)
    label = np.arange(len(nodes))
    starts = np.flatnonzero(np.diff(home, prepend=-1))
    for first, end in zip(starts, [*starts[1:], len(home)]):
        other = home[first]
        for at in range(first, end, QUERIES_AT_ONCE):
            some = asking[at : min(at + QUERIES_AT_ONCE, end)]
            if other == number:
                columns = np.arange(n)
            else:
                # A pair in which both search the other's list is counted in the list with the higher number.
                once = ~searches[:, other] if other > number else True
                columns = np.flatnonzero((depth_there[:, other] <= SIMILAR_DISTANCE + 1e-4 - depth[at]) & once)
            close = index.distances(number, some.astype(np.float32), codes[columns]) <= reach[columns]
            met_any = close.any(0)
            columns, close = columns[met_any], close[:, met_any]
            near = close & (some @ there[columns].T >= LEAST_COSINE)
            if other == number:
                # In its own list, a vector meets each other one from one side only.
                near &= rank[columns][None] > rank[n + at : n + at + len(some)][:, None]
            for q in np.flatnonzero(near.any(1)):
                met, me = columns[near[q]], n + at + q
                links[me] += weight[met].sum()
                links[met] += weight[me]
                joined = np.unique(label[np.append(met, me)])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[linked], "n": links[linked], "root": nodes[label[linked]]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors with a cosine of 0.95 or more are linked: ``vec_id, n_links, component_id, kept``.

    One row per input row. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links and ``kept`` is true
    where that is the row's own. Vectors that are null or zero or have null or
    non-finite components link with nothing. Vectors of different length are
    never linked. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_library(spark)

    def start():
        def describe(vec_id: int, vector: list[float] | None) -> Iterator[tuple]:
            values = usable(vector)
            if values is None:
                yield vec_id, None, None, None
            else:
                key = hashlib.blake2b((values + 0.0).tobytes(), digest_size=16).digest()
                yield vec_id, key, len(values), packed(values)

        return describe

    def saved(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_dir(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    fields = {"vec_id": "long", "key": "binary", "size": "int", "vector": "binary"}
    rows = saved(map_rows(vectors.select("vec_id", "embedding"), start, fields), "vectors")
    # Nodes sort by their smallest id, so that the smallest node of a component names it.
    first = F.hex(F.coalesce(F.min("vec_id"), F.lit(LARGEST_ID)).bitwiseXOR(F.lit(-LARGEST_ID - 1)))
    different = rows.where("key is not null").groupBy("key").agg(
        F.concat(F.unhex(F.lpad(first, 16, "0")), F.col("key")).alias("node"),
        F.count(F.lit(1)).alias("weight"),
        F.any_value("size").alias("size"),
        F.any_value("vector").alias("vector"),
    )
    different = saved(different, "different-vectors")
    links = None
    for size, n in sorted(different.groupBy("size").count().collect()):
        found = _links_of_size(different.where(F.col("size") == size), size, n)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = saved(links, "vector-links")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    about = different.select("key", "node", "weight").join(counts, "node", "left")
    about = about.join(connected_components(links, "node", "root"), "node", "left")
    smallest = F.conv(F.hex(F.substring(F.coalesce("label", "node"), 1, 8)), 16, -10).cast("long").bitwiseXOR(F.lit(-LARGEST_ID - 1))
    about = about.select("key", "weight", "n", F.nullif(smallest, F.lit(LARGEST_ID)).alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return rows.select("vec_id", "key").join(about, "key", "left").select(
        "vec_id",
        (F.coalesce(F.col("weight") - 1, F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links_of_size(different: DataFrame, size: int, n: int) -> DataFrame:
    """Link counts and one link for each linked vector: ``node, n, root``."""
    spark = different.sparkSession
    sample = different.orderBy("key").limit(TRAINING_VECTORS).select("vector").collect()
    sample = np.stack([unpacked(r["vector"], size) for r in sample]).astype(np.float32)
    index = spark.sparkContext.broadcast(QuantisedLists(sample, max(1, round(math.sqrt(n) / 8))))

    def start():
        lists = index.value

        def place(node: bytes, weight: int, vector: bytes) -> Iterator[tuple]:
            home, further, code, error = lists.place(unpacked(vector, size).astype(np.float32))
            yield node, weight, vector, home, home, code, error, np.array(further, np.int32).tobytes()
            for number in [home, *further]:
                yield node, weight, vector, home, number, None, None, None

        return place

    fields = {
        "node": "binary", "weight": "long", "vector": "binary", "home": "int", "list": "int", "code": "binary",
        "error": "double", "further": "binary",
    }
    path = scratch_dir(spark, "inverted-lists")
    map_rows(different.select("node", "weight", "vector"), start, fields).write.parquet(path)
    placed = spark.read.parquet(path)
    # As many blocks of stored and of searching vectors as keep each within its bound.
    blocks = placed.groupBy("list").agg(
        F.ceil(F.count("code") / ROWS_PER_BLOCK).alias("stored_blocks"),
        F.ceil(F.count(F.when(F.col("code").isNull(), 1)) / ROWS_PER_BLOCK).alias("search_blocks"),
    )

    def own(blocks_there: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.greatest(F.col(blocks_there), F.lit(1)))

    def every(blocks_there: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(blocks_there), F.lit(1)) - 1))

    both = placed.join(blocks, "list")
    stored = both.where("code is not null").withColumn("b", own("stored_blocks")).withColumn("s", every("search_blocks"))
    asking = both.where("code is null").withColumn("s", own("search_blocks")).withColumn("b", every("stored_blocks"))
    columns = ["list", "b", "s", *(c for c in fields if c != "list")]
    cells = stored.select(columns).union(asking.select(columns))
    return cells.groupBy("list", "b", "s").applyInPandas(
        lambda block: _compare(index.value, size, block), "node binary, n long, root binary"
    )


def link_vectors_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
