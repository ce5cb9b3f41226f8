"""Exact and near copies among whole documents by order-preserving min-hashing.

A document is its sequence of words. Each of several hash functions picks the
two smallest of its five-word runs, repeated runs told apart by their number,
and keeps the two in text order. Documents that agree in one such ordered
sample are candidates: agreement grows with the share of common runs and with
their order, and so with edit similarity. Candidates are then aligned within a
band and linked if at least 80% of the words match.

Every document is first aligned with one other: the first document of most of
its groups with a common sample. Linked documents count as one class from there
on. Groups that still hold several classes are then compared in one task each, or in
several if they are large. Lengths and word pairs bound the edits of two texts from below; those
that pass are aligned, the likeliest first, unless links found before have joined their classes.
No candidate is left out unless it can't change a class, and only links leave the task, fewer than it has texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.rows import map_rows
from ratelens.operators.graph import connected_components
from ratelens.operators.workspace import scratch_dir
from ratelens.sources.tables import read_table

WORDS_PER_RUN = 5
SAMPLES = 24
RUNS_PER_SAMPLE = 2
LEAST_SIMILARITY = 0.8
# Texts of a group that are compared with each other at once, and words that they may have together.
TEXTS_AT_ONCE = 1024
WORDS_AT_ONCE = 1 << 24

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SEEDS = np.random.default_rng(11).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)
IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
CELLS_AT_ONCE = 1 << 20
BLOCK = 32
# Groups of words that are counted up to 255, and groups of word pairs whose counts are noted as odd or even.
WORD_COUNTS, PARITIES = 1024, 2048
# Words up to which an alignment is kept in the bits of integers.
SHORT_TEXT = 4096


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Powers:
    """Powers of the hash base and of its inverse, kept up to the longest text seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", BASE), ("down", BASE_INVERSE)):
                steps = np.full(max(n, 1 << 14), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


POWERS = _Powers()


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash for each word (letters and digits, in lower case) of a text."""
    data = np.frombuffer(text.lower().encode("utf-8"), np.uint8)
    inside = np.concatenate([[False], IS_WORD[data], [False]])
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(borders):
        return np.empty(0, np.uint64)
    starts, ends = borders[::2], borders[1::2]
    up, down = POWERS.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1])])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def ordered_samples(words: np.ndarray) -> list[int]:
    """One hash for each sample: the smallest word runs under its hash function, in text order."""
    if not len(words):
        return []
    width = min(WORDS_PER_RUN, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for j in range(width):
        runs = mixed(runs * BASE + words[j : j + len(runs)])
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    number = np.empty(len(runs), np.uint64)
    number[order] = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    runs = mixed(runs + number * BASE)
    take = min(RUNS_PER_SAMPLE, len(runs))
    out = []
    step = max(1, CELLS_AT_ONCE // len(runs))
    for at in range(0, SAMPLES, step):
        seeds = SEEDS[at : at + step, None]
        values = mixed(runs[None] * seeds)
        places = np.sort(np.argpartition(values, take - 1, axis=1)[:, :take], axis=1)
        key = seeds[:, 0].copy()
        for j in range(take):
            key = mixed(key * BASE + runs[places[:, j]])
        out += key.view(np.int64).tolist()
    return out


def word_pairs(words: np.ndarray) -> np.ndarray:
    """One hash for each two neighbouring words."""
    words = words.astype(np.uint64)
    return mixed(words[:-1] * BASE + words[1:])


def word_counts(words: np.ndarray) -> np.ndarray:
    """How many words a text has of each of ``WORD_COUNTS`` groups. An edited word changes two counts by one at most."""
    return np.minimum(np.bincount(words % WORD_COUNTS, minlength=WORD_COUNTS), 255).astype(np.int16)


def pair_parities(words: np.ndarray) -> np.ndarray:
    """One bit for each of ``PARITIES`` groups of word pairs: whether the text holds an odd number of them.

    An edited word changes four bits at most, so a quarter of the differing bits bounds the edits from below.
    """
    odd = np.bincount((word_pairs(words) % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def edits_within(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """True if at most ``limit`` inserted, deleted or replaced words turn ``a`` into ``b``.

    Follows, for a growing number of edits, how far each diagonal of the
    alignment reaches; only diagonals within that number of edits are open.
    """
    n, m = len(a), len(b)
    if abs(m - n) > limit:
        return False
    # Different ends, so that no match runs past them.
    a = np.concatenate([a, np.zeros(BLOCK + 1, np.uint64)])
    b = np.concatenate([b, np.ones(BLOCK + 1, np.uint64)])
    ahead = np.arange(BLOCK)

    def slide(reach: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        moving = np.flatnonzero((reach >= 0) & (reach + diagonals >= 0))
        while len(moving):
            at = reach[moving, None] + ahead
            same = a[np.minimum(at, n + BLOCK)] == b[np.minimum(at + diagonals[moving, None], m + BLOCK)]
            length = np.where(same.all(axis=1), BLOCK, same.argmin(axis=1))
            reach[moving] += length
            moving = moving[length == BLOCK]
        return reach

    reach = slide(np.zeros(1, np.int64), np.zeros(1, np.int64))
    for edits in range(limit + 1):
        goal = m - n + edits
        if 0 <= goal < len(reach) and reach[goal] >= n:
            return True
        wide = np.concatenate([[-2, -2], reach, [-2, -2]])
        diagonals = np.arange(-edits - 1, edits + 2)
        # Deleting a word comes from the diagonal above, replacing stays, inserting comes from below.
        reach = np.maximum(np.maximum(wide[2:] + 1, wide[1:-1] + 1), wide[:-2])
        reach = slide(np.minimum(reach, np.minimum(n, m - diagonals)), diagonals)
    return False


def edits_within_bits(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """The same answer as :func:`edits_within`, faster for texts of up to some thousand words.

    Keeps the band of the alignment table as the bits of two integers: where the
    count of edits rises (``up``) or falls (``down``) from one word of ``a`` to the next.
    """
    n, m = len(a), len(b)
    if abs(m - n) > limit:
        return False
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist(), limit):
        places[word] = places.get(word, 0) | 1 << i
    band = (1 << 2 * limit + 1) - 1
    corner = 1 << 2 * limit
    up, down, edits = band >> limit << limit, 0, min(limit, n)
    # The count is followed along the band's lower edge and, once that leaves the table, along its last row.
    for j, word in enumerate(b.tolist()):
        same = places.get(word, 0) >> j & band
        level = (((same & up) + up) ^ up | same | down) & band
        rise = down | band & ~(level | up)
        fall = level & up
        if j < n - limit:
            edits += not level & corner
            if edits > 2 * limit + m - n:  # more than the last row can take back
                return False
        else:
            row = 1 << n - 1 - j + limit
            edits += bool(rise & row) - bool(fall & row)
        level >>= 1
        up, down = fall | band & ~(level | rise), level & rise
    return edits <= limit


def between_common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both word sequences without the words that they share at the start and at the end."""
    for _ in range(2):
        shorter = min(len(a), len(b))
        same = a[:shorter] == b[:shorter]
        start = shorter if same.all() else int(same.argmin())
        a, b = a[start:][::-1], b[start:][::-1]
    return a, b


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """True if at most a fifth of the longer word sequence must be edited to reach the other."""
    limit = int((1 - LEAST_SIMILARITY) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > limit:
        return False
    a, b = between_common_ends(a, b)
    longer = max(len(a), len(b))
    if longer <= limit:
        return True
    if longer - 1 > 2 * limit:
        # An edit changes two pairs of neighbouring words at most, so pairs in common bound the edits from below.
        pairs_a, pairs_b = word_pairs(a), word_pairs(b)
        pairs, counts = np.unique(np.concatenate([pairs_a, pairs_b]), return_counts=True)
        own = np.bincount(np.searchsorted(pairs, pairs_a), minlength=len(pairs))
        if int(np.minimum(own, counts - own).sum()) < longer - 1 - 2 * limit:
            return False
    return (edits_within_bits if longer <= SHORT_TEXT else edits_within)(a, b, limit)


def text_key() -> Column:
    """Identity of a text. Rows without a text have nothing to compare and stand for themselves."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.concat(F.lit("no text\0"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))))


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sampled(documents: DataFrame) -> DataFrame:
    def start():
        def sample(doc_id: int, key: bytes, text: str | None) -> Iterator[tuple]:
            words = word_hashes(text or "")
            yield doc_id, bytes(key), len(words), ordered_samples(words)

        return sample

    rows = documents.select("doc_id", text_key().alias("key"), "text")
    columns = {"doc_id": "long", "key": "binary", "n_words": "long", "samples": "array<long>"}
    return map_rows(rows, start, columns)


def _word_sequences(texts: DataFrame) -> DataFrame:
    """``key, words``: the words of each text, told apart by 32 bits."""

    def start():
        def hashed(key: bytes, text: str) -> Iterator[tuple]:
            yield key, word_hashes(text).astype(np.uint32).tobytes()

        return hashed

    return map_rows(texts.select("key", "text"), start, {"key": "binary", "words": "binary"})


def _linked(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of text keys whose texts are similar."""

    def start():
        def compare(a: bytes, b: bytes, words_a: bytes, words_b: bytes) -> Iterator[tuple]:
            if similar(np.frombuffer(words_a, np.uint32), np.frombuffer(words_b, np.uint32)):
                yield a, b

        return compare

    with_a = pairs.join(sequences.toDF("a", "words_a"), "a")
    both = with_a.join(sequences.toDF("b", "words_b"), "b")
    return map_rows(both.select("a", "b", "words_a", "words_b"), start, {"a": "binary", "b": "binary"})


class _Classes:
    """Classes of the texts of one part, joined by every link."""

    def __init__(self, labels: list[bytes]):
        first: dict[bytes, int] = {}
        self.parent = [first.setdefault(bytes(label), i) for i, label in enumerate(labels)]

    def of(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i


class _Links:
    """Takes the texts of one part after the other and yields links ``a, b`` that join their classes."""

    def __init__(self):
        self.part: int | None = None
        self.rows: list[tuple] = []

    def __call__(self, part: int, *row) -> Iterator[tuple]:
        if part != self.part:
            yield from self.finish()
            self.part = part
        self.rows.append(row)

    def finish(self) -> Iterator[tuple]:
        rows, self.rows = self.rows, []
        if len(rows) < 2:
            return
        number, sides, keys, labels, samples, texts = zip(*rows)
        words = [np.frombuffer(w, np.uint32) for w in texts]
        classes = _Classes(labels)
        for i, j in self.candidates(number[0], np.array(sides), keys, samples, words, classes):
            if classes.of(i) != classes.of(j) and similar(words[i], words[j]):
                classes.parent[classes.of(i)] = classes.of(j)
                yield keys[i], keys[j]

    @staticmethod
    def candidates(
        number: int, side: np.ndarray, keys: tuple, samples: tuple, words: list[np.ndarray], classes: _Classes
    ) -> list[tuple[int, int]]:
        """The pairs that this part has to compare and whose edits are not out of bounds, those with most in common first."""
        length, sample = np.array([len(w) for w in words]), np.array(samples, np.int64)
        counts, odd = np.stack([word_counts(w) for w in words]), np.stack([pair_parities(w) for w in words])
        turn = np.array([k[0] for k in keys])
        label = np.array([classes.of(i) for i in range(len(length))])
        places = np.arange(sample.shape[1])
        second = np.flatnonzero(side == 2)
        found = []
        for i in np.flatnonzero(side < 2):
            others = second if side[i] else np.arange(i + 1, len(length))
            others = others[label[others] != label[i]]
            limit = ((1 - LEAST_SIMILARITY) * np.maximum(length[others], length[i]) + 1e-9).astype(np.int64)
            alike = np.abs(length[others] - length[i]) <= limit
            others, limit = others[alike], limit[alike]
            # A pair counts only in one of its common groups, which differs from pair to pair: the next one from its turn on.
            common = sample[others] == sample[i]
            wait = np.where(common, (places - (turn[others] + turn[i])[:, None]) % len(places), len(places))
            here = wait.argmin(axis=1) == number
            others, limit, shared = others[here], limit[here], common[here].sum(axis=1)
            near = np.bitwise_count(odd[others] ^ odd[i]).sum(axis=1, dtype=np.int64) <= 4 * limit
            others, limit, shared = others[near], limit[near], shared[near]
            near = np.abs(counts[others] - counts[i]).sum(axis=1, dtype=np.int64) <= 2 * limit
            found += zip(-shared[near], [i] * int(near.sum()), others[near])
        return [(int(i), int(j)) for _, i, j in sorted(found)]


def _further_links(placed: DataFrame, nodes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Links ``a, b`` between texts of different classes that agree in a sample, enough to join all classes that are linked.

    The members of a large group are dealt into blocks, and every two blocks meet in a part of their own.
    """
    group = ["number", "sample"]
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / TEXTS_AT_ONCE, F.sum("n_words") / WORDS_AT_ONCE))
    sizes = placed.groupBy(*group).agg(blocks.alias("blocks"), F.min("label").alias("low"), F.max("label").alias("high"))
    mixed_groups = sizes.where("low <> high").select(*group, "blocks")
    members = placed.join(mixed_groups, group).withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.xxhash64(*group, F.least("block", "other"), F.greatest("block", "other"))
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    rows = met.select(part.alias("part"), "number", side.alias("side"), "key", "label")
    rows = rows.join(nodes.select("key", "samples"), "key").join(sequences, "key")
    rows = rows.select("part", "number", "side", "key", "label", "samples", "words")
    return map_rows(rows.repartition("part").sortWithinPartitions("part"), _Links, {"a": "binary", "b": "binary"})


def copy_classes(documents: DataFrame) -> DataFrame:
    """Classes of exact and near copies: ``doc_id, key, class_id, kept``.

    One row for each different pair of id and text (``key`` identifies the
    text). ``class_id`` is the smallest id of the class and ``kept`` marks one
    row of each class. Equal texts, empty ones too, are copies; a null text
    is a copy of nothing. Rows without an id take part with a null id.
    """
    rows = _saved(_sampled(documents), "text-samples").distinct()
    texts_of = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id"), *(F.any_value(c).alias(c) for c in ("n_words", "samples")))
    nodes = _saved(texts_of, "texts")
    members = nodes.select("key", "n_words", F.posexplode("samples").alias("number", "sample"))
    firsts = members.groupBy("number", "sample").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = _saved(members.join(firsts.where("n > 1"), ["number", "sample"]).drop("n"), "shared-samples")

    wanted = shared.select("key").distinct().join(nodes.select("key", "doc_id"), "key")
    sources = documents.where("text is not null").select("doc_id", text_key().alias("key"), "text")
    same_row = (sources["doc_id"].eqNullSafe(wanted["doc_id"])) & (sources["key"] == wanted["key"])
    sequences = _saved(_word_sequences(sources.join(wanted, same_row, "left_semi")), "word-sequences")

    # Each document first meets the one that leads most of its groups.
    leads = shared.where("key <> first").groupBy("key", "first").agg(F.count(F.lit(1)).alias("n"))
    to_first = leads.groupBy(F.col("key").alias("a")).agg(F.max(F.struct("n", "first")).getField("first").alias("b"))
    links = _saved(_linked(to_first, sequences), "links")
    labels = _saved(connected_components(links, "a", "b"), "classes")

    placed = shared.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    more = _saved(_further_links(placed, nodes, sequences), "further-links")
    if not more.isEmpty():
        labels = _saved(connected_components(links.union(more), "a", "b"), "classes")

    labelled = rows.select("doc_id", "key").join(labels.withColumnRenamed("node", "key"), "key", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "key"))
    heads = labelled.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("head")
    )
    kept = F.col("head.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("head.key") == F.col("key"))
    return labelled.join(heads, "label").select("doc_id", "key", "class_id", kept.alias("kept"))


def near_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, kept`` of every document; see :func:`copy_classes`."""
    return copy_classes(documents).select("doc_id", "class_id", "kept")


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, less all but one of each class of copies."""
    kept = copy_classes(documents).where("kept").select("doc_id", "key")
    # The caller's columns stay together in one, so no name of theirs can clash.
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    marked = documents.select(F.col("doc_id").alias("id"), text_key().alias("text_key"), row)
    same = marked["id"].eqNullSafe(kept["doc_id"]) & (marked["text_key"] == kept["key"])
    # A row that the table holds twice is a copy of itself.
    repeats = Window.partitionBy("id", "text_key").orderBy(F.lit(1))
    rows = marked.join(kept, same, "left_semi").withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1")
    return rows.select("row.*")


def near_copies_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_copies(read_table(spark, tables_dir, "documents"))
