"""Pack tokenized documents into sequences of a fixed length, with as few sequences as possible.

Documents are cut into pieces, which are stored without their texts. The pieces
are dealt out evenly over tasks of bounded size, so each task has short ones to
fill up its long ones, however the documents are ordered. There, pieces are
first placed by best fit, longest first. A local search then works on the underfull sequences: it
takes the emptiest one and moves a piece out of it, or swaps one piece for a
shorter one or two pieces for one, always by the exchange that raises the sum
of squared fills most. Sequences that become empty in this way are dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.rows import map_rows
from ratelens.llm.token_ids import read_file, shared_tokenizer, tokenizer_path
from ratelens.operators.workspace import scratch_dir
from ratelens.sources.tables import read_table

SEQUENCE_LENGTH = 2048
PIECES_AT_ONCE = 16_384
# Sequences of several pieces are numbered from here on, those of one full piece from 0.
FIRST_SHARED_SEQUENCE = 1 << 62


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Place pieces, longest first, where they leave the least room; return the piece numbers of each bin."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has exactly r tokens of room
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[i]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        if room > length:
            with_room.setdefault(room - length, []).append(b)
            rooms |= 1 << (room - length)
    return bins


def empty_bins_by_exchange(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Exchange pieces between underfull bins while that raises the squared fill; return the bins left.

    Each bin is tried once, from the emptiest on, and the search ends when the
    room left in the others could not take in the emptiest one.
    """
    sums = [sum(lengths[i] for i in b) for b in bins]
    open_bins = [b for b in range(len(bins)) if sums[b] < size]
    piece = np.array([i for b in open_bins for i in bins[b]], dtype=np.int64)
    home = np.array([k for k, b in enumerate(open_bins) for _ in bins[b]], dtype=np.int64)
    long = np.array(lengths, dtype=np.int64)[piece]
    fill = np.array([sums[b] for b in open_bins], dtype=np.int64)
    settled = np.zeros(len(fill), dtype=bool)

    for _ in range(len(fill)):
        source = int(np.argmin(np.where(settled | (fill == 0), size + 1, fill)))
        if settled[source] or fill[source] == 0:
            break
        if size * np.count_nonzero(fill) - fill.sum() - (size - fill[source]) < fill[source]:
            break
        while fill[source]:
            room = size - fill
            room[source] = -1
            room[fill == 0] = -1
            own = np.flatnonzero(home == source)
            best = (0, None, None)  # tokens that leave the source, the pieces that go, the piece that comes
            for outgoing in [(p,) for p in own] + [(p, q) for k, p in enumerate(own) for q in own[k + 1 :]]:
                total = int(long[list(outgoing)].sum())
                if len(outgoing) == 1:
                    fits = np.flatnonzero(room >= total)
                    if len(fits):
                        to = fits[np.argmax(fill[fits])]
                        best = max(best, (total, outgoing, ("bin", int(to))), key=lambda x: x[0])
                gain = total - long
                gain[(gain <= 0) | (gain > room[home])] = 0
                other = int(np.argmax(gain)) if len(gain) else 0
                if len(gain) and gain[other] > best[0]:
                    best = (int(gain[other]), outgoing, ("piece", other))
            moved, outgoing, target = best
            if not moved:
                break
            to = target[1] if target[0] == "bin" else int(home[target[1]])
            if target[0] == "piece":
                home[target[1]] = source
            home[list(outgoing)] = to
            fill[source] -= moved
            fill[to] += moved
        settled[source] = True

    kept = [b for b in range(len(bins)) if sums[b] == size]
    out = [bins[b] for b in kept]
    order = np.argsort(home, kind="stable")
    for group in np.split(piece[order], np.flatnonzero(np.diff(home[order])) + 1):
        if len(group):
            out.append(group.tolist())
    return out


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first of several may be shorter than ``size``."""
    first = n_tokens % size or size
    return [(0, first), *((at, size) for at in range(first, n_tokens, size))]


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Assign every token of every document to a place in a sequence of at most ``size`` tokens.

    A document is its token ids followed by ``end_id``; a null text counts as
    empty and so takes one token. Documents longer than ``size`` are cut.
    Repeated rows are packed each for itself and other columns are not read.

    Returns one row per piece: ``doc_id, piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of its little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` in that sequence.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        read_file(tokenizer or tokenizer_path("byte_bpe_50k.json"))
    )

    def start_cutting():
        memory = shared_tokenizer(definition.value)
        sequences = count(TaskContext.get().partitionId() << 40)

        def pieces(doc_id: int, text: str | None) -> Iterator[tuple]:
            ids = memory.encode(text or "") + end_id.to_bytes(4, "little")
            for number, (start, length) in enumerate(cut(len(ids) // 4, size)):
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                yield doc_id, number, start, length, crc, next(sequences) if length == size else None, 0

        return pieces

    class Packer:
        def __init__(self):
            self.rows: list[tuple] = []

        def __call__(self, *row) -> tuple:
            self.rows.append(row)
            return ()

        def finish(self) -> Iterator[tuple]:
            lengths = [row[3] for row in self.rows]
            first = FIRST_SHARED_SEQUENCE + (TaskContext.get().partitionId() << 40)
            for sequence, bin_rows in enumerate(empty_bins_by_exchange(best_fit(lengths, size), lengths, size), first):
                offset = 0
                for i in bin_rows:
                    yield *self.rows[i], sequence, offset
                    offset += lengths[i]

    fields = {
        "doc_id": "long", "piece": "int", "start": "long", "length": "long",
        "ids_crc32": "long", "sequence_id": "long", "offset": "long",
    }
    path = scratch_dir(documents.sparkSession, "pieces")
    map_rows(documents.select("doc_id", "text"), start_cutting, fields).write.parquet(path)
    stored = documents.sparkSession.read.parquet(path)
    short = stored.where(F.col("sequence_id").isNull()).drop("sequence_id", "offset")
    dealt = short.repartition(short.count() // PIECES_AT_ONCE + 1)
    return stored.where(F.col("sequence_id").isNotNull()).union(map_rows(dealt, Packer, fields))


def pack_documents_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(read_table(spark, tables_dir, "documents"))
