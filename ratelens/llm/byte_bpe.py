"""Byte-level byte-pair encoding and decoding of whole texts in linear time.

Instead of repeating the cheapest merge, the encoder walks a piece once from
left to right. An Aho-Corasick automaton over the vocabulary (bytes mapped to
Latin-1 characters) gives the longest token at every position; the walk takes
it if it can stand beside the token before it, else tries the next shorter
token, and steps back when none is left. Two tokens can stand side by side if
merging their joined bytes would give just these two; that answer is
remembered for each pair. The result is exactly what repeated merging gives.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from ratelens.llm.rows import map_rows
from ratelens.llm.token_ids import RememberedIds, read_file, tokenizer_path
from ratelens.sources.tables import read_table

# The split pattern published with the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PAIRS = 1_000_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte tokens with merge ranks.

    The 256 single bytes must have the lowest ranks.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(ranks.get(bytes([b]), 256) > 255 for b in range(256)):
            raise ValueError("the vocabulary needs every single byte among its 256 lowest ranks")
        self.ranks = ranks
        self.pieces = regex.compile(pattern)
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for token, rank in ranks.items():
            if len(token) > 1:
                self._learn_merge(token, rank)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.beside: dict[tuple[int, int], bool] = {}

    def _learn_merge(self, token: bytes, rank: int) -> None:
        """Find the two tokens whose merge makes ``token``, by merging its bytes up to the last step."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            options = [(self.ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best, i = min(options)
            if best >= rank:
                return  # no merges lead to this token
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        pair = (self.ranks[parts[0]], self.ranks[parts[1]])
        self.halves[rank] = pair
        self.joined[pair] = rank

    def can_stand_beside(self, left: int, right: int) -> bool:
        """True if merging the bytes of both tokens together gives just these two tokens."""
        key = (left, right)
        known = self.beside.get(key)
        if known is None:
            if len(self.beside) >= REMEMBERED_PAIRS:
                self.beside.clear()
            known = self.beside[key] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        # Undo merges from the latest to the earliest. At each stage the two tokens at the
        # border must not merge before the merge that was undone last.
        before = len(self.ranks) + 1
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            if left > right:
                if left not in self.halves:
                    return True
                # Of two equal merges the one further left comes first: here the token's own.
                before, left = left, self.halves[left][1]
            else:
                if right not in self.halves:
                    return True
                before, right = right + 1, self.halves[right][0]

    def _next_shorter(self, rank: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if rank not in self.shorter:
            token = self.token_bytes[rank]
            prefixes = (self.ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((p for p in prefixes if p is not None), None)
        return self.shorter[rank]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest = [0] * len(piece)
        for end, (length, rank) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - length + 1] = rank  # a longer token ends later
        out: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while True:
            end = at + len(self.token_bytes[token])
            if end not in dead and (not out or self.can_stand_beside(out[-1], token)):
                out.append(token)
                if end == len(piece):
                    return out
                at, token = end, longest[end]
                continue
            shorter = self._next_shorter(token)
            while shorter is None:
                dead.add(at)
                token = out.pop()
                at -= len(self.token_bytes[token])
                shorter = self._next_shorter(token)
            token = shorter

    def encode_new(self, texts: list[str]) -> list[bytes]:
        """Id bytes of each text, split by the pattern."""
        out = []
        for text in texts:
            ids = [i for piece in self.pieces.findall(text) for i in self.encode_piece(piece.encode("utf-8"))]
            out.append(struct.pack(f"<{len(ids)}I", *ids))
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian 32-bit ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def shared_encoder(rank_file: bytes) -> tuple[ByteBpe, RememberedIds]:
    """One encoder for all tasks that a Python worker runs, so its memory stays warm."""
    bpe = ByteBpe(read_ranks(rank_file))
    return bpe, RememberedIds(bpe.encode_new)


def encode_texts(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per input
    row, repeated ids included: the hashes are over the ids as little-endian
    unsigned 32-bit integers and over the decoded bytes. A null text counts as
    empty (0 tokens, hashes of no bytes). Other input columns are not read.
    """
    rank_file = documents.sparkSession.sparkContext.broadcast(
        read_file(ranks_path or tokenizer_path("byte_bpe_50k.tiktoken"))
    )

    def start():
        bpe, memory = shared_encoder(rank_file.value)

        def digest(doc_id: int, text: str | None) -> Iterator[tuple]:
            ids = memory.encode(text or "")
            yield doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

        return digest

    fields = {"doc_id": "long", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return map_rows(documents.select("doc_id", "text"), start, fields)


def encode_texts_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_texts(read_table(spark, tables_dir, "documents"))
