"""Banded alignment against the full alignment table, on made-up word numbers."""

import numpy as np

from ratelens.llm.near_copies import edits_within, edits_within_bits


def edits(a: list[int], b: list[int]) -> int:
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def test_alignments_equal_the_full_table():
    random = np.random.default_rng(3)
    for _ in range(1500):
        a, b = (random.integers(0, 4, random.integers(0, 16)).astype(np.uint64) for _ in range(2))
        least = edits(a.tolist(), b.tolist())
        for limit in (0, 1, 3, 6, 12):
            assert edits_within(a, b, limit) == edits_within_bits(a, b, limit) == (least <= limit)
