"""Spelling variants against a plain comparison of all words. All texts are made up for the test."""

import random
import re
import zlib
from collections import Counter

from ratelens.llm import spelling_variants as sv


def one_error_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    rows = {}
    for w, n in words.items():
        near = [(-m, v) for v, m in words.items() if one_error_apart(w, v)]
        best = min(near, default=(0, None))
        rows[w] = (best[1], n, len(near), -best[0]) if -best[0] >= 10 * n else (None, n, len(near), None)
    out = {}
    for w, (form, n, n_near, form_n) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        out[w] = form, root, n, n_near, form_n
    return out


def made_up_documents():
    rng = random.Random(3)
    stems = ["aaaaaaa", "aaaaaaaa", "interesting", "InteresÉing", "straßenähnlich", "abcabcabc"]
    stems += ["".join(rng.choice("abcé") for _ in range(rng.randint(7, 10))) for _ in range(30)]
    docs = []
    for i in range(60):
        words = []
        for _ in range(200):
            w = stems[min(int(rng.expovariate(0.2)), len(stems) - 1)]
            if rng.random() < 0.2:
                at = rng.randrange(len(w))
                w = w[:at] + rng.choice(["", "x", w[at] + "b"]) + w[at + 1 :]
            words.append(w)
        docs.append((i, rng.choice([" ", ", ", "1", "\n"]).join(words)))
    return docs + [(100, None), (101, ""), (102, "short words only"), (103, "interesting " * 20000)]


def test_variants_equal_a_comparison_of_all_words(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, "x", 0, 0) for i, t in docs], "doc_id long, text string, word string, n int, form int")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in sv.spelling_variants(df).collect()}
    assert got == expected(docs)
    assert sv.spelling_variants(df.limit(0)).count() == 0


def test_halves_with_many_words_are_split_without_loss(spark, monkeypatch):
    docs = made_up_documents()
    monkeypatch.setattr(sv, "INDEX_WORDS", 16)
    monkeypatch.setattr(sv, "HOT_HALF", 20)
    got = sv.spelling_variants(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == expected(docs)
