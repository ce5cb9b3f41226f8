"""Licence phrases in whole texts, found through a positional index of rare words.

The words of every licence notice are weighed by how rare they are over all
documents. Each notice is indexed by so many of its rarest words, with their
places, that no sufficient match can lack them all. A document's licence words
are looked up in that index, its rarest ones first. Each says where in the text
a notice would start; there the other words of the notice must stand at the
same relative places, and its mandatory key phrases word for word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.rows import map_rows
from ratelens.sources.tables import read_table

# Runs of digits, lower-case Latin letters and all characters beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# The weighted share of a notice's words that must match.
LEAST_COVERAGE = 0.75

# label: phrases whose every occurrence is counted.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# label, words of a notice, key phrases that must occur in it.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ["hereby granted free of charge"]),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("apache-2", "apache license version 2 0 january 2004", ["apache license version 2"]),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0", ["mozilla public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ["source and binary forms"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", ["permission to use copy modify"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["released into the public domain"]),
]
# label: name of the licence, version, date in the title of its text.
GNU_LICENSES = [
    ("gpl-2", "gnu general public license", "2", "june 1991"),
    ("gpl-3", "gnu general public license", "3", "29 june 2007"),
    ("lgpl", "gnu lesser general public license", "2 1", "february 1999"),
    ("lgpl", "gnu lesser general public license", "3", "29 june 2007"),
    ("agpl-3", "gnu affero general public license", "3", "19 november 2007"),
]
# label: what follows "a Creative Commons" in the usual sentence.
CREATIVE_COMMONS = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution sharealike",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}
# label: words of the licence's SPDX identifiers, up to the version that tells it from others.
SPDX_NAMES = [
    ("mit", "mit"), ("apache-2", "apache 2 0"), ("gpl-2", "gpl 2 0"), ("gpl-3", "gpl 3 0"), ("lgpl", "lgpl 2 1"),
    ("lgpl", "lgpl 3 0"), ("agpl-3", "agpl 3 0"), ("mpl-2", "mpl 2 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"),
    ("isc", "isc"), ("unlicense", "unlicense"), ("cc-by", "cc by 4 0"), ("cc-by-sa", "cc by sa 4 0"),
    ("cc-by-nc", "cc by nc 4 0"),
]


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    keys: list[list[bytes]]
    base: bool


def notices() -> list[Notice]:
    rows = list(NOTICES)
    for label, name, version, date in GNU_LICENSES:
        rows.append((label, f"licensed under the {name} version {version}", [f"{name} version {version}"]))
        rows.append((label, f"{name} version {version} {date}", [f"{name} version {version}"]))
        header = f"modify it under the terms of the {name} as published by the free software foundation either version {version} of the license"
        rows.append((label, header, [name, f"either version {version} of the license"]))
    for label, terms in CREATIVE_COMMONS.items():
        rows.append((label, f"licensed under a creative commons {terms} 4 0 international license", [f"creative commons {terms} 4 0"]))
    for label, name in SPDX_NAMES:
        rows.append((label, f"spdx license identifier {name}", [f"spdx license identifier {name}"]))
    base = [Notice(label, phrase.encode().split(), [], True) for label, phrase in BASE_PHRASES.items()]
    return base + [Notice(label, text.encode().split(), [k.encode().split() for k in keys], False) for label, text, keys in rows]


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes, with only A to Z lower-cased."""
    return WORD.findall((text or "").encode("utf-8").lower())


def word_weights(documents: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency over all documents of every word in the notices.

    Each task sends one count per licence word at most.
    """
    wanted = frozenset(w for notice in notices() for w in notice.words)

    class Count:
        def __init__(self):
            self.seen: Counter = Counter()

        def __call__(self, text: str | None) -> tuple:
            self.seen[b""] += 1
            self.seen.update(wanted.intersection(words_of(text)))
            return ()

        def finish(self) -> Iterator[tuple]:
            yield from self.seen.items()

    counts = map_rows(documents.select("text"), Count, {"word": "binary", "n": "long"})
    n = {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((1 + n.get(b"", 0)) / (1 + n.get(w, 0))) + 1 for w in wanted}


class RareWordIndex:
    """Postings ``rare word -> (notice, place in the notice)`` and the search through them."""

    def __init__(self, weights: dict[bytes, float]):
        self.notices = notices()
        self.weights = weights
        self.totals = [sum(weights[w] for w in notice.words) for notice in self.notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for n, notice in enumerate(self.notices):
            # Words that weigh more than may be missing can't all be missing.
            spare = 0.0 if notice.base else (1 - LEAST_COVERAGE) * self.totals[n] + 1e-9
            for place in sorted(range(len(notice.words)), key=lambda i: (-weights[notice.words[i]], i)):
                self.postings.setdefault(notice.words[place], []).append((n, place))
                spare -= weights[notice.words[place]]
                if spare < 0:
                    break

    def coverage(self, n: int, there: list[bytes]) -> float:
        """Weighted share of a notice's words that stand in their places; 0 if it is too small or a key phrase lacks."""
        notice = self.notices[n]
        if there == notice.words:
            return 1.0
        if notice.base or len(there) < len(notice.words):
            return 0.0
        share = sum(self.weights[w] for w, found in zip(notice.words, there) if w == found) / self.totals[n]
        whole = all(any(there[i : i + len(key)] == key for i in range(len(there))) for key in notice.keys)
        return share if whole and share >= LEAST_COVERAGE else 0.0

    def search(self, words: list[bytes]) -> Iterator[tuple[Notice, int, float]]:
        """Every place where a notice stands: the notice, its first word and its weighted coverage."""
        places: dict[bytes, list[int]] = {}
        for at, word in enumerate(words):
            if word in self.postings:
                places.setdefault(word, []).append(at)
        tested: set[tuple[int, int]] = set()
        for word in sorted(places, key=lambda w: (-self.weights[w], w)):
            for n, place in self.postings[word]:
                notice = self.notices[n]
                for start in (at - place for at in places[word]):
                    if start < 0 or (n, start) in tested:
                        continue
                    tested.add((n, start))
                    share = self.coverage(n, words[start : start + len(notice.words)])
                    if share:
                        yield notice, start, share


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences named in each whole text.

    Returns one row per input row: ``doc_id, n_words``, ``n_base`` (places of the
    base phrases), ``first_word`` and ``last_word`` (their smallest and largest
    start, null without any), ``base_labels``, ``labels`` (those of the notices
    too; both sorted and comma-joined) and ``score`` (the best match, 0 to 1).
    A null text counts as empty; other columns are not read.
    """
    weights = word_weights(documents)

    def start():
        index = RareWordIndex(weights)

        def scan(doc_id: int, text: str | None) -> Iterator[tuple]:
            words = words_of(text)
            found = list(index.search(words))
            base = [place for notice, place, _ in found if notice.base]
            yield (
                doc_id,
                len(words),
                len(base),
                min(base, default=None),
                max(base, default=None),
                ",".join(sorted({notice.label for notice, _, _ in found if notice.base})),
                ",".join(sorted({notice.label for notice, _, _ in found})),
                min(1.0, max((coverage for _, _, coverage in found), default=0.0)),
            )

        return scan

    fields = {
        "doc_id": "long", "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double",
    }
    return map_rows(documents.select("doc_id", "text"), start, fields)


def scan_licenses_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_licenses(read_table(spark, tables_dir, "documents"))
