"""Group spelling variants: which words of a corpus are one typing error apart.

Every word is compared with the vocabulary through a bit-sliced position index.
For each position and letter, a bitset marks the words that have this letter
there. Reading a word letter by letter, a few bitwise operations then follow
all words at once: those equal so far, and those with one letter replaced, left
out or added so far, for which the positions are shifted by one.

Two words with at most one such error share their first or their last half, so
the vocabulary is dealt out by halves and an index covers only words that can
match.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.workspace import scratch_dir, ship_library
from ratelens.sources.tables import read_table

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 7
MIN_COUNT = 2
# A form must be this many times as frequent as its variant.
FORM_RATIO = 10
# One deletion is planted in one of so many runs.
DAMAGE_ONE_IN = 31
# Words that one index covers, and from which on the words of one half are split.
INDEX_WORDS = 4096
HOT_HALF = 2 * INDEX_WORDS


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, run``: every maximal run of letters of every text, A-Z in lower case.

    Runs shorter than the shortest word are left out. Null texts have none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))).alias("run"))
    small = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", CAPITALS, SMALL)).otherwise(F.col("run"))
    return runs.where(F.char_length("run") >= MIN_LENGTH).select("doc_id", small.alias("run"))


def with_letter_lost(doc_id: Column, run: Column, one_in: int = DAMAGE_ONE_IN) -> Column:
    """The run, in one of ``one_in`` cases without one of its letters, both chosen by a checksum.

    This plants a known share of typing errors, by which the grouping can be judged.
    A null ``doc_id`` counts as empty text.
    """
    chance = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (chance % F.char_length(run)).cast("int")
    lost = F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.char_length(run)))
    return F.when(chance % one_in == 0, lost).otherwise(run)


def count_words(words: DataFrame) -> DataFrame:
    """``word, n`` for words of at least 7 letters that occur at least twice."""
    long_words = words.where(F.char_length("word") >= MIN_LENGTH)
    return long_words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


class PositionIndex:
    """Bitsets over words: who has which letter at which position, who shares which half."""

    def __init__(self, words: list[tuple[str, int]]):
        self.at: dict[tuple[int, str], int] = {}
        self.half: dict[tuple[int, str], int] = {}
        self.long: dict[int, int] = {}
        for i, (word, shorter) in enumerate(words):
            bit, start = 1 << i, shorter // 2
            key = shorter, word[:start]
            self.half[key] = self.half.get(key, 0) | bit
            self.long[len(word)] = self.long.get(len(word), 0) | bit
            for place in range(start, len(word)):
                letter = place, word[place]
                self.at[letter] = self.at.get(letter, 0) | bit

    def near(self, word: str, shorter: int) -> int:
        """The set of words one error away that start with the same half, where the shorter word has that length.

        An error within equal halves can always be told as one behind them, so reading starts there.
        """
        at, size, start = self.at, len(word), shorter // 2
        equal = self.half.get((shorter, word[:start]), 0)
        if size > shorter:  # two words of the greater length meet where that is the shorter one
            equal &= self.long.get(shorter, 0)
        replaced = without = added = 0
        for place in range(start, size):
            if not (equal or replaced or without or added):
                return 0
            letter = word[place]
            here = at.get((place, letter), 0)
            still = equal & here
            replaced = replaced & here | equal ^ still
            without = without & at.get((place - 1, letter), 0) | equal
            added = (added | equal) & at.get((place + 1, letter), 0)
            equal = still
        length = self.long.get
        return replaced & length(size, 0) | without & length(size - 1, 0) | (added | equal) & length(size + 1, 0)


def bits(members: int) -> Iterator[int]:
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Per word that asks: how many near words the cell's index holds, and the most frequent one."""
    held = cell[cell["held"]]
    words, counts = held["word"].tolist(), held["n"].tolist()
    backwards = held["backwards"].tolist()
    indexes = {}
    for side in (False, True):
        numbers = [i for i, b in enumerate(backwards) if b == side]
        turned = [words[i][::-1] if side else words[i] for i in numbers]
        shorter = held["shorter"].tolist()
        indexes[side] = PositionIndex([(w, shorter[i]) for w, i in zip(turned, numbers)]), numbers
    out = []
    asking = cell[cell["asks"]]
    for word, side, shorter in zip(asking["word"].tolist(), asking["backwards"].tolist(), asking["shorter"].tolist()):
        index, numbers = indexes[side]
        found = [numbers[i] for i in bits(index.near(word[::-1] if side else word, shorter))]
        if side:  # words that also share their first half meet there
            found = [i for i in found if words[i][: shorter // 2] != word[: shorter // 2]]
        if found:
            most, form = min((-counts[i], words[i]) for i in found)
            out.append((word, len(found), -most, form))
    return pd.DataFrame(out, columns=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for words with near words; ``form`` is the most frequent of these.

    ``words`` has distinct words of at least 3 letters and their counts ``n``. Ties go to the
    first word in code-point order. Halves shared by very many words are split
    over several tasks, each of which compares one part with one other.
    """
    spark = words.sparkSession
    ship_library(spark)
    length = F.char_length("word")
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")
    # As the shorter or equal one of a pair, and as the longer one.
    lengths = F.explode(F.array(length, length - 1)).alias("shorter")
    rows = words.select("word", "n", lengths).select("*", sides)
    turned = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    half = F.substring(turned, F.lit(1), F.floor(F.col("shorter") / 2).cast("int"))
    rows = rows.withColumn("half", F.xxhash64("backwards", "shorter", half))

    hot = rows.groupBy("half").count().where(F.col("count") > HOT_HALF)
    hot = hot.select("half", F.ceil(F.col("count") / INDEX_WORDS).cast("int").alias("parts"))
    rows = rows.join(hot, "half", "left")
    n_cells = max(1, words.count() * 4 // INDEX_WORDS)
    columns = ["word", "n", "shorter", "backwards"]
    whole = rows.where("parts is null").select(
        F.pmod("half", F.lit(n_cells)).alias("cell"), *columns, F.lit(True).alias("held"), F.lit(True).alias("asks")
    )
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    parted = rows.where("parts is not null").select(
        "*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    )
    parted = parted.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("held"))
    pair = F.when(F.col("held"), F.struct("own", "other")).otherwise(F.struct(F.col("other").alias("own"), F.col("own").alias("other")))
    # Cells of split halves are numbered after the others.
    cell = F.pmod(F.xxhash64("half", pair), F.lit(1 << 60)) + n_cells
    parted = parted.select(cell.alias("cell"), *columns, "held", (~F.col("held")).alias("asks"))
    found = whole.union(parted).groupBy("cell").applyInPandas(near_in_cell, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where a chain of forms ends, for every word that has a form.

    Each form is at least ten times as frequent as the word before, so chains are
    short; every round doubles the length that is followed.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        path = scratch_dir(spark, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left")
        longer.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        followed = spark.read.parquet(path)
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """Every word with its more usual spelling: ``word, form, root, n, n_near, form_n``.

    ``words`` holds distinct words and their counts ``n``. Words are near if they
    differ by one inserted, deleted or replaced code point. A word's form is its
    most frequent near word (ties: first in code-point order), if that is at least
    ten times as frequent, else null; ``root`` follows forms to the last. An empty
    table gives an empty result.
    """
    spark = words.sparkSession
    path = scratch_dir(spark, "word-forms")
    near = near_words(words)
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"),
    ).write.parquet(path)
    forms = spark.read.parquet(path)
    roots = follow_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of ``docs``, one of 31 runs having lost a letter.

    Reads ``doc_id`` and ``text`` only; repeated rows count each time.
    """
    runs = letter_runs(docs)
    path = scratch_dir(docs.sparkSession, "word-counts")
    count_words(runs.select(with_letter_lost(F.col("doc_id"), F.col("run")).alias("word"))).write.parquet(path)
    return group_variants(docs.sparkSession.read.parquet(path))


def spelling_variants_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spelling_variants(read_table(spark, tables_dir, "documents"))
