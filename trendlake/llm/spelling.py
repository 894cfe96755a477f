"""Grouping the spelling variants of a vocabulary with a bit-sliced position index.

For each position and letter a bitset holds which words have that letter there. A word is
looked up by walking through its letters: one set of words agrees so far without an
error, three more agree with one letter replaced, added or missing, the last two with
positions shifted by one. Each step updates all words at once with a few bitwise operations.

Two words that differ by one letter agree in their first or in their second half. So words
are dealt to groups by halves, each group has an index of its own, and no near pair is lost.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.plans.workspace import saved

#: Latin letters in UTF-8 after A-Z are lower-cased: a to z, and U+00C0 to U+00FF.
_LETTERS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
_HELD_WORDS = 300_000


class PositionIndex:
    """Finds the words that differ from a given one by exactly one replaced, added or missing letter."""

    def __init__(self, words: list[str]):
        self._words = words
        self._with = defaultdict(int)
        self._of_length = defaultdict(int)
        places = defaultdict(list)
        for i, word in enumerate(words):
            self._of_length[len(word)] |= 1 << i
            for place in enumerate(word):
                places[place].append(i)
        for place, own in places.items():
            bits = bytearray(len(words) // 8 + 1)
            for i in own:
                bits[i >> 3] |= 1 << (i & 7)
            self._with[place] = int.from_bytes(bits, "little")

    def near(self, word: str) -> Iterator[int]:
        """Places in the list of all words one letter away from `word`."""
        having, n = self._with.get, len(word)
        same, replaced, longer, shorter = (1 << len(self._words)) - 1, 0, 0, 0
        for i, letter in enumerate(word):
            here = having((i, letter), 0)
            shorter = (shorter & having((i - 1, letter), 0)) | same
            longer = (longer | same) & having((i + 1, letter), 0)
            replaced = (replaced & here) | (same & ~here)
            same &= here
            if not (same or replaced or longer or shorter):
                return
        length = self._of_length.get
        found = (replaced & length(n, 0)) | ((longer | same) & length(n + 1, 0)) | (shorter & length(n - 1, 0))
        while found:
            lowest = found & -found
            yield lowest.bit_length() - 1
            found ^= lowest


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word and n, its number of occurrences in all texts, for words long and common enough.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
    """

    def count(batches) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def held():
            # Bytes are decoded here; lengths are then those of letters.
            words = [(w.decode(), n) for w, n in found.items()]
            columns = zip(*[(w, n) for w, n in words if len(w) >= least_letters]) if words else ()
            columns = list(columns) or [(), ()]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    found.update(_LETTERS.findall(text.as_buffer().to_pybytes().lower()))
                if len(found) > _HELD_WORDS:
                    yield held()
                    found.clear()
        yield held()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _dealt(words: DataFrame, group_words: int) -> DataFrame:
    """Words with the groups they are compared in, and whether a group's index holds them or looks them up.

    A half that more than four times `group_words` words share is split: its words form parts, and
    each part's index meets each part's look-ups in a group of their own.
    """
    letters = F.char_length("word")

    def halves(shorter):
        half = F.floor(shorter / 2).cast("int")
        return [
            F.xxhash64(shorter, F.lit("first"), F.substring("word", F.lit(1), half)),
            F.xxhash64(shorter, F.lit("second"), F.substring("word", letters - (shorter - half) + 1, shorter - half)),
        ]

    # The shorter word of a pair has as many letters as this one or one less.
    keyed = words.withColumn("half", F.explode(F.array(*halves(letters), *halves(letters - 1))))
    common = keyed.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / group_words).cast("int").alias("parts")).where("parts > 4")
    groups = max(1, 4 * words.count() // group_words)
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    meetings = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda k: F.when(k == part, F.array(F.struct(part.alias("i"), part.alias("j"), F.lit(True).alias("held"), F.lit(True).alias("asked")))).otherwise(
                F.array(
                    F.struct(part.alias("i"), k.alias("j"), F.lit(True).alias("held"), F.lit(False).alias("asked")),
                    F.struct(k.alias("i"), part.alias("j"), F.lit(False).alias("held"), F.lit(True).alias("asked")),
                )
            ),
        )
    )
    dealt = keyed.join(common, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("m", F.explode(meetings))
    group = F.when(F.col("parts") == 1, F.pmod("half", F.lit(groups))).otherwise(F.xxhash64("half", "m.i", "m.j"))
    return dealt.select(group.alias("group"), "word", "n", "m.held", "m.asked").distinct()


def near_words(words: DataFrame, group_words: int = 4096) -> DataFrame:
    """word, near and near_n, the near word's count, for all pairs of `words` (word, n) one letter apart; pairs can repeat."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        held = group[group["held"]]
        known, counts = held["word"].tolist(), held["n"].tolist()
        index = PositionIndex(known)
        rows = [(word, known[i], counts[i]) for word in group["word"][group["asked"]] for i in index.near(word)]
        return pd.DataFrame(rows, columns=["word", "near", "near_n"])

    return _dealt(words, group_words).groupBy("group").applyInPandas(search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where following `form` from each word ends.

    Counts at least double from a word to its form, so chains are short, and each round doubles the way followed.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of the texts that is long and common enough.

    `docs` needs a column text; others are ignored, and a null text has no words. A word's
    form is the word one letter away that occurs most, ties going to the first in code-point
    order, if it occurs at least `ratio` times as often as the word; else form and form_n are
    null. The root is where following forms ends, the word itself if it has none. n_near
    counts all words one letter away. Repeated rows count each time; no texts give no rows.
    """
    words = saved(count_words(docs, least_letters, least_count), "vocabulary")
    best_first = F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))
    near = near_words(words).groupBy("word").agg(F.collect_set(best_first).alias("near"))
    best = F.array_min("near")
    found = saved(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"), best["form"].alias("best"), (-best["less"]).alias("best_n")
        ),
        "near-words",
    )
    is_form = F.col("best_n") >= ratio * F.col("n")
    formed = found.select("word", "n", "n_near", F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
