"""Spelling variants against a brute-force search; the texts are made up here, misspellings included."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendlake.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    """Words of few letters, so that many are near each other."""
    draw = random.Random(2)
    made = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 9))) for _ in range(700)}
    return {word: draw.choice((3, 3, 4, 7, 20, 100)) for word in sorted(made)}


def test_index_finds_all_words_one_letter_apart(words):
    known = list(words)
    index = spelling.PositionIndex(known)
    for word in [*known, "a", "", "x" * 40]:
        got = [known[i] for i in index.near(word)]
        assert sorted(got) == sorted(w for w in known if one_letter_apart(w, word))


@pytest.mark.parametrize("group_words", [10, 4096])
def test_no_pair_is_lost_between_groups(spark, words, group_words):
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {(r["word"], r["near"], r["near_n"]) for r in spelling.near_words(table, group_words).collect()}
    assert got == {(a, b, words[b]) for a in words for b in words if one_letter_apart(a, b)}


def test_variants_of_texts(spark, words):
    draw = random.Random(4)
    stream = [w if draw.random() < 0.5 else w.replace("a", "A", 1) for w, n in words.items() for _ in range(n)]
    draw.shuffle(stream)
    texts = ["; ".join(stream[i : i + 40]) for i in range(0, len(stream), 40)]
    texts += [None, "", "12 34", "tiny rare", "Été ÉTÉ" * 3, "z" * 3000, "z" * 3000, "z" * 3000, texts[0]]
    counts = Counter(
        run
        for text in texts
        for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if len(run) >= 5
    )
    counts = {w: n for w, n in counts.items() if n >= 3}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_letter_apart(w, word)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    got = {r["word"]: r for r in spelling.spelling_variants(docs).collect()}
    assert set(got) == set(counts) and any(root(w) != (forms[w] or w) for w in counts)
    for word, row in got.items():
        expected = (forms[word], root(word), counts[word], len(near[word]), counts.get(forms[word]))
        assert (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) == expected


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.range(2).select(F.lit(None).cast("string").alias("text"))).count() == 0
