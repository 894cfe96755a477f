"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For each bit a linear classifier over hashed
byte trigrams says how much a text speaks for a one. A text gets the language whose
codeword loses least against all these margins, so a few wrong bits do no harm, and
is flagged as ambiguous when a second codeword loses hardly more. Noise speaks for no
codeword nearly as much as the language's own trigrams do on average, and is flagged too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import find_words

GRAMS = 1 << 14
UNDETERMINED = "und"
_ALL_BYTES = np.ones(256, bool)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(0x21), *range(0x21, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's hashed byte trigrams, counted. Case, digits and punctuation of ASCII make no difference."""
    for part in find_words(texts, _ALL_BYTES):
        letters = _LOWER[part.data]
        grams = np.zeros(len(letters), np.uint32)
        grams[:-2] = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
        grams[grams == 0x202020] = 0
        hashed = (grams * np.uint32(2654435761)) >> np.uint32(32 - GRAMS.bit_length() + 1)
        for start, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
            own = grams[start : max(start, end - 2)]
            yield np.bincount(hashed[start : start + len(own)][own > 0], minlength=GRAMS)


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """A row of +1 and -1 for each of n languages, far apart from all others.

    Up to six languages get every way to split them in two. More get random splits,
    15 * log2(n) of them, from the draw whose nearest two rows differ most.
    """
    if n <= 6:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1)][1:]).T.reshape(n, -1)
    draws = np.random.default_rng(seed)
    bits = int(np.ceil(15 * np.log2(n)))

    def least(code):
        return (bits - code @ code.T)[~np.eye(n, dtype=bool)].min()

    return max((draws.choice((-1, 1), (n, bits)) for _ in range(50)), key=least)


class LanguageModel(NamedTuple):
    """Languages in order, their codewords and a weight of each trigram for each bit.

    `mean` and `spread` say how much the trigrams of each language speak for its codeword.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def judge(self, counts: np.ndarray, enough: int = 60) -> tuple[np.ndarray, bool]:
        """How badly each codeword fits, and whether the text is like texts of the nearest one's language.

        Evidence grows up to about `enough` trigrams. A text is unlike them if its trigrams speak for
        the codeword by less than 0.3 of the mean, and by more than chance does at its length. In natural text neighbouring
        trigrams depend on each other, so chance is given eight deviations.
        """
        n = max(1, counts.sum())
        margins = counts @ self.weights
        losses = np.logaddexp(0, -self.codes * margins * (enough / (enough + n))).sum(axis=1)
        best = int(losses.argmin())
        fit = self.codes[best] @ margins / max(1, len(margins)) / n
        far = (self.mean[best] - fit) * np.sqrt(n) > 8 * self.spread[best]
        return losses, not (far and fit < 0.3 * self.mean[best])


def _learnt(rows: pd.DataFrame, smoothing: float) -> LanguageModel:
    """The model that counts `n` of each `lang` and `gram` give."""
    languages = sorted(rows["lang"].unique().tolist())
    counts = np.zeros((len(languages), GRAMS))
    np.add.at(counts, ([languages.index(x) for x in rows["lang"]], rows["gram"].to_numpy(np.int64)), rows["n"].to_numpy(float))
    shares = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.zeros((0, 0))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    weights = (np.log((ones / ones.sum(axis=0)).T @ shares) - np.log((zeros / zeros.sum(axis=0)).T @ shares)).T
    own = codes @ weights.T / max(1, codes.shape[1])
    seen = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    mean = (seen * own).sum(axis=1)
    return LanguageModel(languages, codes, weights, mean, np.sqrt((seen * (own - mean[:, None]) ** 2).sum(axis=1)))


def train(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows with a text and a `lang`, each language counting the same.

    The driver receives one count for each language and trigram, however many rows there are.
    """

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch.column(0).to_pylist(), gram_counts(batch.column(1))):
                found[lang] = found[lang] + counts if lang in found else counts
        for lang, counts in found.items():
            grams = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts[grams])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counted = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return _learnt(counted.toPandas(), smoothing)


def _told(known: LanguageModel, texts: pa.Array, letters: pa.Array, gap: float) -> Iterator[tuple[str, float, bool, bool]]:
    """Language, score, whether it is ambiguous and whether the text is like that language's, of each text."""
    for has_letter, counts in zip(letters.to_pylist(), gram_counts(texts)):
        if not (has_letter and known.languages):
            yield UNDETERMINED, 0.0, True, False
            continue
        losses, fits = known.judge(counts)
        best = int(losses.argmin())
        unclear = bool((np.delete(losses, best) - losses[best] < gap).any())
        yield known.languages[best], float(1 / np.exp(losses[best] - losses).sum()), unclear, bool(fits)


_HAS_LETTER = r"coalesce(text rlike '\\p{L}', false)"


def identify(docs: DataFrame, model: LanguageModel, gap: float = 0.2) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1), ambiguous and fits of every row.

    `docs` needs columns doc_id and text; others are ignored. Every text with a letter gets
    the nearest language. A text that is null or has no letter is undetermined, `und`, with
    score 0, and so is every text if the model knows no language. A prediction is ambiguous
    when the second codeword's loss is larger by less than `gap`. `fits` is false for
    undetermined texts and for noise, which is unlike texts of any language; it depends on the text and
    the model alone. The score is the language's share of exp(-loss).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            told = list(_told(shared.value, batch.column(1), batch.column(2), gap))
            kinds = (pa.string(), pa.float64(), pa.bool_(), pa.bool_())
            columns = [pa.array([row[i] for row in told], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "ambiguous", "fits"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.expr(_HAS_LETTER)).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean, fits boolean"
    )


def without_noise(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with all its columns, without texts that have no letter or are unlike any language.

    If the model knows no language, all texts with a letter stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def keep(batches):
        for batch in batches:
            texts, letters = batch.column(names.index("text")), batch.column(len(names))
            if shared.value.languages:
                letters = pa.array([fits for *_, fits in _told(shared.value, texts, letters, 0)], pa.bool_())
            yield pa.RecordBatch.from_arrays(batch.columns[: len(names)], names).filter(letters)

    return docs.select("*", F.expr(_HAS_LETTER)).mapInArrow(keep, docs.schema)
