"""A quality classifier of few readable rules, compiled into one Spark expression.

Shallow trees are grown on labelled documents' statistics. Every path in them becomes a
rule, a conjunction of bounds on statistics. A logistic regression with a lasso penalty
then weighs the rules and drops most. What remains is a sum of conditions that Spark
evaluates on any table of statistics without Python.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.plans.workspace import saved
from trendlake.llm.words import find_words

#: Kinds of bytes: white space, lower case, upper case, digits, sentence marks, other signs, beyond ASCII.
KINDS = np.full(256, 5, np.uint8)
KINDS[[0x20, *range(0x09, 0x0E)]] = 0
KINDS[0x61:0x7B], KINDS[0x41:0x5B], KINDS[0x30:0x3A], KINDS[0x80:] = 1, 2, 3, 6
KINDS[[ord(c) for c in ".,;:'\"?-()"]] = 4

STATISTICS = ["words", "word_bytes", "white", "lower", "upper", "digits", "marks", "signs", "beyond", "repeats", "distinct"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every text.

    words (logarithm of their number), word_bytes (mean length), shares of each kind of
    byte, repeats (share of words that equal the one before) and distinct (share of
    different words). All are 0 for a null, empty or blank text.
    """

    def measure(batches):
        for batch in batches:
            rows = []
            for part in find_words(batch.column(1)):
                hashes, kinds = part.hashes(), KINDS[part.data]
                for i, (start, end) in enumerate(zip(part.rows[:-1].tolist(), part.rows[1:].tolist())):
                    n, own = end - start, hashes[start:end]
                    if not n:
                        rows.append(np.zeros(len(STATISTICS)))
                        continue
                    counts = np.bincount(kinds[part.offsets[i] : part.offsets[i + 1]], minlength=7)
                    same = (own[1:] == own[:-1]).sum() / n
                    length = (part.ends[start:end] - part.starts[start:end]).mean()
                    rows.append([np.log1p(n), length, *(counts / counts.sum()), same, len(np.unique(own)) / n])
            table = np.array(rows, float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T.copy())], ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


class Bound(NamedTuple):
    statistic: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.limit if self.above else value <= self.limit


Rule = frozenset[Bound]


def _paths(node, above: tuple[Bound, ...] = ()) -> set[Rule]:
    """The rule of each node below the root of a fitted tree."""
    if node.subtreeDepth() == 0:
        return {frozenset(above)} - {frozenset()}
    split = node.split()
    name, limit = STATISTICS[split.featureIndex()], split.threshold()
    left = _paths(node.leftChild(), (*above, Bound(name, False, limit)))
    right = _paths(node.rightChild(), (*above, Bound(name, True, limit)))
    return left | right | {frozenset(above)} - {frozenset()}


class RuleModel(NamedTuple):
    """Weighted rules; the score is the logistic function of their sum and the intercept."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            held = F.lit(True)
            for bound in sorted(rule):
                held = held & bound.column()
            total = total + F.when(held, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, most_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 0) -> RuleModel:
    """Learn from rows with STATISTICS and a `quality` of 0 or 1.

    At most `most_rows` rows are used, drawn by a seeded hash of doc_id. With fewer than
    two kinds of labels there is nothing to tell apart, and the score is their smoothed share.
    """
    known = labelled.where("quality in (0, 1)").withColumn("label", F.col("quality").cast("double"))
    drawn = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", *STATISTICS).limit(most_rows)
    rows = saved(VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(drawn).select("label", "features", *STATISTICS), "labelled")
    n, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(float(np.log((good + 1) / (n - good + 1))), {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed).fit(rows)
    rules = sorted({r for tree in forest.trees for r in _paths(tree._call_java("rootNode"))}, key=sorted)
    flags = []
    for i, rule in enumerate(rules):
        held = F.lit(True)
        for bound in sorted(rule):
            held = held & bound.column()
        flags.append(held.cast("double").alias(f"rule{i}"))
    held = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(rows.select("label", *flags))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(saved(held.select("label", "features"), "rules-held"))
    weights = {r: float(w) for r, w in zip(rules, model.coefficients.toArray()) if w}
    return RuleModel(float(model.intercept), weights)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher for better texts) of every row of `docs`.

    `docs` needs columns doc_id and text, `labels` doc_id and quality; others are
    ignored. Only statistics of a text decide its score, so equal texts score equally
    and null and empty ones get the score of a text without words.
    """
    measured = saved(text_statistics(docs), "text-statistics")
    model = fit(measured.join(labels.select("doc_id", "quality"), "doc_id"))
    return measured.select("doc_id", model.score().alias("score"))
