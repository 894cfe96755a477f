"""Mining hard negatives: rows of another label that score almost as high as an anchor's positives.

Every anchor is scored against all rows where these lie: anchors go to the rows in slices
of bounded size, so no vector is shuffled. A task passes on only pairs that can still be
among the first ones asked for. These pairs are dealt by anchor and sorted by descending
score and id in the same shuffle. One pass over the sorted stream then opens a window at
each positive and hands the negatives that follow to the open windows, so an anchor's
pairs are never held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.plans.workspace import saved

_AT_ONCE = 128  # anchors scored against one batch of rows together
_HELD_PAIRS = 500_000


class Anchors(NamedTuple):
    """A slice of anchors; `bars` are the scores of their positives, best first, NaN where there are fewer."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    bars: np.ndarray


class Pairs(NamedTuple):
    """Scored rows, each wanted for one `group`: an anchor's place times the bars it has, plus the bar."""

    group: np.ndarray
    score: np.ndarray
    id: np.ndarray

    def first(self, k: int) -> Pairs:
        """The first `k` pairs of each group by descending score, then id."""
        order = np.lexsort((self.id, -self.score, self.group))
        group = self.group[order]
        place = np.arange(len(group))
        begin = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1])[: len(group)], place, 0))
        return Pairs(*(x[order[place - begin < k]] for x in self))


def _first_of(scores: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `k` greatest scores of each row among those that fit, with all that tie with the last."""
    own = np.where(fits, scores, -np.inf)
    bar = np.partition(own, -k, axis=1)[:, -k, None] if own.shape[1] > k else -np.inf
    return np.nonzero(fits & (own >= bar))


def _positives(anchors: Anchors, scores: np.ndarray, same: np.ndarray, k: int, percent: int):
    yield 0, *_first_of(scores, same, k)


def _negatives(anchors: Anchors, scores: np.ndarray, same: np.ndarray, k: int, percent: int):
    for i in range(anchors.bars.shape[1]):
        bar = anchors.bars[:, i, None]
        yield i, *_first_of(scores, ~same & (100 * scores <= 100 * bar) & (100 * scores >= percent * bar), k)


def _scored(vectors: DataFrame, anchors: Anchors, choose: Callable, k: int, percent: int = 0) -> DataFrame:
    """anchor_id, id and score of the pairs that `choose` finds in each task's rows, the first `k` of each group."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def score(batches) -> Iterator[pa.RecordBatch]:
        known = shared.value
        windows = max(1, known.bars.shape[1])
        held, n, most = [], 0, _HELD_PAIRS
        for batch in batches:
            if not len(batch):
                continue
            ids, labels = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            rows = np.asarray(batch.column(2).flatten()).reshape(len(batch), -1).T
            for at in range(0, len(known.ids), _AT_ONCE):
                some = Anchors(*(x[at : at + _AT_ONCE] for x in known))
                same = some.labels[:, None] == labels
                scores = some.vectors @ rows
                # An anchor is neither its own positive nor its own negative.
                scores[some.ids[:, None] == ids] = np.nan
                for window, i, j in choose(some, scores, same & ~np.isnan(scores), k, percent):
                    held.append(Pairs((at + i) * windows + window, scores[i, j], ids[j]))
                    n += len(i)
                if n > most:
                    held = [Pairs(*map(np.concatenate, zip(*held))).first(k)]
                    n = len(held[0].id)
                    most = _HELD_PAIRS + 2 * n
        if held:
            best = Pairs(*map(np.concatenate, zip(*held))).first(k)
            anchor_ids = known.ids[best.group // windows]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor_ids, best.id, best.score)], ["anchor_id", "id", "score"])

    return vectors.select("id", "label", "vector").mapInArrow(score, "anchor_id long, id long, score double")


def usable(vectors: DataFrame) -> DataFrame:
    """id, label and vector of the rows that can take part: nothing null or not finite, of the most common dimension."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole & (F.size("vector") > 0), F.lit(False))
    )
    most = found.groupBy(F.size("vector").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "d").first()
    return found.where(F.size("vector") == (most["d"] if most else 0))


STREAM = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"


def _windows(pairs: DataFrame, negatives: int, percent: int) -> DataFrame:
    """Each positive's first negatives, from one pass over pairs sorted by anchor, descending score and id."""
    names = [field.split()[0] for field in STREAM.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()]

    def stream(batches) -> Iterator[pa.RecordBatch]:
        anchor, opened, last = None, [], None
        for batch in batches:
            found = []
            for anchor_id, score, negative, row_id in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if anchor_id != anchor:
                    anchor, opened, last = anchor_id, [], None
                if not negative:
                    opened.append([row_id, score, 0])
                    continue
                if row_id == last:
                    continue  # found for several windows
                last = row_id
                opened = [w for w in opened if w[2] < negatives and 100 * score >= percent * w[1]]
                for window in opened:
                    window[2] += 1
                    found.append((anchor_id, window[0], window[2], row_id, window[1], score))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found) if found else [()] * 6, kinds)], names)

    dealt = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return dealt.select("anchor_id", "score", "negative", "id").mapInArrow(stream, STREAM)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, slice_rows: int = 50_000
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of each anchor's hard negatives.

    `vectors` and `anchors`, some of the same rows, have columns id, label and vector; others
    are ignored. A score is the inner product, exact for whole numbers below 2**53. An
    anchor's positives are the first `positives` other rows of its label, by descending
    score, then id. For each of them, the first `negatives` rows of other labels follow that
    score at least `percent` hundredths of the positive's score and no more than it; an
    anchor without such rows, or without positives, gives none. Rows with a null or a number that is not
    finite take no part. Ids are unique; should several rows share an anchor's, the least is the anchor.
    At most about `slice_rows` anchors are sent to the executors at once.
    """
    known = saved(usable(vectors), "scored-vectors")
    d = known.select(F.size("vector")).first()
    asked = usable(anchors).where(F.size("vector") == (d[0] if d else 0)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
    asked = saved(asked.select("id", "own.*"), "anchors")
    slices = -(-asked.count() // slice_rows)
    results = [known.sparkSession.createDataFrame([], STREAM)]
    for i in range(slices):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(slices)) == i).toArrow().combine_chunks()
        ids, labels = (rows[n].to_numpy() for n in ("id", "label"))
        plain = np.array(rows["vector"].to_pylist(), float).reshape(len(ids), -1)
        order = np.argsort(ids)
        own = Anchors(ids[order], labels[order], plain[order], np.zeros((len(ids), 0)))

        best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
        ranked = _scored(known, own, _positives, positives).withColumn("place", F.row_number().over(best_first) - 1)
        chosen = saved(ranked.where(F.col("place") < positives), "positives")
        found = chosen.select("anchor_id", "place", "score").toArrow()
        bars = np.full((len(ids), positives), np.nan)
        bars[np.searchsorted(own.ids, found["anchor_id"].to_numpy()), found["place"].to_numpy()] = found["score"].to_numpy()

        others = _scored(known, own._replace(bars=bars), _negatives, negatives, percent)
        pairs = chosen.select("anchor_id", "id", "score", F.lit(False).alias("negative")).unionByName(others.withColumn("negative", F.lit(True)))
        results.append(_windows(pairs, negatives, percent))
    mined = results[0]
    for more in results[1:]:
        mined = mined.unionByName(more)
    return mined
