"""Removing passages that an earlier document already holds, found through difference-cover anchors.

A passage counts when `window` consecutive words also stand in a document with a
smaller id. Hashing every window would make a row of every word of the corpus.
Instead shorter runs are hashed only where the position modulo a period lies in a
difference cover: a set of residues whose differences give every residue. Wherever
two equal windows begin, they then share a hashed run at the same place inside
both. So only windows round a run that occurs again can repeat, and only those
are hashed whole and extended to the words they cover.

Of identical texts only the first takes part, since the others lose every window
anyway. A hot group of copies so adds nothing to the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import Words, find_words, hash_runs


def difference_cover(period: int) -> list[int]:
    """Residues such that each number below `period` is a difference of two of them, modulo `period`.

    Each is the one that adds most differences that are still missing.
    """
    cover, missing = [0, 1], set(range(2, period - 1))
    while missing:
        gain = [len(missing & {d % period for c in cover for d in (c - r, r - c)}) for r in range(period)]
        cover.append(int(np.argmax(gain)))
        missing -= {(a - b) % period for a in cover for b in cover}
    return sorted(cover)


#: The residues 1, 5, 11, 24, 25, 27 are a perfect cover of 31: every difference occurs once.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)


def _cover(window: int) -> tuple[int, tuple[int, ...]]:
    """Period and cover for a window; runs of window + 1 - period words remain to be hashed."""
    if window > PERIOD + 8:
        return PERIOD, COVER
    period = max(1, window // 2)
    return period, tuple(r % period for r in difference_cover(period)) if period > 3 else tuple(range(period))


def _rows_of(part: Words) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(part.rows) - 1), np.diff(part.rows))


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """anchor, doc_key, place: hashed runs at the cover's positions of each text, places in words."""
    period, cover = _cover(window)
    length, sampled = window + 1 - period, np.isin(np.arange(period), cover)

    def runs(batches):
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for part in find_words(batch.column(1)):
                hashes, rows = hash_runs(part.hashes(), length), _rows_of(part)
                rows = rows[: len(hashes)]
                places = np.arange(len(hashes)) - part.rows[rows]
                whole = (np.arange(len(hashes)) + length <= part.rows[rows + 1]) & sampled[places % period]
                whole &= (part.rows[rows + 1] - part.rows[rows]) >= window
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[whole].view(np.int64)),
                        pa.array(keys[part.first_row + rows[whole]]),
                        pa.array(places[whole].astype(np.int32)),
                    ],
                    ["anchor", "doc_key", "place"],
                )

    return docs.select("doc_key", "text").mapInArrow(runs, "anchor long, doc_key long, place int")


def _covered(places: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Which of n positions lie from `before` ahead of a place to `after` behind it."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.maximum(places - before, 0), 1)
    np.add.at(edges, np.minimum(places + after + 1, n), -1)
    return np.cumsum(edges[:-1]) > 0


def _windows(hits: DataFrame, window: int) -> DataFrame:
    """passage, doc_id, doc_key, place: hashes of the whole windows that contain an anchor seen again.

    Copies are passed over here and not by a filter, so that this join and the last
    one read the same shuffled texts.
    """
    reach = _cover(window)[0] - 1

    def whole(batches):
        for batch in batches:
            keys, ids, places = np.asarray(batch.column(0)), batch.column(1).to_pylist(), batch.column(3)
            originals = batch.column(4).to_pylist()
            for part in find_words(batch.column(2)):
                hashes = part.hashes()
                for row, (start, end) in enumerate(zip(part.rows[:-1].tolist(), part.rows[1:].tolist())):
                    row += part.first_row
                    if ids[row] != originals[row]:
                        continue
                    own = hash_runs(hashes[start:end], window)
                    near = np.flatnonzero(_covered(np.asarray(places[row].values), reach, 0, len(own)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own[near].view(np.int64)),
                            pa.array(np.full(len(near), ids[row])),
                            pa.array(np.full(len(near), keys[row])),
                            pa.array(near.astype(np.int32)),
                        ],
                        ["passage", "doc_id", "doc_key", "place"],
                    )

    def together(batches) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in whole(batches):
            held.append(batch)
            rows += len(batch)
            if rows >= 100_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return hits.select("doc_key", "doc_id", "text", "places", "first_copy").mapInArrow(
        together, "passage long, doc_id long, doc_key long, place int"
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text of every row: each word inside a repeated window goes.

    `docs` needs columns doc_id and text; others are ignored. Words are separated by
    white space and compared as written. A window repeats when the same words also
    start in a document with a smaller doc_id; all windows are judged on the texts as
    they come in. `kept` has the remaining words with one space between them. A null
    text has no words. A row without doc_id, and rows that repeat the least id,
    lose nothing to one another. Every input row gives one row.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("doc_key"))
    known = keyed.where("doc_id is not null")
    firsts = known.groupBy("doc_key").agg(F.min("doc_id").alias("first_copy"))
    anchors = _anchors(known, window)
    text = F.hash("doc_key")
    again = anchors.groupBy("anchor").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low != high")
    hits = anchors.join(again.select("anchor"), "anchor").groupBy("doc_key").agg(F.collect_set("place").alias("places"))
    windows = _windows(keyed.join(hits.join(firsts, "doc_key"), "doc_key"), window)
    sources = windows.groupBy("passage").agg(F.min("doc_id").alias("first_id"))
    repeated = (
        windows.join(sources, "passage")
        .where("doc_id > first_id")
        .groupBy("doc_key")
        .agg(F.collect_set("place").alias("repeated"))
    )

    def cut(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            marks, copies = batch.column(2), batch.column(3).to_pylist()
            for part in find_words(batch.column(1)):
                content = part.data.tobytes()
                for row, (start, end) in enumerate(zip(part.rows[:-1].tolist(), part.rows[1:].tolist())):
                    places, spans = marks[part.first_row + row], slice(start, end)
                    starts, ends = part.starts[spans], part.ends[spans]
                    if copies[part.first_row + row] and end - start >= window:
                        starts = ends = starts[:0]
                    elif places.is_valid:
                        stay = ~_covered(np.asarray(places.values), 0, window - 1, end - start)
                        starts, ends = starts[stay], ends[stay]
                    total.append(end - start)
                    removed.append(end - start - len(starts))
                    kept.append(b" ".join([content[a:b] for a, b in zip(starts.tolist(), ends.tolist())]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(total, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return (
        keyed.join(firsts.join(repeated, "doc_key", "left"), "doc_key", "left")
        .select("doc_id", "text", "repeated", F.coalesce(F.col("doc_id") > F.col("first_copy"), F.lit(False)))
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )
