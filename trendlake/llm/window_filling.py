"""Filling training windows without padding, by combinations of few lengths.

A window is filled by a combination of lengths. Lengths are rounded up to a 64th of the
window, and every way to fill it with at most three different ones, each repeated as
often as needed, is a column of a matrix. Non-negative least squares says how often to
repeat each column so that together they use up the histogram of lengths. Rounding down
leaves some pieces over. These residuals are laid end to end and cut greedily into the
gaps that rounding lengths left, then into windows of their own. The last, part-filled
window is split into sequences whose lengths are powers of two, which need no padding.

Only the histogram reaches the driver, which has as many entries as a window has tokens.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.word_pieces import word_pieces
from trendlake.plans.workspace import saved

Combination = tuple[tuple[int, int], ...]  # (length in units, times)

UNITS = 64
DEPTH = 3


def combinations(units: int, depth: int, least: int = 1) -> Iterator[Combination]:
    """Every way to fill `units` with at most `depth` different lengths of at least `least`, each repeated."""
    if units == 0:
        yield ()
    elif depth:
        for length in range(least, units + 1):
            for times in range(1, units // length + 1):
                for rest in combinations(units - length * times, depth - 1, length + 1):
                    yield ((length, times), *rest)


@lru_cache(maxsize=1)
def _columns(units: int, depth: int) -> tuple[list[Combination], np.ndarray]:
    """All combinations, and a matrix that has how often each uses each length."""
    known = list(combinations(units, depth))
    matrix = np.zeros((units, len(known)))
    for i, combination in enumerate(known):
        for length, times in combination:
            matrix[length - 1, i] = times
    return known, matrix


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """x >= 0 with the least |matrix @ x - target|, by an active set: few entries of x are above 0.

    Each step frees the entry that lowers the error most and solves for the free ones; those
    that would fall below 0 are fixed again.
    """
    x, free = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    for _ in range(10 * len(target)):
        slope = np.where(free, -np.inf, matrix.T @ (target - matrix @ x))
        if slope.max() <= tolerance * max(1.0, np.abs(target).max()):
            break
        free[slope.argmax()] = True
        while free.any():
            own = np.flatnonzero(free)
            best = np.linalg.lstsq(matrix[:, own], target, rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[own] = best
                break
            falling = best <= 0
            step = (x[own][falling] / np.maximum(x[own][falling] - best[falling], 1e-300)).min()
            x[own] += step * (best - x[own])
            free[own[falling & (x[own] <= 1e-12)]] = False
            x[~free] = 0
    return x


def repeats(histogram: np.ndarray, most: int) -> dict[Combination, int]:
    """How often to use each combination, at most `most` in all; `histogram` counts pieces of 1, 2, ... units."""
    known, matrix = _columns(len(histogram), DEPTH)
    units = np.arange(1, len(histogram) + 1)
    share = histogram / max(1, histogram.sum())
    # Each length counts by the tokens it stands for.
    solution = nonnegative_least_squares(matrix * units[:, None], share * units) * histogram.sum()
    left, chosen = histogram.copy(), {}
    for i in np.argsort(-solution, kind="stable").tolist():
        whole = min(int(solution[i]), most, *(int(left[length - 1]) // times for length, times in known[i]))
        if whole <= 0:
            continue
        chosen[known[i]] = whole
        most -= whole
        for length, times in known[i]:
            left[length - 1] -= whole * times
    return chosen


class Layout(NamedTuple):
    """Where pieces go, given their rank: all pieces in order of length.

    `first_rank` of each length. A row of `slots` is a first rank, a sequence and an offset;
    the ranks that follow take the same offset in the sequences that follow. Sequence -1
    stands for the row of residuals, where the offset is the place of the first one. That
    row is cut into `holes`: start in the row, size, first sequence and offset, repeated
    in the sequences that follow until the next hole starts.
    """

    first_rank: np.ndarray
    slots: np.ndarray
    holes: np.ndarray


def lay_out(counts: dict[int, int], capacity: int) -> Layout:
    """Places for all pieces, counted by length, in sequences of at most `capacity` tokens without padding."""
    lengths = np.array(sorted(counts), np.int64)
    ends = np.cumsum([0, *(counts[n] for n in lengths.tolist())])
    first_rank = np.zeros(capacity + 1, np.int64)
    first_rank[lengths] = ends[:-1]
    slots, sequence = [], counts.get(capacity, 0)
    if sequence:
        slots.append((ends[-2], 0, 0))
    shorter = lengths[lengths < capacity]
    units = -(-shorter * UNITS // capacity)
    amount = np.array([counts[n] for n in shorter.tolist()], np.int64)
    histogram = np.bincount(units - 1, amount, UNITS).astype(np.int64) if len(shorter) else np.zeros(UNITS, np.int64)
    begins = np.concatenate(([0], np.cumsum(histogram)))
    served, holes = begins[:-1].copy(), []
    for combination, whole in repeats(histogram, int((shorter * amount).sum()) // capacity).items():
        starts = []
        for length, times in combination:
            starts += [served[length - 1] + i * whole for i in range(times)]
            served[length - 1] += times * whole
        # Within a stretch of repeats every slot holds pieces of one exact length.
        breaks = {0, whole}
        for start in starts:
            breaks.update((ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, start + whole)] - start).tolist())
        stretch = sorted(breaks)
        for begin, end in zip(stretch, stretch[1:]):
            offset = 0
            for start in starts:
                slots.append((start + begin, sequence + begin, offset))
                offset += int(lengths[np.searchsorted(ends, start + begin, "right") - 1])
            if offset < capacity:
                holes.append((capacity - offset, end - begin, sequence + begin, offset))
        sequence += whole
    row = 0
    for length, first, last in zip(lengths.tolist(), ends.tolist(), ends[1:].tolist()):
        if length < capacity:
            begin = max(first, int(served[-(-length * UNITS // capacity) - 1]))
            if begin < last:
                slots.append((begin, -1, row))
                row += (last - begin) * length
    rest = row - sum(size * times for size, times, *_ in holes)
    holes.append((capacity, rest // capacity, sequence, 0))
    sequence += rest // capacity
    for size in (1 << bit for bit in range(capacity.bit_length()) if (rest % capacity) >> bit & 1):
        holes.append((size, 1, sequence, 0))
        sequence += 1
    holes = np.array([h for h in holes if h[1]], np.int64).reshape(-1, 4)
    holes = holes[np.argsort(holes[:, 0], kind="stable")]
    filled = np.cumsum(holes[:, 0] * holes[:, 1])
    holes = np.column_stack((filled - holes[:, 0] * holes[:, 1], holes[:, 0], holes[:, 2], holes[:, 3]))
    return Layout(first_rank, np.array(sorted(slots), np.int64).reshape(-1, 3), holes)


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, part int, turn long"
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Whole windows of each document and what is left over at its end.

    `turn` numbers the pieces of a length in a partition.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end_mark = np.array([end_id], "<u4").tobytes()
    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [*[pa.int64()] * 5, pa.binary(), pa.int32(), pa.int64()]

    def cut(batches) -> Iterator[pa.RecordBatch]:
        known, turns, part = word_pieces(shared.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 200):
                some, rows = batch.slice(at, 200), []
                for doc_id, ids in zip(some.column(0).to_pylist(), known.encode(t or "" for t in some.column(1).to_pylist())):
                    ids += end_mark
                    n = len(ids) // 4
                    for start in range(0, n, capacity):
                        own = ids[4 * start : 4 * (start + capacity)]
                        length = len(own) // 4
                        rows.append((doc_id, start, length, zlib.crc32(own), n, own, part, turns[length]))
                        turns[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fill_windows(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most `capacity` tokens, without padding.

    `docs` needs columns doc_id and text; others are ignored. `definition` is the content of
    the tokenizer's JSON file. A document is its text's ids and `end_id`; a null text counts
    as empty. Each sequence is full or has a power of two as its length. Most documents that
    fit a window stay whole; the residuals are cut. Columns: doc_id, start (ids of the
    document before the piece), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id and offset, gapless from 0 in each sequence;
    with `keep_ids` also the ids. Repeated rows are packed each time, a null doc_id stays
    null, and an empty table gives no rows.
    """
    pieces = saved(_pieces(docs, definition, capacity, end_id), "window-pieces")
    counted = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "length-counts")
    totals = before.groupBy("length").agg(F.sum("n").alias("n")).collect()
    layout = lay_out({r["length"]: r["n"] for r in totals}, capacity)

    def residuals(place: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Start in the piece, length, sequence and offset of each part of a residual."""
        at = 0
        while at < length:
            begin, size, sequence, offset = layout.holes[np.searchsorted(layout.holes[:, 0], place + at, "right") - 1].tolist()
            turn, inside = divmod(place + at - begin, size)
            part = min(size - inside, length - at)
            yield at, part, sequence + turn, offset + inside
            at += part

    schema = PLACED + ", ids array<int>" * keep_ids
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [*[pa.int64()] * 7, pa.list_(pa.int32())]

    def place(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.asarray(batch["length"])
            rank = layout.first_rank[length] + np.asarray(batch["nth"])
            first, sequence, offset = layout.slots[np.searchsorted(layout.slots[:, 0], rank, "right") - 1].T
            whole = pa.array(sequence >= 0)
            own = {"sequence_id": pa.array(sequence + rank - first), "offset": pa.array(offset)}
            if keep_ids:
                own["ids"] = pa.array([np.frombuffer(packed, "<i4") for packed in batch["ids"].to_pylist()], kinds[-1])
            yield pa.RecordBatch.from_arrays([own[n] if n in own else batch[n] for n in names], names).filter(whole)
            rows, ids = [], batch["ids"]
            doc_ids, starts, totals = (batch[n] for n in ("doc_id", "start", "doc_tokens"))
            for i in np.flatnonzero(sequence < 0).tolist():
                known = np.frombuffer(ids[i].as_py(), "<u4")
                for at, n, to, inside in residuals(int(offset[i] + (rank[i] - first[i]) * length[i]), int(length[i])):
                    part = known[at : at + n]
                    rows.append((doc_ids[i].as_py(), starts[i].as_py() + at, n, zlib.crc32(part.tobytes()), totals[i].as_py(), to, inside, part.astype("<i4")))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)][: len(names)], names)

    numbered = pieces.join(before.select("part", "length", "before"), ["part", "length"])
    return numbered.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", (F.col("before") + F.col("turn")).alias("nth")
    ).mapInArrow(place, schema)
