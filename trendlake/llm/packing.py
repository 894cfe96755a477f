"""Packing documents into few training sequences of a fixed length.

Which lengths share a sequence is a cutting-stock problem over the histogram of
lengths. Its linear program has a variable for each configuration, a multiset of
lengths that fits a sequence. Multiplicative weights solve it: each round, a
knapsack by dynamic programming finds the configuration worth most at the present
prices, and lengths that it serves too little become dearer. The solution is
rounded down to whole sequences and the few pieces left over are packed best fit
first. Only the histogram reaches the driver; Spark then deals pieces to places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.encoding import encoder
from trendlake.plans.workspace import saved

Configuration = tuple[tuple[int, int], ...]  # (length, times), longest first


def best_configuration(items: np.ndarray, prices: np.ndarray, capacity: int) -> Configuration:
    """The subset of `items`, rows of length and times, that fits `capacity` and is worth most."""
    worth, taken = np.zeros(capacity + 1), np.zeros((len(items), capacity + 1), bool)
    sizes = items[:, 0] * items[:, 1]
    for i, size in enumerate(sizes.tolist()):
        with_item = worth[:-size] + prices[i]
        np.greater(with_item, worth[size:], out=taken[i, size:])
        worth[size:] = np.maximum(worth[size:], with_item)
    found, room = Counter(), capacity
    for i in range(len(items) - 1, -1, -1):
        if taken[i, room]:
            found[int(items[i, 0])] += int(items[i, 1])
            room -= int(sizes[i])
    return tuple(sorted(found.items(), reverse=True))


def fractional_packing(counts: dict[int, int], capacity: int, rounds: int, rate: float = 0.05) -> dict[Configuration, float]:
    """Sequences of each configuration that together serve about all `counts`, by multiplicative weights.

    A length may stand in a configuration up to twice as often as it comes in a mean
    sequence, else short pieces would fill gaps that there are not enough of them for.
    """
    sequences = sum(length * n for length, n in counts.items()) / capacity
    items = []
    for length, n in sorted(counts.items()):
        most, times = min(capacity // length, max(1, round(2 * n / sequences))), 1
        while most > 0:
            items.append((length, min(times, most)))
            most, times = most - times, 2 * times
    items = np.array(items)
    lengths, place = np.unique(items[:, 0], return_inverse=True)
    demand = np.array([counts[length] for length in lengths.tolist()]) / sequences
    weights, chosen = np.zeros(len(lengths)), Counter()
    for _ in range(rounds):
        found = best_configuration(items, items[:, 0] * items[:, 1] * np.exp(weights)[place], capacity)
        chosen[found] += 1
        weights += rate * demand
        for length, times in found:
            weights[np.searchsorted(lengths, length)] -= rate * times
    return {c: n * sequences / rounds for c, n in chosen.items()}


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Each piece, longest first, into the fullest open sequence that still has room.

    Equal sequences are filled together, so the work follows the number of different
    lengths and not that of pieces.
    """
    open_by_room: list[Counter[Configuration]] = [Counter() for _ in range(capacity + 1)]
    open_by_room[capacity][()] = sum(counts.values())
    for length in sorted(counts, reverse=True):
        left, room = counts[length], length
        while left:
            while not open_by_room[room]:
                room += 1
            before, n = open_by_room[room].popitem()
            used = min(n, left)
            if n > used:
                open_by_room[room][before] = n - used
            times = dict(before)
            times[length] = times.get(length, 0) + 1
            open_by_room[room - length][tuple(times.items())] += used
            left -= used
            room = length if room - length >= length else room
    return Counter({c: n for group in open_by_room for c, n in group.items() if c})


def plan_sequences(counts: dict[int, int], capacity: int, rounds: int = 600) -> Counter[Configuration]:
    """How many sequences of each configuration hold exactly the pieces counted by length.

    The linear program's solution is scaled down where it serves a length too much and
    rounded down to whole sequences; what it leaves is packed best fit first.
    """
    plan: Counter[Configuration] = Counter()
    left = {length: n for length, n in counts.items() if n}
    if capacity in left:
        plan[((capacity, 1),)] = left.pop(capacity)
    if left:
        solution, served = fractional_packing(left, capacity, rounds), Counter()
        for configuration, amount in solution.items():
            for length, times in configuration:
                served[length] += amount * times
        for configuration, amount in solution.items():
            whole = int(amount * min(1, *(counts[length] / served[length] for length, _ in configuration)))
            plan[configuration] += whole
        for configuration, whole in plan.items():
            for length, times in configuration:
                if length in left:
                    left[length] -= whole * times
    return +plan + best_fit(left, capacity)


def places(plan: Counter[Configuration]) -> dict[str, np.ndarray]:
    """Where the n-th piece of a length goes, for ranges of n: arrays sorted by length and first n."""
    rows, served, sequence = [], Counter(), 0
    for configuration, repeats in sorted(plan.items()):
        offset = 0
        for length, times in configuration:
            rows.append((length, served[length], sequence, times, offset))
            served[length] += repeats * times
            offset += length * times
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "sequence", "times", "offset"), table.T))


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, turn long"


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Pieces of at most `capacity` ids, each with its turn among the pieces of its length in its partition."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end_mark = np.array([end_id], "<u4").tobytes()

    def cut(batches) -> Iterator[pa.RecordBatch]:
        known, turns, part = encoder(shared.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                some = batch.slice(at, 200)
                for doc_id, ids in zip(some.column(0).to_pylist(), known.encode(t or "" for t in some.column(1).to_pylist())):
                    ids += end_mark
                    n = len(ids) // 4
                    first = n % capacity or capacity
                    for piece, start in enumerate([0, *range(first, n, capacity)]):
                        end = start + capacity if piece else min(first, n)
                        own = ids[4 * start : 4 * end]
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(own), part, turns[end - start], own))
                        turns[end - start] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    longs, ints = pa.int64(), pa.int32()
    kinds = [longs, ints, longs, longs, longs, ints, longs] + [pa.binary()] * keep_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "turn"] + ["ids"] * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def pack_documents(
    docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most `capacity` tokens.

    `docs` needs columns doc_id and text; others are ignored. `ranks` is the content of
    the tokenizer's rank file. A document is its text's ids and `end_id`; a null text counts as empty. Only a
    document longer than a sequence is cut: its first piece takes what whole sequences
    leave over. Columns: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    sequence_id and offset, gapless from 0 in each sequence; with `keep_ids` also the
    packed ids. Repeated rows are packed each time; a null doc_id stays null.
    """
    pieces = saved(token_pieces(docs, ranks, capacity, end_id, keep_ids), "pieces")
    turns = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(turns.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan_sequences(counts, capacity))
    keys = (table["length"] << 48) + table["first"]

    def place(batches):
        for batch in batches:
            length, nth = np.asarray(batch["length"]), np.asarray(batch["nth"])
            row = np.searchsorted(keys, (length << 48) + nth, "right") - 1
            group, slot = np.divmod(nth - table["first"][row], table["times"][row])
            own = {
                "sequence_id": pa.array(table["sequence"][row] + group),
                "offset": pa.array(table["offset"][row] + slot * length),
            }
            yield pa.RecordBatch.from_arrays([own.get(n) or batch[n] for n in names], names)

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    names = kept + ["sequence_id", "offset"] + ["ids"] * keep_ids
    numbered = pieces.join(starts.select("part", "length", "before"), ["part", "length"]).select(
        *kept, (F.col("before") + F.col("turn")).alias("nth"), *["ids"] * keep_ids
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(place, schema + ", ids binary" * keep_ids)
