"""Mixing overlapping sources to target weights by a minimum-cost flow.

Documents are added up by the set of sources they belong to. A flow then routes the
words of each such pattern to its sources' targets. Taking a pattern's words once is
cheap and each repetition costs more than the one before, so repeats are spread as
thinly as the targets allow. Last, documents are chosen in a seeded random order
until each pattern has given the words that the flow takes from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.plans.workspace import saved

Pattern = tuple[str | None, ...]


def _order(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def source_targets(
    sizes: Mapping[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order, null last, take the weights in turn and split
    `share` of all words by them. A target stops at `most` times its source's size;
    what is over goes to the others by weight until none is above.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=_order))}
    total, targets, free = share * sum(sizes.values()), {}, set(sizes)
    while free:
        unit = (total - sum(targets.values())) / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= most * sizes[s]}
        targets |= {s: float(most * sizes[s]) for s in full} or {s: unit * weight[s] for s in free}
        free = free - full if full else set()
    return targets


def route(supply: Mapping[Pattern, int], wanted: Mapping[str | None, int], repeats: int = 2) -> dict[tuple[Pattern, str | None], int]:
    """Words that each pattern gives to each source: a maximum flow of least cost.

    A pattern gives at most `repeats` times its words; the k-th time costs k. Each
    round finds the cheapest way to add flow (Bellman and Ford's method) and fills it.
    """
    start, end = ("start",), ("end",)
    arcs: list[list] = []  # from, to, room, cost; the arc back is next to it
    def arc(a, b, room, cost):
        arcs.extend([[a, b, room, cost], [b, a, 0, -cost]])

    for source, words in wanted.items():
        arc(start, ("source", source), words, 0)
    for pattern, words in supply.items():
        for source in pattern:
            arc(("source", source), ("pattern", pattern), repeats * words, 0)
        for k in range(1, repeats + 1):
            arc(("pattern", pattern), end, words, k)
    while True:
        cost, via, changed = {start: 0}, {}, True
        while changed:
            changed = False
            for i, (a, b, room, price) in enumerate(arcs):
                if room > 0 and a in cost and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], via[b], changed = cost[a] + price, i, True
        if end not in cost:
            break
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = arcs[via[node]][0]
        room = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= room
            arcs[i ^ 1][2] += room
    return {(b[1], a[1]): back[2] for (a, b, *_), back in zip(arcs[::2], arcs[1::2]) if a[0] == "source"}


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 0, buckets: int = 4096
) -> DataFrame:
    """doc_id, sources, size, targets and copies of every row: how often the mix takes a document.

    `docs` needs columns doc_id, text and sources, an array of the sources that a
    document belongs to; a null or empty array counts as the null source. Size is the
    number of words between white space, 0 for a null text. `targets` maps each source
    to its size and target. A document is taken whole, at most `most` times, so what a
    pattern gives misses the flow by half a document at most. Equal input gives the
    equal mix: documents are drawn in the order of a seeded hash, in `buckets` parts a
    pattern so that no task orders a large source alone. The driver holds one number
    for each pattern of sources, never documents. An empty table gives an empty result.
    """
    members = F.sort_array(F.array_distinct(F.coalesce("sources", F.array(F.lit(None).cast("string")))))
    sized = saved(
        docs.select(
            "doc_id",
            F.when(F.size(members) > 0, members).otherwise(F.array(F.lit(None).cast("string"))).alias("sources"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        ).withColumn("bucket", F.pmod("draw", F.lit(buckets))),
        "document-sizes",
    )
    totals = saved(sized.groupBy("sources", "bucket").agg(F.sum("size").alias("words")), "pattern-sizes")
    supply = {tuple(r["sources"]): r["words"] for r in totals.groupBy("sources").agg(F.sum("words").alias("words")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, words in supply.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    targets = source_targets(sizes, weights, share, most)
    flow = route(supply, {s: round(t) for s, t in targets.items()}, most)

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [
            (
                list(pattern),
                sum(flow[pattern, s] for s in pattern),
                words,
                [(s, sizes[s], targets[s]) for s in pattern],
            )
            for pattern, words in supply.items()
        ],
        "sources array<string>, given long, words long, targets array<struct<source: string, size: long, target: double>>",
    ).select(
        "sources",
        "targets",
        F.when(F.col("words") > 0, F.floor(F.col("given") / F.col("words"))).otherwise(1).alias("rounds"),
        F.when(F.col("words") > 0, F.col("given") % F.col("words")).otherwise(0).alias("rest"),
    )
    earlier = Window.partitionBy("sources").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("sources", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    drawn = Window.partitionBy("sources", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(drawn), F.lit(0)) + F.col("size") / 2
    return (
        sized.join(starts, ["sources", "bucket"])
        .withColumn("middle", middle)
        .join(plan, "sources")
        .select(
            "doc_id", "sources", "size", "targets", (F.col("rounds") + (F.col("middle") < F.col("rest")).cast("long")).alias("copies")
        )
    )
