"""Groups of near-duplicate documents: a Jaccard join on sets of word n-grams.

Two documents link when their sets of n-grams overlap enough, and linked
documents form groups. The join works in four steps.

1. Each document's set becomes a small sketch: its size, a fingerprint, two bitmaps
   of parity bits, one of 512 and one that grows with the set, and the names of its
   tiles. Equal sets are joined into one at once, so copies cost nothing further.
2. A tile holds sets that agree on an anchor, three minima of the hashed n-grams,
   and lie in the same or neighbouring bands of size. Sets whose Jaccard
   similarity is 0.75 share none of 32 anchors with a chance of about 2e-8. Sets
   of up to eight n-grams also have a tile for each n-gram, which never misses.
3. Differing bits of two bitmaps bound their sets' overlap from above; pairs that
   can still link are compared exactly, as sorted arrays of n-grams.
4. First each set is compared with one other set of its tiles, which joins most of
   a large group in linear work. Sets still outside a tile's largest group meet the
   nearest of several of its members, again one each. Then only sets of a tile that
   are still in different groups are compared. No link that could join two groups is
   left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.tables import with_ids
from trendlake.llm.words import LOWER_CASED, find_words, hash_runs, mix
from trendlake.operators.graph import connected_components
from trendlake.plans.workspace import saved

ANCHORS = 32
MINIMA = 3
BITMAP_BITS = 512
FINE_BITS = 8  # at least so many for each n-gram
SMALL_SET = 8
_EDGES = (np.arange(ANCHORS * MINIMA, dtype=object) * 2**64 // (ANCHORS * MINIMA)).astype(np.uint64)


def ngram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's n-grams of lower-cased words as a sorted array of distinct hashes.

    A text with fewer words than an n-gram has its whole sequence as one; without words the array is empty.
    """
    for part in find_words(texts):
        hashes = part.hashes(LOWER_CASED)
        runs = hash_runs(hashes, words)
        for start, end in zip(part.rows[:-1].tolist(), part.rows[1:].tolist()):
            if end - start < words:
                yield hash_runs(hashes[start:end], end - start) if end > start else np.zeros(0, np.uint64)
                continue
            ordered = np.sort(runs[start : end - words + 1])
            yield ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def _fingerprint(ngrams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(ngrams, digest_size=8).digest(), "little", signed=True)


def _band(size: int, percent: int) -> int:
    """Sets that can link lie in the same or in neighbouring bands; the hundredth more guards against rounding."""
    return int(np.log(size) / np.log(100.5 / percent))


def _tiles(ngrams: np.ndarray, percent: int) -> np.ndarray:
    first = np.searchsorted(ngrams, _EDGES)
    minima = np.append(ngrams, np.uint64(0))[first]
    minima[first == np.append(first[1:], len(ngrams))] = 0
    minima = minima.reshape(ANCHORS, MINIMA)
    names = np.zeros(ANCHORS, np.uint64)
    for k in range(MINIMA):
        names = mix(names + minima[:, k])
    names = mix(names + np.arange(ANCHORS, dtype=np.uint64))[minima.any(axis=1)]
    if len(ngrams) <= SMALL_SET:
        names = np.concatenate((names, mix(ngrams)))
    bands = np.array([0, 1], np.uint64) + np.uint64(_band(len(ngrams), percent))
    return mix(names[:, None] ^ mix(bands + np.uint64(1))).ravel()


def _parities(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of n-grams falls on each bit, packed."""
    odd = np.bincount((ngrams % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


SKETCH = "row long, doc_id long, n_shingles long, fingerprint long, bitmap array<long>, fine array<long>, tiles array<long>"


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def sketches(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """One row for each of `rows`: its key and doc_id, set size, fingerprint, parity bitmaps and names of tiles."""

    def sketch(batches):
        for batch in batches:
            sizes, prints, bitmaps, fine, tiles = [], [], [], [], []
            for ngrams in ngram_sets(batch.column(2), words):
                sizes.append(len(ngrams))
                prints.append(_fingerprint(ngrams))
                bitmaps.append(_parities(ngrams, BITMAP_BITS))
                fine.append(_parities(ngrams, max(BITMAP_BITS, 1 << (FINE_BITS * len(ngrams) - 1).bit_length())) if len(ngrams) else ngrams)
                tiles.append(_tiles(ngrams, percent) if len(ngrams) else ngrams)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array(prints, pa.int64()),
                    _lists(bitmaps),
                    _lists(fine),
                    _lists(tiles),
                ],
                ["row", "doc_id", "n_shingles", "fingerprint", "bitmap", "fine", "tiles"],
            )

    return rows.select("row", "doc_id", "text").mapInArrow(sketch, SKETCH)


def _may_reach(size_a: Column, size_b: Column, differing: Column, percent: int) -> Column:
    total = size_a + size_b
    return (100 + percent) * (total - differing) >= 2 * percent * total


def differing_bits(bitmap_a: Column, bitmap_b: Column) -> Column:
    return sum((F.bit_count(bitmap_a[i].bitwiseXOR(bitmap_b[i])) for i in range(BITMAP_BITS // 64)), F.lit(0))


def _differing_fine_bits(fine_a: Column, fine_b: Column) -> Column:
    """Bits that differ; where one bitmap is twice as long, its halves are folded into one by parity."""
    words = F.least(F.size(fine_a), F.size(fine_b))

    def folded(bits):
        halves = F.zip_with(F.slice(bits, F.lit(1), words), F.slice(bits, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > words, halves).otherwise(bits)

    unlike = F.zip_with(folded(fine_a), folded(fine_b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(unlike, F.lit(0), lambda total, x: total + x)


def can_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets may reach the threshold, given that each differing bit is a differing n-gram at least.

    `a` and `b` are prefixes of their columns n_shingles, bitmap and fine. The small bitmaps
    settle most pairs before the fine ones are looked at. Bitmaps of sets that can link are of
    equal length, or one is twice as long.
    """
    size_a, size_b = F.col(f"{a}n_shingles"), F.col(f"{b}n_shingles")
    fine_a, fine_b = F.col(f"{a}fine"), F.col(f"{b}fine")
    return (
        (100 * size_a >= percent * size_b)
        & (100 * size_b >= percent * size_a)
        & _may_reach(size_a, size_b, differing_bits(F.col(f"{a}bitmap"), F.col(f"{b}bitmap")), percent)
        & _may_reach(size_a, size_b, _differing_fine_bits(fine_a, fine_b), percent)
    )


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of fingerprints whose sets, built again from the texts, reach the threshold exactly."""
    first = texts.select(F.col("fingerprint").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("fingerprint").alias("b"), F.col("text").alias("text_b"))

    def compare(batches):
        for batch in batches:
            keep, last, known = [], None, None
            for one, key, text in zip(ngram_sets(batch.column(1), words), batch.column(2).to_pylist(), batch.column(3)):
                if key != last:
                    last, known = key, next(ngram_sets(pa.array([text.as_py()], pa.string()), words))
                place = np.searchsorted(known, one)
                both = int((known[np.minimum(place, len(known) - 1)] == one).sum())
                keep.append(100 * both >= percent * (len(one) + len(known) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(first, "a").join(second, "b").select("a", "text_a", "b", "text_b").mapInArrow(compare, "a long, b long")


def _groups(links: DataFrame) -> DataFrame:
    named = links.select(F.col("a").alias("name_a"), F.col("b").alias("name_b"))
    return connected_components(named).select(F.col("name").alias("fingerprint"), F.col("cluster").alias("group"))


def _sketched(sets: DataFrame, side: str, *columns: str) -> DataFrame:
    """Sets keyed as `side` of a pair, with the given columns under names that start with it."""
    return sets.select(F.col("fingerprint").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may link by their bitmaps."""
    columns = ("n_shingles", "bitmap", "fine")
    both = pairs.join(_sketched(sets, "a", *columns), "a").join(_sketched(sets, "b", *columns), "b")
    return both.where(can_link("a_", "b_", percent)).select("a", "b")


def _stars(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """One pair for each set: itself and the centre it shares most tiles with, if the two may link.

    A tile's centre is the member that meets most others over all its tiles. Among
    edited copies that is the text closest to the original, to which nearly all link.
    """
    met = seats.groupBy("fingerprint").agg(F.sum("members").alias("met"))
    centres = seats.join(met, "fingerprint").groupBy("tile").agg(F.max(F.struct("met", "fingerprint")).alias("centre"))
    often = (
        seats.join(centres.select("tile", F.col("centre.fingerprint").alias("centre")), "tile")
        .where("fingerprint != centre")
        .groupBy("fingerprint", "centre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    nearest = often.groupBy("fingerprint").agg(F.max_by("centre", "n").alias("centre"))
    return saved(_possible(nearest.toDF("a", "b"), sets, percent), "first-pairs")


def _mixed(seats: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seats with their set's group so far, and for tiles of several groups the largest with one of its members."""
    placed = seats.join(groups, "fingerprint", "left").select(
        "tile", "fingerprint", F.coalesce("group", "fingerprint").alias("group")
    )
    # Which member stands for the group differs from tile to tile.
    some = F.min_by("fingerprint", F.xxhash64("tile", "fingerprint"))
    counted = placed.groupBy("tile", "group").agg(F.count(F.lit(1)).alias("n"), some.alias("member"))
    largest = counted.groupBy("tile").agg(F.max(F.struct("n", "group", "member")).alias("most"), F.count(F.lit(1)).alias("groups"))
    return placed, largest.where("groups > 1").select("tile", F.col("most.group").alias("largest"), F.col("most.member").alias("member"))


def _nearest_members(seats: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """One pair for each set outside the largest group of a tile: itself and the nearest member it meets there.

    A set meets one member in each of its tiles. Of these the one is taken whose bitmap
    differs least for its size, if the two may link.
    """
    placed, mixed = _mixed(seats, groups)
    met = placed.join(mixed, "tile").where("group != largest").select(F.col("fingerprint").alias("a"), F.col("member").alias("b")).distinct()
    both = met.join(_sketched(sets, "a", "n_shingles", "bitmap"), "a").join(_sketched(sets, "b", "n_shingles", "bitmap"), "b")
    unlike = differing_bits(F.col("a_bitmap"), F.col("b_bitmap")) / (F.col("a_n_shingles") + F.col("b_n_shingles"))
    nearest = both.groupBy("a").agg(F.min_by("b", unlike).alias("b"))
    return saved(_possible(nearest, sets, percent), "nearest-pairs")


def _still_apart(seats: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a tile, are in different groups so far and may link by their bitmaps.

    In each tile the members outside its largest group are compared with all
    others, so a tile that one group fills costs nothing.
    """
    placed, mixed = _mixed(seats, groups)
    members = saved(
        placed.join(mixed.drop("member"), "tile").join(sets.select("fingerprint", "n_shingles", "bitmap", "fine"), "fingerprint"),
        "mixed-tiles",
    )
    a, b = members.where("group != largest").alias("a"), members.alias("b")
    apart = (
        (F.col("a.tile") == F.col("b.tile"))
        & (F.col("a.group") != F.col("b.group"))
        & ((F.col("b.group") == F.col("b.largest")) | (F.col("a.fingerprint") < F.col("b.fingerprint")))
        & can_link("a.", "b.", percent)
    )
    return a.join(b, apart).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def _with_keys(docs: DataFrame) -> DataFrame:
    """`docs`, written once with a key `__row` of each row, as ids can be null or repeated."""
    return saved(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-rows")


def _placed(keyed: DataFrame, words: int, percent: int) -> DataFrame:
    """row, doc_id, n_shingles and `first`, the group's first row, of every row: the least doc_id, null last."""
    rows = keyed.select(F.col("__row").alias("row"), "doc_id", "text")
    sketch = saved(sketches(rows, words, percent), "sketches")
    own = sketch.where("n_shingles > 0")
    itself = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    firsts = saved(own.groupBy("fingerprint").agg(F.min(itself).alias("first")), "set-firsts")
    chosen = firsts.select(F.col("first.row").alias("row"), "first").hint("merge")
    sets = saved(own.join(chosen, "row").select("fingerprint", "first", "n_shingles", "bitmap", "fine", "tiles"), "distinct-sets")
    seated = sets.select("fingerprint", F.explode("tiles").alias("tile"))
    shared = seated.groupBy("tile").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    seats = saved(seated.join(shared, "tile"), "shared-tiles")
    wanted = seats.select("fingerprint").distinct().join(sets.select("fingerprint", F.col("first.row").alias("row")), "fingerprint")
    # These keys grow with the documents, so they are merged and never broadcast.
    texts = saved(rows.select("row", "text").join(saved(wanted, "compared-sets").hint("merge"), "row").select("fingerprint", "text"), "compared-texts")

    links = saved(_verified(_stars(seats, sets, percent), texts, words, percent), "first-links")
    # The centre that a set linked to stands for its group here; it only guides which sets meet next.
    near = _nearest_members(seats, sets, links.toDF("fingerprint", "group"), percent)
    links = links.unionByName(saved(_verified(near, texts, words, percent), "nearest-links"))
    rest = saved(_still_apart(seats, sets, _groups(links), percent), "other-pairs")
    more = saved(_verified(rest, texts, words, percent), "other-links")
    groups = _groups(links.unionByName(more))

    named = sets.select("fingerprint", "first").join(groups, "fingerprint")
    least = named.groupBy("group").agg(F.min("first").alias("group_first"))
    linked = saved(named.join(least, "group").select("fingerprint", "group_first"), "group-names")
    names = firsts.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("group_first", "first").alias("first"))
    return sketch.join(names, "fingerprint", "left").select(
        "row", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(itself).alias("first")
    )


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles (size of the document's set) and component_id (least doc_id of its group) of every row.

    `docs` needs columns doc_id and text; others are ignored. Documents link when
    100 * overlap >= percent * union of their sets of n-grams of `words` lower-cased
    words. A null, empty or blank text has no n-grams, links with nothing and is its
    own group. Repeated rows each get a row. Documents without a doc_id link like all
    others but never name a group, so the component_id is null where a group has no
    other. An empty table gives an empty result.
    """
    placed = _placed(_with_keys(docs.select("doc_id", "text")), words, percent)
    return placed.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """`docs` with all its columns, where one row of each group stays: that of the least doc_id, null last."""
    keyed = _with_keys(docs)
    stay = _placed(keyed, words, percent).where("row = first.row").select("row")
    return with_ids(keyed, saved(stay, "group-firsts"), "__row").select(*docs.columns)
