"""Approximate nearest neighbours by inner product with randomly rotated one-bit codes.

A vector's direction is rotated at random and only the signs are kept, one bit a
dimension, with two scalars: its length and how well the signs stand for it. An inner
product is then estimated from the bits, and the error is known: it is spread like a
random direction's share. A block of vectors is searched by its codes, and only those
whose upper bound reaches the k-th best lower bound are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.plans.workspace import saved

INDEX = "part int, ids array<long>, vectors binary, bits binary, lengths binary, fits binary"


def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0].astype(np.float32)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector of rows that can take part: the most common dimension, finite, not zero, no nulls."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    sizes = found.groupBy(F.size("vector").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), "d").first()
    return found.where(F.size("vector") == (most["d"] if most else 0))


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Vectors dealt at random to blocks of about `rows`, numbered from 0, and how many blocks there are."""
    parts = max(1, -(-vectors.count() // rows))
    dealt = vectors.groupBy(F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int").alias("part"))
    return dealt.agg(F.collect_list(F.struct("id", "vector")).alias("rows")).select("part", "rows.id", "rows.vector"), parts


def _matrix(vectors: pa.ListScalar) -> np.ndarray:
    lists = vectors.values
    return np.asarray(lists.flatten(), np.float32).reshape(len(lists), -1)


def build_index(vectors: DataFrame, seed: int = 0, rows: int = 16384) -> DataFrame:
    """Blocks of all vectors with their codes: packed signs, lengths and the fit of the signs."""

    def encode(batches):
        for batch in batches:
            for part, ids, vectors in zip(*batch.columns):
                plain = _matrix(vectors)
                lengths = np.linalg.norm(plain.astype(np.float64), axis=1)
                turned = (plain / lengths[:, None]).astype(np.float32) @ rotation(plain.shape[1], seed)
                fits = np.abs(turned).sum(axis=1) / np.sqrt(plain.shape[1])
                own = [plain, np.packbits(turned > 0, axis=1), lengths.astype(np.float32), fits.astype(np.float32)]
                columns = [[part.as_py()], [ids.as_py()], *([x.tobytes()] for x in own)]
                kinds = [pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["part", "ids", "vectors", "bits", "lengths", "fits"]
    return saved(_blocks(vectors, rows)[0].mapInArrow(encode, INDEX), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, seed: int = 0, width: float = 2.5, rows: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of each query's `k` nearest vectors but itself.

    `queries` has columns id and vector. The score is the exact inner product in double
    precision; ties go to the smaller vec_id. `width` is how many standard deviations the
    error bounds span: wider finds more of the true neighbours and compares more vectors.
    """
    asked, parts = _blocks(queries, rows)
    pairs = index.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(
        asked.select(F.col("part").alias("asked"), F.col("id").alias("query_ids"), F.col("vector").alias("query_vectors")), "asked"
    )

    def search(batches):
        for batch in batches:
            for ids, vectors, bits, lengths, fits, query_ids, query_vectors in zip(*batch.columns):
                ids, asked_vectors = np.asarray(ids.values), _matrix(query_vectors)
                d = asked_vectors.shape[1]
                plain = np.frombuffer(vectors.as_py(), np.float32).reshape(-1, d)
                lengths, fits = (np.frombuffer(x.as_py(), np.float32) for x in (lengths, fits))
                packed = np.frombuffer(bits.as_py(), np.uint8).reshape(len(ids), -1)
                signs = (np.unpackbits(packed, axis=1, count=d).astype(np.float32) * 2 - 1) / np.sqrt(d)
                turned = asked_vectors @ rotation(d, seed)
                spread = width * lengths * np.sqrt(np.maximum(1 - fits**2, 0)) / fits / np.sqrt(max(d - 1, 1))
                found = []
                for query, own, exact in zip(query_ids.values.to_pylist(), turned, asked_vectors.astype(np.float64)):
                    about, error = signs @ own * (lengths / fits), spread * np.linalg.norm(own)
                    other = ids != query
                    lower = np.where(other, about - error, -np.inf)
                    bar = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
                    near = np.flatnonzero((about + error >= bar) & other)
                    scores = (plain[near].astype(np.float64) * exact).sum(axis=1)
                    best = np.lexsort((ids[near], -scores))[:k]
                    found.append((np.full(len(best), query), ids[near][best], scores[best]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    chosen = pairs.select("ids", "vectors", "bits", "lengths", "fits", "query_ids", "query_vectors")
    found = chosen.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
