"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, sf_dir) and works on all that the one before kept. All
but the last return documents with the columns that came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import exact_copies, languages, mixing, near_duplicates, packing
from trendlake.llm.queries import documents, tokenizer_ranks
from trendlake.plans.workspace import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without a letter and noise go."""
    return languages.without_noise(docs, languages.train(docs))


def drop_identical(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id."""
    return near_duplicates.without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    mixed = mixing.mix_sources(docs.withColumn("sources", F.array("source")))
    copies = saved(mixed.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").cast("int").alias("__copies")), "copies-taken")
    taken = docs.join(copies.where("__copies > 0").hint("merge"), docs["doc_id"].eqNullSafe(copies["__id"]))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all pieces in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_ranks())


STAGES = [
    ("language", keep_known_languages),
    ("identical texts", drop_identical),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; what one keeps is written as Parquet and read again by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
