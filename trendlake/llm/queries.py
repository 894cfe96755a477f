"""Corpus jobs over a folder of tables; each takes (spark, table_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import (
    boilerplate,
    exact_copies,
    languages,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_passages,
    window_filling,
)
from trendlake.plans.tables import table_path


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """`documents`: one row a text, with its id, language and source."""
    return spark.read.parquet(table_path(table_dir, "documents"))


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The byte-level BPE rank file in `folder`, which defaults to the environment's TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, table_dir), tokenizer_ranks())


def filled_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's pieces with their places in windows of 4096 tokens that need no padding."""
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    return window_filling.fill_windows(documents(spark, table_dir), definition)


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's group of near duplicates: Jaccard similarity of 0.75 on five-word shingles."""
    return near_duplicates.near_duplicate_groups(documents(spark, table_dir))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with its source's size and target."""
    mixed = mixing.mix_sources(documents(spark, table_dir).withColumn("sources", F.array("source")))
    own = F.col("targets")[0]
    return mixed.select(
        "doc_id",
        "size",
        own["size"].alias("source_size"),
        own["target"].alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def identical_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's group of identical texts and whether it is the one to keep."""
    return exact_copies.exact_copies(documents(spark, table_dir))


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.find_licenses(documents(spark, table_dir))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels of two thirds of the documents."""
    labels = spark.read.parquet(table_path(table_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = quality.score_quality(documents(spark, table_dir), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector, by id, of `embeddings`."""
    vectors = neighbours.usable(spark.read.parquet(table_path(table_dir, "embeddings")), "vec_id", "embedding")
    return neighbours.nearest(neighbours.build_index(vectors), vectors.where("id % 20 = 0"))


def pages_without_boilerplate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page's text without the lines that its host repeats on more than 30% of its pages."""
    return boilerplate.drop_boilerplate(spark.read.parquet(table_path(table_dir, "pages")))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's predicted language, learnt from four fifths of the documents."""
    docs = documents(spark, table_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = languages.train(docs.where(~held_out))
    return languages.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words each document loses because an earlier one holds the same fifty, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(documents(spark, table_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
