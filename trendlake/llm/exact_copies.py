"""Finding documents with identical text through recipes of content-defined chunks.

A text is cut where its own content says so, at the first end of a sentence or line
after a least length, so equal stretches give equal chunks wherever they stand. Each
distinct chunk is moved once, to check that its 64-bit hash names it alone. From
then on a document is its recipe, the ordered list of its chunks' identifiers, and
long texts are compared and grouped without being moved again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.tables import with_ids
from trendlake.plans.workspace import saved

MIN_CHUNK, MAX_CHUNK = 1024, 8192


def chunks(text: Column) -> Column:
    """The text cut into an array of chunks that join to it again; an empty text has none."""
    pattern = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.!?\n]\s)|.{{1,{MAX_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _turns(texts: DataFrame, name: Callable[[Column], Column]) -> Column | None:
    """For chunks whose hash names several: their turn among these. None when every hash names one chunk.

    With 64-bit hashes n distinct chunks give about n * n / 2**65 such cases: none in
    most corpora and under a hundred in 100 TB, so they fit into an expression.
    """
    all_chunks = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    names = all_chunks.distinct().groupBy(name(F.col("chunk")).alias("name")).agg(F.count(F.lit(1)).alias("n"))
    shared = saved(names.where("n > 1").select("name"), "shared-chunk-names")
    if shared.isEmpty():
        return None
    unclear = all_chunks.withColumn("name", name(F.col("chunk"))).join(shared, "name").distinct()
    turn = F.row_number().over(Window.partitionBy("name").orderBy("chunk"))
    known = [F.lit(x) for row in unclear.select("chunk", turn).toLocalIterator() for x in row]
    return F.transform(chunks(F.col("text")), lambda c: F.coalesce(F.try_element_at(F.create_map(*known), c), F.lit(0)))


def exact_copies(docs: DataFrame, name: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row.

    `docs` needs columns doc_id and text; others are ignored. Texts are equal when
    identical as they stand; null counts as empty. Of equal texts the row with the
    largest doc_id is kept; of rows that repeat this doc_id as well, one. A null
    doc_id comes after all others, so keep_id is null only where a group has no
    doc_id at all. `name` hashes a chunk; the result is the same for any function.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    turns = _turns(texts, name)
    recipe = F.transform(chunks(F.col("text")), lambda chunk: name(chunk))
    recipes = saved(
        texts.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            (recipe if turns is None else F.arrays_zip(recipe, turns)).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """`docs` with all its columns, where of rows with equal text the one with the largest doc_id stays."""
    found = saved(exact_copies(docs), "copies")
    stay = with_ids(docs, found.where("kept").select("doc_id"))
    repeated = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return stay
    # An id that names several rows can name kept and dropped texts, so texts decide among them.
    kept = found.where("kept").select(F.col("doc_id").alias("__id"), "text_sha256")
    own = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    match = docs["doc_id"].eqNullSafe(kept["__id"]) & (own == kept["text_sha256"])
    return docs.join(kept, match, "left_semi").dropDuplicates(["doc_id", "text"])
