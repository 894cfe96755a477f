"""Row selection that the corpus jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of `docs`, with all their columns, whose id is in the one column of `ids`; null counts as an id.

    The ids grow with the documents, so they are merged and never broadcast.
    """
    wanted = ids.toDF("__wanted").distinct().hint("merge")
    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["__wanted"]), "left_semi")
