"""Predicates on topic names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_hashtag(name: Column) -> Column:
    """True exactly when the first character is '#'; null and empty names are not hashtags."""
    return F.coalesce(name.startswith("#"), F.lit(False))
