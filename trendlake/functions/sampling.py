"""Reproducible row sampling keyed on a row's identity, not on its partition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def sample_bucket(seed: int, place_id: Column, date: Column, hour: Column, minute: Column, pos: Column) -> Column:
    """A bucket in [0, 10000) from the md5 of `seed|place_id|yyyy-MM-dd|hour|minute|pos`.

    The first 8 hex digits of the digest are read as a base-16 number, so the
    same row lands in the same bucket under any partitioning, row order or
    session time zone.
    """
    text = F.concat_ws(
        "|",
        F.lit(str(seed)),
        place_id.cast("string"),
        F.date_format(date, "yyyy-MM-dd"),
        hour.cast("string"),
        minute.cast("string"),
        pos.cast("string"),
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % BUCKETS


def keep_below(fraction: float) -> int:
    """Bucket threshold for a sampling fraction."""
    return int(round(fraction * BUCKETS))
