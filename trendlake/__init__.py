"""Spark-native analytics for periodic snapshots of trending topics.

Landed API responses are parsed against a declared schema, de-duplicated to
one snapshot per place and local minute, stamped with local time, split into
categories relative to each snapshot's median volume and kept in a Parquet
lake partitioned by date and category. Reports answer what is trending now
and how long each topic has trended; further jobs audit the collectors and
analyse topics over the whole history.
"""

from trendlake.config import CATEGORIES, LakeConfig

__all__ = ["CATEGORIES", "LakeConfig"]
