"""Versions of the lake: every snapshot as it stood before a later landing replaced it.

The ingest keeps each valid response with its whole list under the local hour of its
snapshot, so the lake rows of any version can be derived again and none has to be copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.config import DEFAULT, LakeConfig
from trendlake.functions.time import as_local_datetime, local_instant
from trendlake.operators.classify import categorize, observations
from trendlake.operators.snapshots import choose_counted, stamp
from trendlake.plans.ingest import merge_snapshots, responses_store
from trendlake.streaming import stores


def _stored(spark: SparkSession, lake_root: str) -> DataFrame:
    return stores.read_store(spark, responses_store(lake_root), stores.CANDIDATES)


def versions(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per version of each snapshot, with the span of time in which it counted.

    Of responses that landed at the same moment, only the one with the greatest id counted.
    """
    snapshot = ["place_id", "minute_start"]
    landed = (
        _stored(spark, lake_root)
        .select(*snapshot, "response_id", "as_of", "landed_at", F.size("trends").cast("bigint").alias("topics"))
        .groupBy(*snapshot, F.col("landed_at").alias("valid_from"))
        .agg(F.max(F.struct("response_id", "as_of", "topics")).alias("r"))
    )
    order = Window.partitionBy(*snapshot).orderBy("valid_from")
    return landed.select(
        *snapshot,
        F.row_number().over(order).cast("bigint").alias("version"),
        "r.response_id",
        "r.as_of",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        "r.topics",
    )


def _rows_at(stored: DataFrame, moment, config: LakeConfig) -> DataFrame:
    known = stored.where(F.col("landed_at") <= local_instant(as_local_datetime(moment), config.tz))
    return categorize(stamp(observations(choose_counted(known)), config)).select(*schemas.LAKE_COLUMNS)


def lake_at(spark: SparkSession, lake_root: str, moment, config: LakeConfig = DEFAULT) -> DataFrame:
    """The whole lake as it stood at the local time `moment`."""
    return _rows_at(_stored(spark, lake_root), moment, config)


def restore(spark: SparkSession, lake_root: str, moment, config: LakeConfig = DEFAULT) -> list[tuple[dt.date, int]]:
    """Bring the lake back to the local time `moment`; return the local hours that were rewritten.

    Only hours that a later landing reached are written. Snapshots that other jobs wrote
    stay. The later responses stay stored: the lake can be restored to a later moment
    again, and an ingest that reaches one of these hours counts them again.
    """
    stored = _stored(spark, lake_root)
    later = stored.where(F.col("landed_at") > local_instant(as_local_datetime(moment), config.tz))
    hours = sorted((r["date"], r["hour"]) for r in later.select("date", "hour").distinct().collect())
    if hours:
        reached = stored.where(stores.slots_filter(hours))
        merge_snapshots(_rows_at(reached, moment, config), stamp(reached.drop("date", "hour"), config), lake_root, hours)
    return hours
