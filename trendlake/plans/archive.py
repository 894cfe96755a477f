"""A permanent archive of daily topic statistics, filled before the lake's days expire."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.config import DEFAULT, LakeConfig
from trendlake.functions.durations import to_hours
from trendlake.plans.retention import expire, expired_dates
from trendlake.plans.workspace import saved
from trendlake.sources.lake import read_lake
from trendlake.streaming import stores

ARCHIVE = "place_id long, name string, hours double, peak_volume long, best_pos long, date date"
COLUMNS = ["place_id", "date", "name", "hours", "peak_volume", "best_pos"]


def summarize_days(lake: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per place, date and name: hours listed, greatest volume and best position.

    Hours count distinct local minutes, so a row stored under several categories counts once.
    """
    minutes = F.count_distinct(F.col("hour") * 60 + F.col("minute"))
    return lake.groupBy("place_id", "date", "name").agg(
        to_hours(minutes, config.cadence_minutes).alias("hours"),
        F.max("tweet_volume").alias("peak_volume"),
        F.min("pos").alias("best_pos"),
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive's rows; none when nothing was archived yet."""
    return stores.read_store(spark, root, ARCHIVE).select(*COLUMNS)


def archive_and_expire(spark: SparkSession, lake_root: str, archive_root: str, today: dt.date, config: LakeConfig = DEFAULT) -> list[str]:
    """Archive all lake days that the retention rule expires, then delete them from the lake.

    A day is deleted only after its archive is stored, so a run that breaks off can be
    repeated. Where a day was archived before and rows of it landed since, each value keeps
    the better of both: a few late rows never shrink what the whole day had.
    """
    days = sorted(expired_dates(spark, lake_root, today, config.retention_days))
    if days:
        expired = F.col("date").isin(days)
        found = summarize_days(read_lake(spark, lake_root).where(expired), config)
        earlier = read_archive(spark, archive_root).where(expired)
        merged = found.unionByName(earlier).groupBy("place_id", "date", "name").agg(
            F.max("hours").alias("hours"), F.max("peak_volume").alias("peak_volume"), F.min("best_pos").alias("best_pos")
        )
        # Written apart first, as the archive's own partitions are about to be replaced.
        stores.overwrite_partitions(saved(merged, "archived-days"), archive_root, ["date"])
    return expire(spark, lake_root, today, config.retention_days)
