"""Retention: lake data expires 30 days after its local date.

`retain` is the row-level rule. `expire` applies it to storage by deleting
whole `date=` partitions, found by listing folders, so no data is read.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.plans.workspace import delete_own
from trendlake.sources.lake import date_partitions

log = logging.getLogger(__name__)


def retain(lake: DataFrame, today: dt.date, days: int = 30) -> DataFrame:
    """Rows whose date is less than `days` before `today`; later dates are kept."""
    return lake.where(F.datediff(F.lit(today), F.col("date")) < days)


def expired_parts(lake: DataFrame, today: dt.date, days: int = 30) -> DataFrame:
    """Each date and category that the rule expires, with its age and its number of rows; nothing is deleted.

    Both keys are partition columns of a stored lake, so only expired partitions are
    read, and of these no data column.
    """
    age = F.datediff(F.lit(today), F.col("date"))
    return (
        lake.where(age >= days)
        .groupBy("date", "category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("date", "category", age.cast("int").alias("age_days"), "rows")
    )


def expired_dates(spark: SparkSession, root: str, today: dt.date, days: int = 30) -> dict[dt.date, str]:
    """Date partitions under `root` that the rule expires."""
    return {d: p for d, p in date_partitions(spark, root).items() if (today - d).days >= days}


def expire(spark: SparkSession, root: str, today: dt.date, days: int = 30) -> list[str]:
    """Delete the expired date partitions of a lake this run wrote; return what was dropped."""
    dropped = []
    for day, path in sorted(expired_dates(spark, root, today, days).items()):
        delete_own(spark, path)
        dropped.append(f"date={day.isoformat()}")
    log.info("expired %d date partitions under %s: %s", len(dropped), root, ", ".join(dropped))
    return dropped
