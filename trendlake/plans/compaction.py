"""Compaction: a closed day's hour batches rewritten into few large files for each category.

Rows land up to two days late, so a day is closed 48 hours after the midnight that ends it.
Should a response land even later, the ingest deals that day to hours again and the next
compaction closes it once more.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake import schemas
from trendlake.functions.time import as_local_datetime
from trendlake.sources.lake import lake_exists, stored_parts

DAY_BATCH = "day"
CLOSED_AFTER = dt.timedelta(hours=48)
DAYS_AT_A_TIME = 8
# What a lake's folder of one date holds.
_DAY = T.StructType([field for field in schemas.LAKE_STORED if field.name != "date"])


def last_closed_day(now) -> dt.date:
    """The last local date that is closed at the local time `now`."""
    return (as_local_datetime(now) - CLOSED_AFTER).date() - dt.timedelta(days=1)


def is_closed(date: Column, now) -> Column:
    return date <= F.lit(last_closed_day(now))


def compact(spark: SparkSession, root: str, now) -> list[str]:
    """Rewrite all closed days of the lake that are not compact yet; return their dates.

    A day is first copied to the hidden folder `_compacting` of the lake. The day's
    folder is then overwritten from this copy, which is emptied at the end. A
    run that breaks off leaves the copy, and the next one goes on from it. While a
    day is being overwritten its rows cannot be read. Days are small beside a
    cluster, so several are rewritten at a time.
    """
    batches: dict[str, set[str]] = {}
    for day, _, batch in stored_parts(spark, root):
        batches.setdefault(day, set()).add(batch)
    closed = last_closed_day(now).isoformat()
    days = sorted(day for day in batches if day <= closed)
    with ThreadPoolExecutor(DAYS_AT_A_TIME) as pool:
        rewritten = list(pool.map(inheritable_thread_target(spark)(lambda day: _compact_day(spark, root, day, batches[day])), days))
    return [day for day, done in zip(days, rewritten) if done]


def _compact_day(spark: SparkSession, root: str, day: str, batches: set[str]) -> bool:
    """Rewrite one closed day unless it is compact; return whether it was rewritten."""
    copy = f"{root.rstrip('/')}/_compacting/{day}"
    # A copy without rows belongs to a day that was finished.
    broken_off = lake_exists(spark, f"{copy}/_SUCCESS") and not _copied(spark, copy).isEmpty()
    if batches == {DAY_BATCH} and not broken_off:
        return False
    if not broken_off:
        stored = spark.read.schema(_DAY).parquet(f"{root.rstrip('/')}/date={day}")
        rows = stored.withColumn("date", F.lit(dt.date.fromisoformat(day))).select(*schemas.LAKE_COLUMNS)
        rows.write.mode("overwrite").parquet(copy)
    _finish(_copied(spark, copy), root, day)
    spark.createDataFrame([], schemas.LAKE).write.mode("overwrite").parquet(copy)
    return True


def _copied(spark: SparkSession, copy: str) -> DataFrame:
    return spark.read.schema(schemas.LAKE).parquet(copy)


def _finish(rows: DataFrame, root: str, day: str) -> None:
    """Overwrite the day's folder with one batch for each category; its files are as large as adaptive execution makes partitions."""
    own = rows.drop("date").withColumn("batch_id", F.lit(DAY_BATCH)).hint("rebalance", "category")
    writer = own.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("category", "batch_id").parquet(f"{root.rstrip('/')}/date={day}")
