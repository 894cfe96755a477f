"""Partitioned stores kept beside a stream, written by whole partitions.

`candidates` keeps every valid response with its trends, partitioned by the
local date and hour of its snapshot and by the micro-batch that stored it,
so the lake rows of any hour can be recomputed from everything landed so
far. `receipts` keeps one small row per landed response (no body) by the
local date of its request, for collector statistics.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake import schemas
from trendlake.config import DEFAULT, LakeConfig
from trendlake.functions.time import local_parts, to_local
from trendlake.sources.lake import lake_exists
from trendlake.sources.responses import parse_responses

CANDIDATES = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("minute_start", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("trends", schemas.PAYLOAD.elementType["trends"].dataType),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("batch", T.LongType()),
    ]
)

RECEIPTS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("date", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)


def overwrite_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace exactly the partitions present in `df`, after dealing its rows by partition."""
    replace_partitions(df.hint("rebalance", *partitions), path, partitions)


def replace_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace exactly the partitions present in `df`, whose rows already lie together by partition."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not lake_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def slots_filter(slots: Iterable[tuple]) -> Column:
    """A predicate selecting the given (date, hour) slots, for partition pruning.

    Hours wanted on the same dates share one term, so there are at most 24, however many days the slots span.
    """
    by_hour: dict = {}
    for day, hour in slots:
        by_hour.setdefault(hour, set()).add(day)
    by_days: dict = {}
    for hour, days in by_hour.items():
        by_days.setdefault(tuple(sorted(days)), []).append(hour)
    cond = F.lit(False)
    for days, hours in sorted(by_days.items()):
        cond = cond | (F.col("date").isin(list(days)) & F.col("hour").isin(sorted(hours)))
    return cond


def store_candidates(valid: DataFrame, path: str, batch_id: int, config: LakeConfig = DEFAULT) -> None:
    """Keep a batch's valid responses (from `valid_responses`) under their snapshot's local hour."""
    parts = local_parts(F.col("as_of"), config.tz)
    rows = valid.select(
        "place_id",
        "minute_start",
        "response_id",
        "collector",
        "as_of",
        "landed_at",
        "trends",
        parts["date"].alias("date"),
        parts["hour"].alias("hour"),
        F.lit(batch_id).cast("bigint").alias("batch"),
    )
    overwrite_partitions(rows, path, ["date", "hour", "batch"])


def store_receipts(batch: DataFrame, path: str, batch_id: int, config: LakeConfig = DEFAULT) -> None:
    """Keep one small row per landed response, by the local date of its request."""
    parsed = parse_responses(batch)
    rows = parsed.select(
        "response_id",
        "collector",
        "requested_at",
        "landed_at",
        "http_status",
        "valid",
        F.to_date(to_local(F.col("requested_at"), config.tz)).alias("date"),
        F.lit(batch_id).cast("bigint").alias("batch"),
    )
    overwrite_partitions(rows, path, ["date", "batch"])
