"""Lake files written by the earlier single-place job.

Those files hold one category each, named only in their path
`data/{date}/{category}/{hour}-h{minute}.parquet`, carry the pandas index as
`__index_level_0__` and store volumes as doubles. Paths use the clock at
write time, so the row's own date, hour and minute are authoritative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.functions.paths import path_parts

INDEX = "__index_level_0__"


def import_rows(old_lake: DataFrame, country_id) -> DataFrame:
    """Old lake rows in the lake's columns; `country_id` is a literal or a scalar column.

    `pos` is the pandas index, the category comes from the path, volumes
    become whole numbers and `as_of` is unknown.
    """
    place = country_id if isinstance(country_id, Column) else F.lit(country_id)
    return old_lake.select(
        place.cast("bigint").alias("place_id"),
        F.lit(None).cast("timestamp").alias("as_of"),
        F.col(INDEX).cast("bigint").alias("pos"),
        F.col("name"),
        F.col("tweet_volume").cast("bigint").alias("tweet_volume"),
        F.col("date").cast("date").alias("date"),
        F.col("hour").cast("int").alias("hour"),
        F.col("minute").cast("int").alias("minute"),
        F.split(F.col("path"), "/").getItem(2).alias("category"),
    ).select(*schemas.LAKE_COLUMNS)


def path_drift(old_lake: DataFrame) -> DataFrame:
    """Files whose key names another local date, hour or minute than their rows."""
    parts = path_parts(F.col("path"))
    files = old_lake.groupBy("path").agg(
        F.min("date").alias("row_date"),
        F.min("hour").cast("int").alias("row_hour"),
        F.min("minute").cast("int").alias("row_minute"),
        F.max("date").alias("max_date"),
        F.max("hour").cast("int").alias("max_hour"),
        F.max("minute").cast("int").alias("max_minute"),
    )
    files = files.select("*", *[v.alias(k) for k, v in parts.items() if k != "path_category"])
    differs = (
        ~F.col("path_date").eqNullSafe(F.col("row_date"))
        | ~F.col("path_hour").eqNullSafe(F.col("row_hour"))
        | ~F.col("path_minute").eqNullSafe(F.col("row_minute"))
        | (F.col("row_date") != F.col("max_date"))
        | (F.col("row_hour") != F.col("max_hour"))
        | (F.col("row_minute") != F.col("max_minute"))
    )
    return files.where(differs).select(
        "path",
        "path_date",
        "path_hour",
        "path_minute",
        "row_date",
        "row_hour",
        "row_minute",
        (~F.col("path_date").eqNullSafe(F.col("row_date"))).alias("date_differs"),
    )
