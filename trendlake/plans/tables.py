"""Reading the landed tables of one deployment from a folder of Parquet files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.config import DEFAULT, LakeConfig
from trendlake.functions.time import to_local
from trendlake.sources.responses import read_responses


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """`trend_responses`: one row per landed API response."""
    return read_responses(spark, table_path(table_dir, "trend_responses"))


def places(spark: SparkSession, table_dir: str) -> DataFrame:
    """`trend_places`: the catalog of polled places."""
    return spark.read.parquet(table_path(table_dir, "trend_places"))


def runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """`flow_runs`: one row per scheduled collector run."""
    return spark.read.parquet(table_path(table_dir, "flow_runs"))


def old_lake(spark: SparkSession, table_dir: str) -> DataFrame:
    """`old_lake`: rows of the lake files written by the earlier single-place job."""
    return spark.read.parquet(table_path(table_dir, "old_lake"))


def last_request_clock(responses_df: DataFrame, config: LakeConfig = DEFAULT) -> dt.datetime:
    """Local wall-clock time of the latest request: the moment the newest run polled.

    Reports run right after ingest, so this is the report clock when the
    landed table is replayed. One scalar is computed; the conversion to local
    time happens in Spark so the session time zone plays no part.
    """
    row = responses_df.agg(to_local(F.max("requested_at"), config.tz).alias("now")).first()
    if row is None or row["now"] is None:
        raise ValueError("no landed responses to take a report clock from")
    return row["now"]
