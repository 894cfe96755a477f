"""Alerts while responses stream in: a topic has reached the top half of a place's list.

Each place, local date and topic alerts once. A micro-batch writes its alerts under its own
number and leaves out those that earlier batches stored, so a batch that is
repeated after a restart writes the same alerts again and never a second one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.config import DEFAULT, LakeConfig
from trendlake.functions.time import to_local
from trendlake.operators.classify import observations, top_trending
from trendlake.operators.snapshots import valid_responses
from trendlake.plans.workspace import saved
from trendlake.streaming import stores
from trendlake.streaming.source import landed_stream

ALERTS = "place_id long, name string, response_id long, as_of timestamp, landed_at timestamp, tweet_volume long, date date, batch long"
COLUMNS = ["place_id", "date", "name", "response_id", "as_of", "landed_at", "tweet_volume"]
KEY = ["place_id", "date", "name"]
OLD_NEWS = dt.timedelta(minutes=15)


def alerts(responses: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """The first response that shows each topic in the top half, per place and local date of the snapshot.

    Each response is judged alone, by its own median, and only if it landed within 15 minutes of its snapshot.
    """
    timely = valid_responses(responses).where(F.col("landed_at") <= F.col("as_of") + F.lit(OLD_NEWS))
    top = top_trending(observations(timely, keep=("response_id", "landed_at"))).where(F.col("name").isNotNull())
    first = F.min(F.struct("landed_at", "response_id", (-F.col("tweet_volume")).alias("less"), "as_of"))
    return (
        top.withColumn("date", F.to_date(to_local(F.col("as_of"), config.tz)))
        .groupBy(*KEY)
        .agg(first.alias("a"))
        .select(*KEY, "a.response_id", "a.as_of", "a.landed_at", (-F.col("a.less")).alias("tweet_volume"))
    )


def store_alerts(batch: DataFrame, batch_id: int, root: str, config: LakeConfig = DEFAULT) -> None:
    """Append the alerts of one micro-batch that no earlier batch raised."""
    raised = saved(alerts(batch, config), "alerts")
    days = [r["date"] for r in raised.select("date").distinct().collect()]
    earlier = stores.read_store(batch.sparkSession, root, ALERTS).where(F.col("date").isin(days) & (F.col("batch") < batch_id))
    new = raised.join(earlier.select(*KEY), KEY, "left_anti").withColumn("batch", F.lit(batch_id).cast("bigint"))
    stores.overwrite_partitions(new, root, ["date", "batch"])


def start_alerts(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    config: LakeConfig = DEFAULT,
):
    """Start the stream that adds alerts to the table `root`; by default it looks for new responses every minute."""
    stream = landed_stream(spark, landing, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: store_alerts(batch, batch_id, root, config))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return stores.read_store(spark, root, ALERTS).select(*COLUMNS)
