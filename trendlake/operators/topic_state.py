"""One row per place and topic with first and last sighting, merged batch by batch.

The stored table keeps one small row per place, topic and snapshot, partitioned by
the snapshot's local date and hour. A merge replaces the snapshots that its batch
holds and leaves the hour's others in place, so merging a batch again changes
nothing, and snapshots merged one at a time, in any grouping, or all at once give
the same table. Every snapshot also leaves a row, without a name, when none of its
topics count, so that an hour is rewritten even if its last topic went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.config import EMERGING, HASHTAGS, LOW, REPORT_CATEGORIES, TOP
from trendlake.plans.workspace import saved
from trendlake.sources.lake import lake_exists
from trendlake.streaming.stores import overwrite_partitions, slots_filter

# Which category wins when a topic is listed under several at its last sighting.
CATEGORY_PRIORITY = (HASHTAGS, TOP, LOW, EMERGING)

SIGHTINGS = (
    "place_id long, minute_start timestamp, as_of timestamp, name string, tweet_volume long, priority int, date date, hour int"
)


def _priority() -> F.Column:
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(CATEGORY_PRIORITY))):
        rank = F.when(F.col("category") == name, F.lit(i)).otherwise(rank)
    return rank


def sightings(lake: DataFrame) -> DataFrame:
    """Per snapshot and topic: the greatest volume and the winning category; other rows count under a null name."""
    counts = F.col("category").isin(list(REPORT_CATEGORIES))
    return (
        lake.withColumn("name", F.when(counts, F.col("name")))
        .groupBy("date", "hour", "place_id", "as_of", "name")
        .agg(F.max("tweet_volume").alias("tweet_volume"), F.min(_priority()).alias("priority"))
        .withColumn("minute_start", F.date_trunc("minute", "as_of"))
        .select("place_id", "minute_start", "as_of", "name", "tweet_volume", "priority", "date", F.col("hour").cast("int").alias("hour"))
    )


def merge_batches(lake_batch: DataFrame, table: str) -> None:
    """Merge lake rows into the stored table; a snapshot of the same place and minute is replaced whole."""
    spark = lake_batch.sparkSession
    rows = sightings(lake_batch)
    if lake_exists(spark, table):
        rows = saved(rows, "arriving-sightings")
        hours = [tuple(r) for r in rows.select("date", "hour").distinct().collect()]
        stored = spark.read.schema(SIGHTINGS).parquet(table).where(slots_filter(hours))
        others = stored.join(rows.select("place_id", "minute_start").distinct(), ["place_id", "minute_start"], "left_anti")
        rows = rows.unionByName(others)
    overwrite_partitions(rows, table, ["date", "hour"])


def current(spark: SparkSession, table: str) -> DataFrame:
    """The merged table: one row per place and topic."""
    order = F.array(*[F.lit(c) for c in CATEGORY_PRIORITY])
    merged = spark.read.schema(SIGHTINGS).parquet(table).where("name IS NOT NULL").groupBy("place_id", "name").agg(
        F.min("as_of").alias("first_seen"),
        F.max("as_of").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("tweet_volume").alias("peak_volume"),
        F.max_by(F.struct("tweet_volume", "priority"), "as_of").alias("last"),
    )
    return merged.select(
        "place_id",
        "name",
        "first_seen",
        "last_seen",
        "snapshots",
        "peak_volume",
        F.col("last.tweet_volume").alias("last_volume"),
        F.element_at(order, F.col("last.priority") + 1).alias("last_category"),
    )
