"""Approximate and threshold statistics, all with partial (map-side) aggregation.

HyperLogLog and quantile sketches merge per task before the shuffle, so a
hot day, place or collector never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch, and the accuracy
# of the quantile sketch (rank error about 1/accuracy of the group size).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def distinct_topics(stamped: DataFrame) -> DataFrame:
    """Per local day: estimated distinct non-null names and the exact observation count."""
    return (
        stamped.where(F.col("name").isNotNull())
        .groupBy("date")
        .agg(
            F.approx_count_distinct("name", DISTINCT_RSD).cast("double").alias("distinct_names"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def volume_quantiles(stamped: DataFrame) -> DataFrame:
    """Per place and local day: count and approximate 50th, 90th and 99th percentile of volumes."""
    q = F.percentile_approx("tweet_volume", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        stamped.where(F.col("tweet_volume").isNotNull())
        .groupBy("place_id", "date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("place_id", "date", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])
    )


def landing_lag(responses: DataFrame) -> DataFrame:
    """Per collector: delay from request to landing over distinct responses, in seconds."""
    lag = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("requested_at"))) / 1_000_000.0
    distinct = responses.select("response_id", "collector", "requested_at", "landed_at").dropDuplicates(["response_id"])
    q = F.percentile_approx(F.col("lag"), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        distinct.withColumn("lag", lag)
        .groupBy("collector")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag").alias("max_lag"))
        .select("collector", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "max_lag")
    )


def heavy_hitters(obs: DataFrame, share: float = 0.001) -> DataFrame:
    """Names making up at least `share` of all observations with a name, with their counts.

    Counts are exact: partial aggregation bounds the shuffle by distinct
    names per task, and the total is a scalar subquery.
    """
    named = obs.where(F.col("name").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share) * total).select("name", F.col("n").cast("double").alias("est_count"))
