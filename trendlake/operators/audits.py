"""Audits of landed responses, snapshots and names."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.config import CATEGORIES, DEFAULT, REPORT_CATEGORIES, LakeConfig
from trendlake.functions.names import is_hashtag
from trendlake.functions.time import to_local
from trendlake.operators.classify import array_median, category_labels, trending_volumes

# Functions here run in Python workers; ship them with the job rather than
# requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def duplicate_snapshots(valid: DataFrame) -> DataFrame:
    """Snapshots (place and minute of `as_of`) that landed more than once, and which copy counts.

    Bodies are compared by digest, so the distinct count never shuffles the
    texts themselves.
    """
    kept = F.max_by(F.col("response_id"), F.struct("landed_at", "response_id"))
    return (
        valid.withColumn("body_digest", F.sha2(F.col("body"), 256))
        .groupBy("place_id", "minute_start")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("response_id").alias("distinct_responses"),
            F.count_distinct("collector").alias("collectors"),
            F.count_distinct("body_digest").alias("distinct_bodies"),
            kept.alias("kept_response_id"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrivals(valid: DataFrame, config: LakeConfig = DEFAULT, threshold_seconds: float = 3600.0) -> DataFrame:
    """Valid responses that landed more than an hour after their snapshot time."""
    lag = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("as_of"))) / 1_000_000.0
    crosses = F.to_date(to_local(F.col("landed_at"), config.tz)) != F.to_date(to_local(F.col("as_of"), config.tz))
    return (
        valid.select("response_id", "place_id", "as_of", "landed_at")
        .dropDuplicates(["response_id"])
        .withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") > threshold_seconds)
        .withColumn("crosses_day", crosses)
    )


def normal_form(names: pd.Series) -> pd.Series:
    """Strip surrounding white space, compose (NFC) and lower-case each name."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())


def name_variants(obs: DataFrame) -> DataFrame:
    """Normal forms that more than one distinct raw name maps to.

    The normal form is computed once per distinct raw name, in Arrow batches.
    """
    normalize = F.pandas_udf(normal_form, "string")
    raw = obs.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("observations"))
    keyed = raw.withColumn("normal_name", normalize(F.col("name")))
    return (
        keyed.groupBy("normal_name")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_list("name")).alias("variant_names"),
            F.sum("observations").alias("observations"),
        )
        .where(F.col("variants") >= 2)
    )


def category_audit(old_lake: DataFrame) -> DataFrame:
    """Trends of old lake files whose stored categories disagree with the rules.

    A poll is the rows sharing date, hour and minute; each distinct (poll,
    index) is one trend. Its categories are recomputed from its name and
    volume with the median over the poll's distinct trending trends.
    """
    poll = ["date", "hour", "minute"]
    trends = old_lake.groupBy(*poll, F.col("__index_level_0__").alias("pos")).agg(
        F.first("name", ignorenulls=False).alias("name"),
        F.max(F.col("tweet_volume").cast("bigint")).alias("tweet_volume"),
        F.collect_set(F.split(F.col("path"), "/").getItem(2)).alias("stored_categories"),
    )
    trending_volume = F.when(~is_hashtag(F.col("name")), F.col("tweet_volume"))
    with_median = trends.withColumn("median_volume", F.median(trending_volume).over(Window.partitionBy(*poll)))
    expected = category_labels(F.col("name"), F.col("tweet_volume"), F.col("median_volume"))
    labelled = with_median.withColumn("expected_categories", expected)
    checks = labelled.select(
        *poll,
        "pos",
        F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"),
        "stored_categories",
        "expected_categories",
    )
    return (
        checks.select(
            *poll,
            "pos",
            "category",
            F.array_contains("stored_categories", F.col("category")).alias("stored"),
            F.array_contains("expected_categories", F.col("category")).alias("expected"),
        )
        .where(F.col("stored") != F.col("expected"))
    )


def collector_agreement(country_valid: DataFrame) -> DataFrame:
    """Per country snapshot time: how many collectors landed it and how many distinct lists they saw."""
    listing = F.sha2(F.to_json(F.col("trends")), 256)
    return (
        country_valid.withColumn("listing", listing)
        .groupBy("as_of")
        .agg(F.count_distinct("collector").alias("collectors"), F.count_distinct("listing").alias("bodies"))
        .withColumn("agree", F.col("bodies") == 1)
    )


def snapshot_stats(snapshots: DataFrame) -> DataFrame:
    """Per counted snapshot: trends of each kind and its volume figures, from the list itself."""
    trends = F.col("trends")

    def count_of(pred):
        return F.size(F.filter(trends, pred)).cast("bigint")

    # Each one-element list binds a value, so volumes and median are computed once a snapshot.
    ranked = F.transform(
        F.array(trending_volumes(trends)), lambda v: F.struct(v.alias("volumes"), array_median(v).alias("median"))
    )
    halves = F.transform(
        ranked,
        lambda r: F.struct(
            r["median"].alias("median"),
            F.size(F.filter(r["volumes"], lambda v: v >= r["median"])).cast("bigint").alias("top"),
            F.size(r["volumes"]).cast("bigint").alias("all"),
        ),
    )[0]

    def hashtag(t):
        return is_hashtag(t.getField("name"))

    def volume(t):
        return t.getField("tweet_volume")

    counts = {
        "trends": F.size(trends).cast("bigint"),
        "hashtags": count_of(hashtag),
        "emerging": count_of(lambda t: ~hashtag(t) & volume(t).isNull()),
        "top": F.col("halves.top"),
        "low": F.col("halves.all") - F.col("halves.top"),
        "median_volume": F.col("halves.median"),
        "max_volume": F.array_max(F.transform(trends, volume)),
    }
    # Computed under temporary names: `trends` is also the input list.
    staged = snapshots.withColumn("halves", halves).select("place_id", "as_of", *[c.alias(f"_{k}") for k, c in counts.items()])
    return staged.select("place_id", "as_of", *[F.col(f"_{k}").alias(k) for k in counts])


def hourly_category_cube(lake: DataFrame) -> DataFrame:
    """Lake row counts by place, local date, hour and category with every subtotal.

    Rows are first reduced to one per snapshot and category, so the cube's
    sixteen grouping sets expand that reduced set rather than the lake.
    """
    keys = ["place_id", "date", "hour", "category"]
    per_snapshot = (
        lake.where(F.col("category").isin(list(REPORT_CATEGORIES)))
        .groupBy(*keys, "as_of")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_snapshot.cube(*keys).agg(
        F.grouping_id(*keys).cast("int").alias("level"),
        F.sum("rows").alias("rows"),
        F.count_distinct("place_id", "as_of").alias("snapshots"),
    ).select(*keys, "level", "rows", "snapshots")
