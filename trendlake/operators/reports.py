"""The eight report tables and their building blocks.

Durations (`<category>_1hr`) count a topic's rows in the current and the
previous local clock hour of today; each row stands for one 15-minute poll,
so a topic listed in every poll of both hours shows 2.0. Latest reports take
the newest snapshot of the current hour per place and category, keep a
reproducible sample of its rows and collapse them to one row per topic.
The report clock `now` is a local wall-clock date-time.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.config import DEFAULT, EMERGING, LOW, REPORT_CATEGORIES, TOP, LakeConfig
from trendlake.functions.durations import to_hours
from trendlake.functions.sampling import keep_below, sample_bucket
from trendlake.functions.time import as_local_datetime, local_instant

DURATION_REPORTS = {f"{c}_1hr": c for c in REPORT_CATEGORIES}
LATEST_REPORTS = {c: c for c in REPORT_CATEGORIES}
REPORT_NAMES = tuple(LATEST_REPORTS) + tuple(DURATION_REPORTS)


def _clock(now) -> tuple[dt.date, int]:
    local = as_local_datetime(now)
    return local.date(), local.hour


def recent_hours(lake: DataFrame, now, cross_midnight: bool = False) -> DataFrame:
    """Rows of today's current and previous local clock hour.

    At hour 0 the previous hour would be yesterday's 23, which is only kept
    with `cross_midnight`; by default the window starts afresh at midnight.
    Both filters are literals on a partition column and a stored column, so
    they reach the Parquet scan.
    """
    day, hour = _clock(now)
    today = (F.col("date") == F.lit(day)) & F.col("hour").isin(sorted({hour, max(hour - 1, 0)}))
    if cross_midnight and hour == 0:
        yesterday = (F.col("date") == F.lit(day - dt.timedelta(days=1))) & (F.col("hour") == 23)
        today = today | yesterday
    return lake.where(today)


def current_hour(lake: DataFrame, now) -> DataFrame:
    """Rows of the current local clock hour of today."""
    day, hour = _clock(now)
    return lake.where((F.col("date") == F.lit(day)) & (F.col("hour") == hour))


def latest_minute(lake: DataFrame, now) -> DataFrame:
    """Greatest minute of the current hour per place and category."""
    return (
        current_hour(lake, now)
        .groupBy("place_id", "category")
        .agg(F.max("minute").cast("int").alias("latest_minute"))
    )


def latest_snapshot(lake: DataFrame, now) -> DataFrame:
    """Current-hour rows at the greatest minute of their place and category.

    Each category is judged alone, so a category missing from the newest poll
    shows an older poll of the hour. The greatest minutes are a small
    aggregate; the semi-join lets adaptive execution broadcast it when its
    measured size allows and shuffle otherwise.
    """
    rows = current_hour(lake, now)
    newest = latest_minute(lake, now).withColumnRenamed("latest_minute", "minute")
    return rows.join(newest, ["place_id", "category", "minute"], "left_semi").select(*rows.columns)


def fraction_of(category: Column, fractions: Mapping[str, float], default: float = 0.7) -> Column:
    """Bucket threshold of each row's category."""
    threshold = F.lit(keep_below(default))
    for name, fraction in fractions.items():
        threshold = F.when(category == name, F.lit(keep_below(fraction))).otherwise(threshold)
    return threshold


def bernoulli_sample(lake: DataFrame, seed: int | None = 42, fractions: Mapping[str, float] | None = None) -> DataFrame:
    """Keep each row independently with its category's fraction.

    With a seed the choice is reproducible under any partitioning; with
    `seed=None` it is random on every run, through `sampleBy`.
    """
    fractions = DEFAULT.fractions if fractions is None else fractions
    if seed is None:
        categories = [r[0] for r in lake.select("category").distinct().collect()]
        return lake.sampleBy("category", {c: fractions.get(c, 0.7) for c in categories if c is not None})
    bucket = sample_bucket(seed, F.col("place_id"), F.col("date"), F.col("hour"), F.col("minute"), F.col("pos"))
    return lake.where(bucket < fraction_of(F.col("category"), fractions))


def appearances(window_rows: DataFrame) -> DataFrame:
    """Rows per place, category and name; repeats in a snapshot count each time."""
    return window_rows.groupBy("place_id", "category", "name").agg(F.count(F.lit(1)).alias("count"))


def appearance_count(lake: DataFrame, now, cross_midnight: bool = False) -> DataFrame:
    """Counts of the two-hour report window."""
    return appearances(recent_hours(lake, now, cross_midnight))


def per_name(latest_rows: DataFrame) -> DataFrame:
    """One row per place, category and name: the snapshot's date and hour and the greatest volume."""
    return latest_rows.groupBy("place_id", "category", "name").agg(
        F.max("date").alias("date"),
        F.max("hour").cast("int").alias("hour"),
        F.max("tweet_volume").alias("tweet_volume"),
    )


def sort_by_count(counts: DataFrame, categories=(TOP, LOW)) -> DataFrame:
    """Counts of the top and low categories ranked by count, largest first, then name."""
    order = Window.partitionBy("category", "place_id").orderBy(
        F.col("count").desc(), F.col("name").asc_nulls_first()
    )
    return (
        counts.where(F.col("category").isin(list(categories)))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("place_id", "category", "rank", "name", "count")
    )


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not present are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def count_to_hours(counts: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Replace `count` by `hour`, the time it stands for at the poll cadence.

    The column keeps the name `hour` although it holds a duration, as the
    published duration tables do.
    """
    return rename(counts.withColumn("count", to_hours(F.col("count"), config.cadence_minutes)), {"count": "hour"})


def duration(lake: DataFrame, now, category: str, cross_midnight: bool = False, config: LakeConfig = DEFAULT) -> DataFrame:
    """Hours each topic of `category` trended over the current and previous clock hour, per place."""
    rows = recent_hours(lake.where(F.col("category") == category), now, cross_midnight)
    counts = rows.groupBy("place_id", "name").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("place_id", "name", to_hours(F.col("count"), config.cadence_minutes).alias("hour"))


def latest(
    lake: DataFrame,
    now,
    category: str,
    fraction: float | None = None,
    seed: int | None = 42,
    config: LakeConfig = DEFAULT,
    sample: bool = True,
) -> DataFrame:
    """A sample of each place's newest snapshot of `category` in the current hour, one row per topic.

    `seed=None` samples at random on each run; `sample=False` keeps every row.
    """
    rows = latest_snapshot(lake.where(F.col("category") == category), now)
    if sample:
        fraction = config.fractions.get(category, 0.7) if fraction is None else fraction
        rows = bernoulli_sample(rows, seed, {category: fraction})
    return per_name(rows).select("place_id", "name", "date", "hour", "tweet_volume")


def dashboard(lake: DataFrame, places: DataFrame, now, config: LakeConfig = DEFAULT) -> DataFrame:
    """What trends where and for how long: each topic of the two-hour window, by place and category.

    `on_now` tells whether the newest snapshot of the place and category lists the
    topic, and `tweet_volume` is its greatest volume there. Nothing is sampled. Places
    missing from the catalog keep their rows, without a name.
    """
    rows = recent_hours(lake.where(F.col("category").isin(list(REPORT_CATEGORIES))), now)
    _, hour = _clock(now)
    newest = latest_minute(rows, now)
    on_now = F.coalesce((F.col("hour") == hour) & (F.col("minute") == F.col("latest_minute")), F.lit(False))
    topics = (
        rows.join(newest, ["place_id", "category"], "left")
        .withColumn("on_now", on_now)
        .groupBy("place_id", "category", "name")
        .agg(
            to_hours(F.count(F.lit(1)), config.cadence_minutes).alias("hours"),
            F.max("on_now").alias("on_now"),
            F.max(F.when(F.col("on_now"), F.col("tweet_volume"))).alias("tweet_volume"),
        )
    )
    names = places.groupBy("place_id").agg(F.min("name").alias("place"))
    return topics.join(names, "place_id", "left").select(
        "place_id", "place", "category", "name", "hours", "on_now", "tweet_volume"
    )


def all_reports(lake: DataFrame, now, seed: int | None = 42, config: LakeConfig = DEFAULT) -> dict[str, DataFrame]:
    """The eight report tables by name."""
    reports = {name: latest(lake, now, c, seed=seed, config=config) for name, c in LATEST_REPORTS.items()}
    reports.update({name: duration(lake, now, c, config=config) for name, c in DURATION_REPORTS.items()})
    return reports


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """All reports in one frame; `hours` holds durations, the other columns the latest reports."""
    parts = []
    for name, df in reports.items():
        if name in DURATION_REPORTS:
            part = df.select(
                F.lit(name).alias("report"),
                "place_id",
                "name",
                F.lit(None).cast("date").alias("date"),
                F.lit(None).cast("int").alias("hour"),
                F.lit(None).cast("bigint").alias("tweet_volume"),
                F.col("hour").alias("hours"),
            )
        else:
            part = df.select(
                F.lit(name).alias("report"),
                "place_id",
                "name",
                "date",
                "hour",
                "tweet_volume",
                F.lit(None).cast("double").alias("hours"),
            )
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _local_span(lake: DataFrame, now, minutes: int, config: LakeConfig) -> DataFrame:
    """Rows whose `as_of` lies in (now - minutes, now] of local time, pruned to the dates it spans."""
    end = as_local_datetime(now)
    start = end - dt.timedelta(minutes=minutes)
    return lake.where(
        F.col("date").between(F.lit(start.date()), F.lit(end.date()))
        & (F.col("as_of") > local_instant(start, config.tz))
        & (F.col("as_of") <= local_instant(end, config.tz))
    )


def top_by_volume(lake: DataFrame, now, hours: int = 2, config: LakeConfig = DEFAULT) -> DataFrame:
    """Top-half topics of the last `hours`, per place, with their greatest volume and snapshot count."""
    rows = _local_span(lake.where(F.col("category") == TOP), now, 60 * hours, config)
    return rows.groupBy("place_id", "name").agg(
        F.max("tweet_volume").alias("tweet_volume"), F.count_distinct("as_of").alias("snapshots")
    )


def emerging_since(lake: DataFrame, now, minutes: int = 60, config: LakeConfig = DEFAULT) -> DataFrame:
    """Emerging topics of the last `minutes`, per place, with their first sighting in that span."""
    rows = _local_span(lake.where(F.col("category") == EMERGING), now, minutes, config)
    return rows.groupBy("place_id", "name").agg(
        F.min("as_of").alias("first_seen"), F.count_distinct("as_of").alias("snapshots")
    )

