"""From landed responses to counted snapshots and their observations.

A snapshot is one poll of one place. Several landed responses can hold the
same poll: an append retried after a timeout, a task retry under a new
response id, or the same country poll landed by every collector. Valid
responses that share a place and a local minute are one snapshot, and only
the one that landed last (then the greatest response id) counts.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.config import DEFAULT, LakeConfig
from trendlake.functions.time import local_parts, parse_utc
from trendlake.sources.responses import trend_count, valid_only


def valid_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body holds a usable snapshot, with `as_of`, `trends` and `minute_start`."""
    return valid_only(responses).withColumn("minute_start", F.date_trunc("minute", F.col("as_of")))


def counted_snapshots(responses: DataFrame, within: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per place and minute of `as_of`: the response that counts for that snapshot.

    `max_by` is a declarative aggregate, so copies are merged map-side before
    the shuffle; a place polled by every collector never lands whole in one
    task. Columns: place_id, minute_start, response_id, as_of, landed_at,
    trends. `within` optionally maps an instant column to a condition that
    selects whole minutes of `as_of`. It is first applied to the `as_of`
    text read alone (`get_json_object`, which skips building the trends), so
    bodies outside the span are never fully parsed, and then exactly to the
    parsed `as_of`, before the shuffle.
    """
    if within is not None:
        responses = responses.where(F.coalesce(within(parse_utc(F.get_json_object("body", "$[0].as_of"))), F.lit(False)))
    valid = valid_responses(responses)
    if within is not None:
        valid = valid.where(within(F.col("as_of")))
    return choose_counted(valid)


def choose_counted(valid: DataFrame) -> DataFrame:
    """Among valid responses, the one that counts per place and minute: latest landing, then greatest id."""
    kept = F.max_by(
        F.struct("response_id", "as_of", "landed_at", "trends"),
        F.struct("landed_at", "response_id"),
    )
    return (
        valid.groupBy("place_id", "minute_start")
        .agg(kept.alias("s"))
        .select("place_id", "minute_start", "s.response_id", "s.as_of", "s.landed_at", "s.trends")
    )


def snapshot_index(responses: DataFrame) -> DataFrame:
    """Counted snapshots without their trends, with the length of the list."""
    return counted_snapshots(responses).select(
        "place_id",
        "minute_start",
        "response_id",
        "as_of",
        "landed_at",
        trend_count(F.col("trends")).alias("trend_count"),
    )


def flatten(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each snapshot's trends list, with its position from 0.

    Elements are never merged: a name listed twice gives two rows. A missing
    volume is null.
    """
    return snapshots.select(
        "place_id", "as_of", *keep, F.posexplode("trends").alias("pos", "t")
    ).select(
        "place_id",
        "as_of",
        F.col("pos").cast("bigint").alias("pos"),
        F.col("t.name").alias("name"),
        F.col("t.tweet_volume").alias("tweet_volume"),
        F.col("t.url").alias("url"),
        *keep,
    )


def stamp(df: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Add local `date`, `hour` and `minute` of each row's `as_of`, not rounded to the cadence."""
    return df.withColumns(local_parts(F.col("as_of"), config.tz))
