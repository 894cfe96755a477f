"""Ingest: landed responses to categorized lake rows, and their write to the lake."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.config import DEFAULT, LakeConfig
from trendlake.functions.time import local_instant, to_local
from trendlake.operators.classify import categorize, observations
from trendlake.operators.snapshots import choose_counted, counted_snapshots, stamp, valid_responses
from trendlake.plans.workspace import saved
from trendlake.sources.lake import is_hour_batch, lake_exists, read_lake, replace_hours
from trendlake.sources.responses import quarantine
from trendlake.streaming import stores


def lake_rows(
    responses: DataFrame,
    config: LakeConfig = DEFAULT,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Categorized lake rows of every counted snapshot, stamped with local time.

    Plan: one scan and JSON parse of the bodies, one shuffle to choose the
    counted response of each place and minute (partially aggregated), then
    narrow operators only: the median comes from each snapshot's own list.
    `since` and `until` bound the local time of `as_of` to [since, until) on
    whole minutes, before the shuffle, for jobs that need only a span.
    """
    snapshots = counted_snapshots(responses, within=_span(since, until, config))
    obs = observations(snapshots)
    return categorize(stamp(obs, config)).select(*schemas.LAKE_COLUMNS)


def _span(since, until, config):
    if since is None and until is None:
        return None
    # Whole minutes, so that every response of a snapshot is on the same side.
    if since is not None:
        since = since.replace(second=0, microsecond=0)
    if until is not None and (until.second or until.microsecond):
        until = until.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)

    def within(as_of):
        cond = F.lit(True)
        if since is not None:
            cond = cond & (as_of >= local_instant(since, config.tz))
        if until is not None:
            cond = cond & (as_of < local_instant(until, config.tz))
        return cond

    return within


def write_quarantine(responses: DataFrame, root: str, batch: str) -> None:
    """Store the responses the ingest skips, with their reasons, as batch `batch` of a quarantine table."""
    rows = quarantine(responses).withColumn("batch", F.lit(str(batch)))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(root)
    )


def touched_hours(valid: DataFrame, config: LakeConfig = DEFAULT) -> list[tuple[dt.date, int]]:
    """Local (date, hour) slots of the valid responses' snapshots: one for each hour that they reach."""
    local = to_local(F.col("as_of"), config.tz)
    found = valid.select(F.to_date(local).alias("d"), F.hour(local).alias("h")).distinct()
    return sorted((r["d"], r["h"]) for r in found.collect())


def add_responses(
    valid: DataFrame, store: str, lake_root: str, run: int, config: LakeConfig = DEFAULT
) -> list[tuple[dt.date, int]]:
    """Store a run's valid responses and rebuild every lake hour they touch from all that is stored for it.

    So the copy of a snapshot that landed last counts, whichever run brought it, and the
    other snapshots of the hour stay, also those of which no response is stored because
    another job wrote them. Returns the hours rebuilt.
    """
    stores.store_candidates(valid, store, run, config)
    hours = touched_hours(valid, config)
    if hours:
        landed = stores.read_store(valid.sparkSession, store, stores.CANDIDATES)
        counted = choose_counted(landed.where(stores.slots_filter(hours)))
        rows = categorize(stamp(observations(counted), config)).select(*schemas.LAKE_COLUMNS)
        if lake_exists(valid.sparkSession, lake_root):
            merge_snapshots(rows, stamp(counted, config), lake_root, hours)
        else:
            replace_hours(rows, lake_root, hours)
    return hours


def merge_snapshots(rows: DataFrame, counted: DataFrame, lake_root: str, hours: list[tuple[dt.date, int]]) -> None:
    """Replace the snapshots that `counted` covers by `rows` and keep all others of the hours.

    Where a date has rows in batches that are not hours, of another job or of a compacted day,
    these are dealt to hours too. Should a run break off in between, rows are
    found in both places, and the next run for the date keeps one of them.
    """
    lake = read_lake(rows.sparkSession, lake_root, with_batch=True)
    others = lake.where(F.col("date").isin(sorted({day for day, _ in hours})) & ~is_hour_batch())
    moved = others.select(F.col("date").cast("string"), "batch_id", "date", "hour").distinct().collect()
    every = sorted({*hours, *((r[2], r[3]) for r in moved)})
    snapshot = ["place_id", "date", "hour", "minute"]
    kept = (
        lake.where(stores.slots_filter(every))
        .select(*schemas.LAKE_COLUMNS)
        .join(counted.select(*snapshot).distinct(), snapshot, "left_anti")
        .dropDuplicates([*snapshot, "category", "pos"])
    )
    # Written apart first, as its partitions are about to be replaced.
    kept = saved(kept.select(*schemas.LAKE_COLUMNS), "kept-snapshots")
    replace_hours(rows.unionByName(kept), lake_root, every, {(r[0], r[1]) for r in moved})


def responses_store(lake_root: str) -> str:
    """The hidden folder beside a lake's partitions that keeps all valid responses."""
    return f"{lake_root.rstrip('/')}/_responses"


def lake_with_responses(spark: SparkSession, lake_root: str) -> DataFrame:
    """All rows of a lake written by `ingest`, each with the id and landing time of the response it came from."""
    counted = choose_counted(stores.read_store(spark, responses_store(lake_root), stores.CANDIDATES))
    origin = counted.select("place_id", "as_of", "response_id", "landed_at")
    return read_lake(spark, lake_root).join(origin, ["place_id", "as_of"]).select(*schemas.LAKE_COLUMNS, "response_id", "landed_at")


def ingest(
    spark: SparkSession,
    responses: DataFrame,
    lake_root: str,
    batch_id: str | None = None,
    config: LakeConfig = DEFAULT,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Add one run's responses to the lake and return the whole lake as read back.

    A run may hold one poll, part of an hour or late rows of earlier days: valid
    responses are kept in the hidden folder `_responses` of the lake and every hour
    touched is rebuilt from them, so the lake is the same however the responses are
    split into runs, in whatever order, and repeated runs change nothing. With
    `quarantine_root`, skipped responses are stored there under `batch_id` (or `all`).
    """
    valid = valid_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The run's name follows from its responses, so a repeated run rewrites its own part of the store.
        one = F.xxhash64("response_id", "landed_at")
        run = valid.agg(F.xxhash64(F.count(one), F.min(one), F.max(one), F.bit_xor(one)).alias("run")).first()["run"]
        add_responses(valid, responses_store(lake_root), lake_root, run, config)
    finally:
        valid.unpersist()
    if quarantine_root is not None:
        write_quarantine(responses, quarantine_root, batch_id or "all")
    return read_lake(spark, lake_root)
