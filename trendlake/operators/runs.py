"""Audits of scheduled collector runs against what they landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.config import DEFAULT, LakeConfig
from trendlake.functions.time import to_local
from trendlake.operators.history import clock_of


def _seconds(end: Column, start: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000.0


def run_sla(runs: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per collector and local day of the slot: how runs ended and how many overran the interval."""
    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    budget = config.cadence_minutes * 60.0
    return (
        runs.withColumn("date", F.to_date(to_local(F.col("scheduled_at"), config.tz)))
        .groupBy("collector", "date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            count_if(F.col("state") == "Completed").alias("completed"),
            count_if(F.col("state") == "Failed").alias("failed"),
            count_if(F.col("state") == "Crashed").alias("crashed"),
            count_if(F.col("state") == "Cancelled").alias("cancelled"),
            count_if(F.col("report_exit_code") != 0).alias("report_failures"),
            count_if(_seconds(F.col("started_at"), F.col("scheduled_at")) > 60.0).alias("late_starts"),
            count_if(_seconds(F.col("ended_at"), F.col("scheduled_at")) > budget).alias("over_budget"),
            F.max(_seconds(F.col("ended_at"), F.col("started_at"))).alias("max_seconds"),
        )
    )


def landed_per_run(responses: DataFrame, valid_flag: Column) -> DataFrame:
    """Per run id: rows landed, distinct responses, valid distinct responses and distinct places."""
    return (
        responses.where(F.col("run_id").isNotNull())
        .withColumn("is_valid", valid_flag)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_distinct("response_id").alias("distinct_responses"),
            F.count_distinct(F.when(F.col("is_valid"), F.col("response_id"))).alias("valid"),
            F.count_distinct("place_id").alias("places"),
        )
    )


def reconcile(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Every scheduled run beside what it landed; runs that landed nothing show zeros."""
    counts = ["responses", "distinct_responses", "valid", "places"]
    return (
        runs.select("run_id", "collector", "state")
        .join(landed, "run_id", "left")
        .fillna(0, subset=counts)
        .select("run_id", "collector", "state", *counts)
    )


def missed_polls(runs: DataFrame, responses: DataFrame, valid_flag: Column, country: Column) -> DataFrame:
    """Runs that landed no valid snapshot of the country."""
    of_country = responses.where(F.col("run_id").isNotNull() & (F.col("place_id") == country))
    per_run = of_country.withColumn("is_valid", valid_flag).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max(F.col("is_valid").cast("int")).alias("any_valid"),
    )
    return (
        runs.join(per_run, "run_id", "left")
        .where(F.coalesce(F.col("any_valid"), F.lit(0)) == 0)
        .select("run_id", "collector", "scheduled_at", "state", F.coalesce(F.col("responses"), F.lit(0)).alias("responses"))
    )


def orphans(responses: DataFrame, runs: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct responses with no run, an unknown run or an unknown place, first reason first."""
    distinct = responses.select("response_id", "run_id", "place_id").dropDuplicates(["response_id"])
    known_runs = runs.select("run_id", F.lit(True).alias("run_known"))
    known_places = places.select("place_id", F.lit(True).alias("place_known"))
    flagged = distinct.join(known_runs, "run_id", "left").join(known_places, "place_id", "left")
    issue = (
        F.when(F.col("run_id").isNull(), "no_run")
        .when(F.col("run_known").isNull(), "unknown_run")
        .when(F.col("place_known").isNull(), "unknown_place")
    )
    return flagged.select("response_id", "run_id", "place_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def releases(runs: DataFrame, history: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """For each scheduled clock, which clock's reports readers see, how old these are and how many rows they have.

    A clock is published when a run scheduled in it ended its report step with code 0. Until
    the next one, readers stay on it. There is one row a clock, so ordering them all in one task grows with time alone.
    """
    clocks = runs.groupBy(clock_of(F.col("scheduled_at"), config).alias("clock")).agg(
        F.coalesce(F.max(F.col("report_exit_code") == 0), F.lit(False)).alias("published")
    )
    shown = F.last(F.when(F.col("published"), F.col("clock")), ignorenulls=True).over(Window.orderBy("clock"))
    sizes = history.groupBy(F.col("clock").alias("shown_clock")).agg(F.count(F.lit(1)).alias("rows"))
    age = (F.col("clock") - F.col("shown_clock")).cast("interval minute").cast("long")
    return clocks.withColumn("shown_clock", shown).join(sizes, "shown_clock", "left").select(
        "clock", "published", "shown_clock", age.alias("stale_minutes"), F.coalesce("rows", F.lit(0)).alias("shown_rows")
    )
