"""The report tables as they stood at every quarter hour, and the durations that were wrong then.

A report computed at a clock knows what has landed until the quarter hour after it ends.
So a response is what its snapshot consists of from the quarter in which it lands
until a later copy lands. A report reads today's current and previous clock hour, so each
such span touches at most eight clocks. All clocks are computed together: rows are
categorized for each clock hour that reads them, grouped, and only then repeated for its
clocks. No clock's rows depend on which others are computed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.config import DEFAULT, REPORT_CATEGORIES, LakeConfig
from trendlake.functions.durations import to_hours
from trendlake.functions.time import to_local
from trendlake.operators.classify import categorize, observations
from trendlake.operators.reports import bernoulli_sample
from trendlake.operators.snapshots import choose_counted, stamp
from trendlake.plans.workspace import saved

Clocks = tuple[dt.datetime, dt.datetime]
REPORTS = "clock timestamp_ntz, report string, place_id long, name string, date date, hour int, tweet_volume long, hours double"


def clock_of(instant: Column, config: LakeConfig = DEFAULT) -> Column:
    """The start of the local poll interval (by default a quarter hour) that holds an instant."""
    return _floored(to_local(instant, config.tz), config.cadence_minutes)


def _floored(local: Column, minutes: int) -> Column:
    into_hour = (F.floor(F.minute(local) / minutes) * minutes).cast("int")
    return F.make_timestamp_ntz(F.year(local), F.month(local), F.dayofmonth(local), F.hour(local), into_hour, F.lit(0))


def clock_span(responses: DataFrame, config: LakeConfig = DEFAULT) -> Clocks | None:
    """The clocks that hold the first and the last landing; None without responses."""
    first, last = responses.agg(clock_of(F.min("landed_at"), config), clock_of(F.max("landed_at"), config)).first()
    return None if first is None else (first, last)


def _slim(valid: DataFrame) -> DataFrame:
    """Only what reports read of each list: names and volumes; positions stay."""
    shown = F.transform("trends", lambda t: F.struct(t["name"].alias("name"), t["tweet_volume"].alias("tweet_volume"), F.lit(None).cast("string").alias("url")))
    return valid.withColumn("trends", shown)


def snapshots_as_known(valid: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per snapshot and clock in which a response for it landed, the one that counts, with `since` and `until`.

    It counts at the clocks from `since` up to but not including `until`, null for the last one.
    All responses of a snapshot are dealt to one task once, for both steps.
    """
    landed = _slim(valid).withColumn("since", clock_of(F.col("landed_at"), config)).repartition("place_id", "minute_start")
    kept = F.max_by(F.struct("as_of", "trends"), F.struct("landed_at", "response_id"))
    versions = landed.groupBy("place_id", "minute_start", "since").agg(kept.alias("s"))
    later = F.lead("since").over(Window.partitionBy("place_id", "minute_start").orderBy("since"))
    return versions.withColumn("until", later).select("place_id", "s.as_of", "s.trends", "since", "until")


def snapshots_as_final(valid: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Each snapshot's response that counts in the end, known from the quarter hour of its poll on."""
    never = F.lit(None).cast("timestamp_ntz")
    return choose_counted(_slim(valid)).select("place_id", "as_of", "trends", clock_of(F.col("as_of"), config).alias("since"), never.alias("until"))


def _dealt(rows: DataFrame, clocks: Clocks) -> DataFrame:
    """Rows dealt by `reading` to about one task for each day of clocks, at least two, which bounds a task however long the span is."""
    return rows.repartition((clocks[1] - clocks[0]).days + 2, "reading")


def rows_at_clocks(known: DataFrame, clocks: Clocks, config: LakeConfig = DEFAULT) -> DataFrame:
    """Rows of the report categories, once for each clock hour that reads them.

    `first` and `last` are the minutes of that hour's first and last clock that do.

    Whole snapshots are dealt by `reading`, the clock hour that reads them, before their
    lists are taken apart, and stamped once for all of a list. Groups that include `reading` need no other shuffle.
    """
    step = F.make_dt_interval(mins=F.lit(config.cadence_minutes))
    hour = F.make_dt_interval(hours=F.lit(1))
    polled = _floored(to_local(F.col("as_of"), config.tz), 60)
    # The hour after the poll's reads it too, unless that is tomorrow's first.
    readings = F.when(F.hour(polled) == 23, F.array(polled)).otherwise(F.array(polled, polled + hour))
    read = known.withColumn("reading", F.explode(readings))
    first = F.greatest("since", "reading", F.lit(clocks[0]).cast("timestamp_ntz"))
    last = F.least(F.col("reading") + hour - step, F.col("until") - step, F.lit(clocks[1]).cast("timestamp_ntz"))
    seen = read.withColumns({"first": first, "last": last}).where("first <= last").drop("since", "until")
    seen = stamp(_dealt(seen, clocks), config).withColumns({"first": F.minute("first"), "last": F.minute("last")})
    lake = categorize(observations(seen, keep=("reading", "first", "last", "date", "hour", "minute")))
    return lake.where(F.col("category").isin(list(REPORT_CATEGORIES)))


def _clocks_of_hour(config: LakeConfig) -> dict[str, tuple[Column, Column]]:
    """For each clock of an hour, by a name of its own: the clock, and whether it reads a row of `rows_at_clocks`."""
    minutes = range(0, 60, config.cadence_minutes)
    return {f"at_{m}": (F.col("reading") + F.make_dt_interval(mins=F.lit(m)), F.lit(m).between(F.col("first"), F.col("last"))) for m in minutes}


def durations(rows: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """reading, clock, report, place_id, name and hours: the four duration reports of every clock.

    A topic's rows are counted for all clocks of an hour at once, so they are not repeated for each.
    """
    clocks = _clocks_of_hour(config)
    by_hour = rows.groupBy("reading", "category", "place_id", "name").agg(*(F.count_if(reads).alias(at) for at, (_, reads) in clocks.items()))
    every = F.inline(F.array(*(F.struct(clock.alias("clock"), F.col(at).alias("n")) for at, (clock, _) in clocks.items())))
    counted = by_hour.select("reading", "category", "place_id", "name", every).where("n > 0")
    return counted.select("reading", "clock", F.concat("category", F.lit("_1hr")).alias("report"), "place_id", "name", to_hours(F.col("n"), config.cadence_minutes).alias("hours"))


def latest(rows: DataFrame, seed: int | None = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """reading, clock, report, place_id, name, date, hour and tweet_volume: the four sampled reports of every clock's newest snapshots.

    Only a clock's newest rows are repeated for it.
    """
    clocks, polls = _clocks_of_hour(config), Window.partitionBy("place_id", "reading", "category")
    newest = {at: reads & (F.col("minute") == F.max(F.when(reads, F.col("minute"))).over(polls)) for at, (_, reads) in clocks.items()}
    now = rows.where(F.hour("reading") == F.col("hour")).withColumns(newest)
    every = F.explode(F.array_compact(F.array(*(F.when(F.col(at), clock) for at, (clock, _) in clocks.items()))))
    shown = bernoulli_sample(now.withColumn("clock", every), seed, config.fractions)
    return shown.groupBy("reading", "clock", F.col("category").alias("report"), "place_id", "name").agg(
        F.max("date").alias("date"), F.max("hour").cast("int").alias("hour"), F.max("tweet_volume").alias("tweet_volume")
    )


def reports_at_clocks(valid: DataFrame, clocks: Clocks, seed: int | None = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """The rows of all eight reports at every clock from the first to the last given, from what had landed by then.

    A row without a report stands for each clock, also where no report has rows. All parts are
    dealt by `reading`, which stays a column, so Spark joins them task by task and a clock's rows leave one task.
    """
    rows = rows_at_clocks(snapshots_as_known(valid, config), clocks, config)
    columns = [field.split()[0] for field in REPORTS.split(", ")]
    first, last = (F.lit(c).cast("timestamp_ntz") for c in clocks)
    every = F.explode(F.sequence(first, last, F.make_dt_interval(mins=F.lit(config.cadence_minutes))))
    marks = valid.sparkSession.range(1).select(every.alias("clock")).withColumn("reading", _floored(F.col("clock"), 60))
    reports = latest(rows, seed, config).unionByName(durations(rows, config), allowMissingColumns=True)
    return reports.unionByName(_dealt(marks, clocks), allowMissingColumns=True).select("reading", *columns)


def corrections(history: DataFrame, valid: DataFrame, clocks: Clocks, config: LakeConfig = DEFAULT) -> DataFrame:
    """Durations of `history` that differ from those that all responses give for the same clock.

    Polls after a clock's quarter hour could not be known and count for neither. A topic missing on one side has 0 hours there.
    Only places and dates with a response that landed after its quarter hour can differ, so only these are compared.
    """
    day = F.to_date(to_local(F.col("as_of"), config.tz))
    late = valid.where(clock_of(F.col("landed_at"), config) != clock_of(F.col("as_of"), config)).select("place_id", day.alias("day")).distinct()
    late = saved(late, "late-places")
    touched = valid.withColumn("day", day).join(late, ["place_id", "day"], "left_semi")
    final = durations(rows_at_clocks(snapshots_as_final(touched, config), clocks, config), config).drop("reading")
    published = history.where("hours is not null").withColumn("day", F.to_date("clock")).join(late, ["place_id", "day"], "left_semi")
    published = published.select("clock", "report", "place_id", "name", F.col("hours").alias("published_hours"))
    both = published.unionByName(final.withColumnRenamed("hours", "final_hours"), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
    return (
        both.groupBy("clock", "report", "place_id", "name")
        .agg(total("published_hours"), total("final_hours"))
        .where("published_hours != final_hours")
    )
