"""Learned scores over topic histories.

Every feature is computed from rows whose snapshot time is not later than
the example's own, so scoring never looks ahead. Windows run per place and
topic, per topic and hour, or per topic over hourly totals, so no window
partition holds all rows of a hot topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.config import EMERGING, TOP, TRENDING
from trendlake.plans.workspace import saved

HOUR = 3600 * 1_000_000  # in microseconds, as all spans here
HORIZON = 2 * HOUR
HOLD_OUT = 7 * 24 * HOUR
# Training examples that a group of like ones needs to count as much as the prior score.
PRIOR_STRENGTH = 20.0


def breakout_examples(lake: DataFrame) -> DataFrame:
    """One row per place, snapshot and named emerging topic, with its label and what was known at that time.

    The label is true when the same place lists the topic as top_trending in
    a snapshot within the following two hours.
    """
    last_pos = F.max("pos").over(Window.partitionBy("place_id", "as_of"))
    sightings = saved(
        lake.where(F.col("name").isNotNull())
        .withColumn("last_pos", last_pos)
        .groupBy("place_id", "name", "as_of")
        .agg(
            F.min(F.when(F.col("category") == EMERGING, F.col("pos"))).alias("pos"),
            F.max("last_pos").alias("last_pos"),
            F.max(F.col("category") == TOP).alias("top"),
            F.count_if(F.col("category") == TRENDING).alias("volumes"),
        )
        .withColumns({"at": F.unix_micros("as_of"), "clock_hour": F.date_trunc("hour", "as_of")}),
        "topic-sightings",
    )
    # Earlier sightings with a volume anywhere: whole hours before, then the same hour.
    hourly = sightings.groupBy("name", "clock_hour").agg(F.sum("volumes").alias("volumes"))
    hours_before = Window.partitionBy("name").orderBy("clock_hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.select("name", "clock_hour", F.coalesce(F.sum("volumes").over(hours_before), F.lit(0)).alias("before_hour"))
    in_hour = Window.partitionBy("name", "clock_hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    here = Window.partitionBy("place_id", "name").orderBy("at")
    earlier = here.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sightings.withColumns(
            {
                "label": F.coalesce(F.max("top").over(here.rangeBetween(1, HORIZON)), F.lit(False)),
                "prior_here": F.count(F.lit(1)).over(earlier),
                "within_hour": F.coalesce(F.sum("volumes").over(in_hour), F.lit(0)),
            }
        )
        .where("pos IS NOT NULL")
        .join(hourly, ["name", "clock_hour"])
        .select(
            "place_id",
            "as_of",
            "name",
            "label",
            "at",
            F.log1p("prior_here").alias("log_prior_here"),
            F.log1p(F.col("before_hour") + F.col("within_hour")).alias("log_prior_volume_anywhere"),
            (F.col("pos") / F.greatest("last_pos", F.lit(1))).alias("pos_share"),
        )
    )


def breakout_scores(lake: DataFrame) -> DataFrame:
    """Score the last seven days' emerging sightings by their chance of reaching the top half in two hours.

    Examples alike in their features form a group. The score is the share of the
    group's training examples that broke out, drawn towards a prior that rises with
    past sightings; the fewer examples a group has, the more its prior counts. Only
    examples whose two hours end before the last seven days begin are trained on.
    """
    alike = {
        "here": F.floor("log_prior_here"),
        "anywhere": F.floor("log_prior_volume_anywhere"),
        "place_in_list": F.floor(4 * F.col("pos_share")),
    }
    data = saved(breakout_examples(lake).withColumns(alike), "breakout-examples")
    newest = data.agg(F.max("at")).first()[0] or 0
    groups = saved(
        data.where(F.col("at") + HORIZON < newest - HOLD_OUT)
        .groupBy(*alike)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("label").alias("broke_out")),
        "breakout-groups",
    )
    total = groups.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("broke_out"), F.lit(0))).first()
    usual = (total[1] + 1) / (total[0] + 2)
    signal = F.col("log_prior_here") + F.col("log_prior_volume_anywhere") + 0.1 * (1 - F.col("pos_share"))
    prior = F.least(F.lit(1.0), 2 * usual * signal / (1 + signal))
    n, broke_out = F.coalesce("n", F.lit(0)), F.coalesce("broke_out", F.lit(0))
    return (
        data.where(F.col("at") >= newest - HOLD_OUT)
        .join(groups, list(alike), "left")
        .select("place_id", "as_of", "name", "label", ((broke_out + PRIOR_STRENGTH * prior) / (n + PRIOR_STRENGTH)).alias("score"))
    )


# Volume forecast -----------------------------------------------------------------------------

LEAD = HOUR
MATCH = HOUR // 4
DAMPING = (0.0, 0.25, 0.5, 1.0)


def volume_history(lake: DataFrame) -> DataFrame:
    """Per place, snapshot and named trending topic: its volume and the one in its previous sighting."""
    rows = (
        lake.where((F.col("category") == TRENDING) & F.col("name").isNotNull())
        .groupBy("place_id", "name", "as_of")
        .agg(F.max("tweet_volume").alias("tweet_volume"))
    )
    order = Window.partitionBy("place_id", "name").orderBy("as_of")
    return rows.select(
        "place_id",
        "name",
        "as_of",
        "tweet_volume",
        F.lag("tweet_volume").over(order).alias("prev_volume"),
        F.lag("as_of").over(order).alias("prev_as_of"),
    )


def with_outcome(history: DataFrame) -> DataFrame:
    """Add the volume seen about an hour later at the same place: the sighting nearest to one hour ahead."""
    at = F.unix_micros("as_of")
    ahead = Window.partitionBy("place_id", "name").orderBy(at).rangeBetween(LEAD - MATCH, LEAD + MATCH)
    later = F.collect_list(F.struct(at.alias("at"), F.col("tweet_volume").alias("volume"))).over(ahead)
    nearest = F.array_min(
        F.transform("later", lambda x: F.struct(F.abs(x["at"] - at - LEAD).alias("gap"), x["at"].alias("at"), x["volume"].alias("volume")))
    )
    return history.withColumn("later", later).withColumn("actual_volume", nearest["volume"]).drop("later")


def _forecast(damping: float) -> F.Column:
    minutes = (F.unix_micros("as_of") - F.unix_micros("prev_as_of")) / 60_000_000.0
    rate = (F.log(F.col("tweet_volume").cast("double")) - F.log(F.col("prev_volume").cast("double"))) / minutes
    trend = F.col("tweet_volume") * F.exp(F.lit(damping) * rate * F.lit(LEAD / 60_000_000.0))
    usable = F.col("prev_volume").isNotNull() & (F.col("prev_volume") > 0) & (F.col("tweet_volume") > 0)
    return F.when(usable, trend).otherwise(F.col("tweet_volume").cast("double"))


def _log_error(forecast: F.Column) -> F.Column:
    return F.abs(F.log(forecast) - F.log(F.col("actual_volume").cast("double")))


def forecast_errors(outcomes: DataFrame) -> DataFrame:
    """Mean absolute log error of every damping choice, one row of columns `e0`, `e1`, ..."""
    known = outcomes.where(F.col("actual_volume").isNotNull() & (F.col("actual_volume") > 0) & (F.col("tweet_volume") > 0))
    return known.agg(*[F.avg(_log_error(_forecast(d))).alias(f"e{i}") for i, d in enumerate(DAMPING)])


def volume_forecast(lake: DataFrame) -> tuple[DataFrame, float]:
    """Forecast each trending topic's volume one hour after each sighting at a place.

    The forecast extends the growth since the topic's previous sighting at
    that place, damped by a factor learned on the earlier 70% of the span
    (0 is plain persistence). Returns the forecasts and the chosen factor.
    """
    outcomes = saved(with_outcome(volume_history(lake)), "volume-outcomes")
    at = F.unix_micros("as_of")
    span = outcomes.agg(F.min(at).alias("lo"), F.max(at).alias("hi")).first()
    damping = 0.0
    if span["lo"] is not None:
        split = span["lo"] + (span["hi"] - span["lo"]) * 0.7
        errors = forecast_errors(outcomes.where(at < F.lit(split))).first()
        scored = [(errors[f"e{i}"], d) for i, d in enumerate(DAMPING) if errors[f"e{i}"] is not None]
        if scored:
            damping = min(scored)[1]
    result = outcomes.select(
        "place_id",
        "as_of",
        "name",
        "tweet_volume",
        F.timestamp_micros(at + LEAD).alias("forecast_at"),
        F.round(_forecast(damping)).cast("bigint").alias("forecast_volume"),
        "actual_volume",
    )
    return result, damping
