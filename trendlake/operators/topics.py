"""Topic analytics over the whole history of observations.

All functions take observations (`place_id`, `as_of`, `pos`, `name`,
`tweet_volume`, optionally stamped with local `date` and `hour`) and compare
names exactly. A place's snapshots are ordered by `as_of`; each place has at
most one snapshot per minute, so per-place windows stay bounded by time, not
by the number of collectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.config import DEFAULT, EMERGING, HASHTAGS, LOW, TOP, TRENDING, LakeConfig
from trendlake.functions.durations import to_hours
from trendlake.functions.names import is_hashtag
from trendlake.operators.classify import categorize, observations


def number_snapshots(snapshots: DataFrame) -> DataFrame:
    """Number each place's snapshots 1, 2, ... in order of `as_of`, in column `seq`.

    Takes one row per snapshot (its list still unexploded), so the numbering
    and the observations come from a single scan and parse.
    """
    order = Window.partitionBy("place_id").orderBy("as_of")
    return snapshots.withColumn("seq", F.row_number().over(order))


def named_sightings(obs: DataFrame) -> DataFrame:
    """One row per place, snapshot and non-null name: greatest volume and smallest position."""
    return (
        obs.where(F.col("name").isNotNull())
        .groupBy("place_id", "as_of", "seq", "name")
        .agg(F.max("tweet_volume").alias("tweet_volume"), F.min("pos").alias("pos"))
    )


def sessions(obs: DataFrame) -> DataFrame:
    """Maximal runs of a place's consecutive snapshots that all list the name.

    Takes observations numbered by `number_snapshots`. Gaps and islands:
    within a name, consecutive snapshots have sequence numbers that rise with
    the name's own row number, so their difference is constant over a run.
    """
    sightings = named_sightings(obs)
    run = Window.partitionBy("place_id", "name").orderBy("seq")
    islands = sightings.withColumn("island", F.col("seq") - F.row_number().over(run))
    return islands.groupBy("place_id", "name", "island").agg(
        F.min("as_of").alias("session_start"),
        F.max("as_of").alias("session_end"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("tweet_volume").alias("peak_volume"),
    ).drop("island")


def daily_summary(stamped: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per place, local day and name: snapshots, first and last sighting, peak volume and hours."""
    per_snapshot = (
        stamped.where(F.col("name").isNotNull())
        .groupBy("place_id", "date", "name", "as_of")
        .agg(F.max("tweet_volume").alias("tweet_volume"))
    )
    return per_snapshot.groupBy("place_id", "date", "name").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("as_of").alias("first_seen"),
        F.max("as_of").alias("last_seen"),
        F.max("tweet_volume").alias("peak_volume"),
        to_hours(F.count(F.lit(1)), config.cadence_minutes).alias("hours"),
    )


def top_per_day(summary: DataFrame, k: int = 10) -> DataFrame:
    """The `k` names that trended longest per place and day.

    Ties go to the greater peak volume, then the smaller name. A rank filter
    over `row_number` lets Spark keep only the top `k` per group before the
    shuffle.
    """
    order = Window.partitionBy("place_id", "date").orderBy(
        F.col("hours").desc(), F.col("peak_volume").desc_nulls_last(), F.col("name").asc()
    )
    return (
        summary.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("place_id", "date", F.col("rank").cast("int").alias("rank"), "name", "hours", "peak_volume")
    )


def national_spread(stamped: DataFrame, places: DataFrame) -> DataFrame:
    """Per local day and name: how many places listed it and which place listed it first."""
    first = F.min(F.struct("as_of", "place_id"))
    spread = (
        stamped.where(F.col("name").isNotNull())
        .groupBy("date", "name")
        .agg(F.count_distinct("place_id").alias("places"), first.alias("first"))
        .select(
            "date",
            "name",
            "places",
            F.col("first.as_of").alias("first_seen"),
            F.col("first.place_id").alias("first_place_id"),
        )
    )
    names = places.select(F.col("place_id").alias("first_place_id"), F.col("name").alias("first_place_name"))
    return spread.join(names, "first_place_id", "left").select(
        "date", "name", "places", "first_seen", "first_place_id", "first_place_name"
    )


def _with_previous(current: DataFrame, value: str) -> DataFrame:
    """Each (place, snapshot, name) value beside the name's value in the place's previous snapshot."""
    order = Window.partitionBy("place_id", "name").orderBy("seq")
    follows = F.lag("seq").over(order) == F.col("seq") - 1
    return current.withColumn(f"prev_{value}", F.when(follows, F.lag(value).over(order)))


def rising(obs: DataFrame) -> DataFrame:
    """Volume change of each name between a place's consecutive snapshots (numbered observations)."""
    volumes = (
        obs.where(F.col("name").isNotNull() & F.col("tweet_volume").isNotNull())
        .groupBy("place_id", "as_of", "seq", "name")
        .agg(F.max("tweet_volume").alias("tweet_volume"))
    )
    paired = _with_previous(volumes, "tweet_volume").withColumnRenamed("prev_tweet_volume", "prev_volume")
    return paired.select(
        "place_id",
        "as_of",
        "name",
        "tweet_volume",
        "prev_volume",
        (F.col("tweet_volume") - F.col("prev_volume")).alias("change"),
        (F.col("tweet_volume").cast("double") / F.col("prev_volume").cast("double")).alias("ratio"),
    )


def spikes(rising_rows: DataFrame, factor: float = 3.0) -> DataFrame:
    """Rows whose volume is at least `factor` times the previous snapshot's."""
    return rising_rows.where(
        F.col("prev_volume").isNotNull() & (F.col("tweet_volume") >= F.lit(factor) * F.col("prev_volume"))
    )


def rank_movement(obs: DataFrame) -> DataFrame:
    """How far each name moved in the list between a place's consecutive snapshots (numbered observations)."""
    positions = (
        obs.where(F.col("name").isNotNull()).groupBy("place_id", "as_of", "seq", "name").agg(F.min("pos").alias("pos"))
    )
    paired = _with_previous(positions, "pos")
    return paired.select(
        "place_id", "as_of", "name", "pos", "prev_pos", (F.col("prev_pos") - F.col("pos")).alias("moved")
    )


def hashtag_share(stamped: DataFrame) -> DataFrame:
    """Per place and local hour: trends listed, and the shares of hashtags and of trends without volume."""
    hashtag = is_hashtag(F.col("name"))
    emerging = F.col("tweet_volume").isNull() & ~hashtag
    return stamped.groupBy("place_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("trends"),
        (F.sum(hashtag.cast("long")) / F.count(F.lit(1))).alias("hashtag_share"),
        (F.sum(emerging.cast("long")) / F.count(F.lit(1))).alias("emerging_share"),
    )


def town_leaderboard(top: DataFrame, places: DataFrame) -> DataFrame:
    """Each town's longest-trending topic per day, with the town's name."""
    towns = places.where(F.col("place_type.name") == "Town").select(
        "place_id", F.col("name").alias("place_name")
    )
    return (
        top.where(F.col("rank") == 1)
        .join(towns, "place_id")
        .select("place_id", "place_name", "date", "name", "hours", "peak_volume")
    )


def emerging_to_volume(lake: DataFrame) -> DataFrame:
    """Time from a topic's first sighting without volume to its next sighting with one, per place."""
    emerged = F.when(F.col("category") == "emerging_trends", F.col("as_of"))
    first = F.min(emerged).over(Window.partitionBy("place_id", "name"))
    measured = (F.col("category") == "trending") & (F.col("as_of") >= F.col("first_emerging"))
    result = (
        lake.where(F.col("name").isNotNull() & F.col("category").isin("emerging_trends", "trending"))
        .select("place_id", "name", "category", "as_of", first.alias("first_emerging"))
        .where("first_emerging IS NOT NULL")
        .groupBy("place_id", "name", "first_emerging")
        .agg(F.min(F.when(measured, F.col("as_of"))).alias("first_volume"))
    )
    micros = F.unix_micros(F.col("first_volume")) - F.unix_micros(F.col("first_emerging"))
    return result.select(
        "place_id", "name", "first_emerging", "first_volume", F.floor(micros / 60_000_000).cast("bigint").alias("minutes")
    )


# One category per observation, in this order of precedence, for transitions.
PRIMARY_CATEGORIES = ("hashtags", "top_trending", "low_trending", "emerging_trends")
NEW = "new"


def category_transitions(lake_numbered: DataFrame) -> DataFrame:
    """Per place, how often named topics moved from one category to another between consecutive snapshots.

    Takes lake rows carrying the place's snapshot number `seq`. A topic's
    category in a snapshot is the first of hashtags, top_trending,
    low_trending, emerging_trends it holds there; `new` stands for a topic
    absent from the place's previous snapshot.
    """
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(PRIMARY_CATEGORIES))):
        rank = F.when(F.col("category") == name, F.lit(i)).otherwise(rank)
    labels = F.array(*[F.lit(c) for c in PRIMARY_CATEGORIES])
    per_snapshot = (
        lake_numbered.where(F.col("name").isNotNull() & F.col("category").isin(list(PRIMARY_CATEGORIES)))
        .groupBy("place_id", "seq", "name")
        .agg(F.min(rank).alias("rank"))
        .select("place_id", "seq", "name", F.element_at(labels, F.col("rank") + 1).alias("to_category"))
    )
    return (
        _with_previous(per_snapshot, "to_category")
        .withColumn("from_category", F.coalesce("prev_to_category", F.lit(NEW)))
        .groupBy("place_id", "from_category", "to_category")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


# One category of a topic without '#' at a time, in this order of precedence.
STAGES = ("top_trending", "low_trending", "emerging_trends")


def lifecycle(lake: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per place and named topic, the categories it passed through in turn and the hours spent in each.

    A stage is a run of successive sightings in one category; snapshots that do not
    list the topic neither end it nor add time.
    """
    rank = F.array_position(F.array(*[F.lit(c) for c in STAGES]), F.col("category"))
    sightings = (
        lake.where(F.col("name").isNotNull() & F.col("category").isin(list(STAGES)))
        .groupBy("place_id", "name", "as_of")
        .agg(F.min_by("category", rank).alias("category"))
    )
    order = Window.partitionBy("place_id", "name").orderBy("as_of")
    begins = F.coalesce(F.lag("category").over(order) != F.col("category"), F.lit(True)).cast("int")
    return (
        sightings.withColumn("begins", begins)
        .withColumn("stage", F.sum("begins").over(order).cast("int"))
        .groupBy("place_id", "name", "stage")
        .agg(
            F.first("category").alias("category"),
            F.min("as_of").alias("first_seen"),
            F.max("as_of").alias("last_seen"),
            to_hours(F.count(F.lit(1)), config.cadence_minutes).alias("hours"),
        )
    )


def breakthroughs(obs: DataFrame, country: Column, config: LakeConfig = DEFAULT) -> DataFrame:
    """Names that towns listed in an earlier polling slot than the country first did.

    `country` is the country's place id. Rows are first reduced to one per name and
    place, so the window over a name holds a row for each place, however long it trended.
    """
    first_seen = obs.where(F.col("name").isNotNull()).groupBy("name", "place_id").agg(F.min("as_of").alias("as_of"))
    national = F.min(F.when(F.col("place_id") == country, F.col("as_of"))).over(Window.partitionBy("name"))

    def slot(at: Column) -> Column:
        return F.floor(F.unix_seconds(at) / (60 * config.cadence_minutes))

    lead = F.unix_micros("national_at") - F.unix_micros("first.as_of")
    return (
        first_seen.withColumn("national_at", national)
        .where(slot(F.col("as_of")) < slot(F.col("national_at")))
        .groupBy("name", "national_at")
        .agg(F.min(F.struct("as_of", "place_id")).alias("first"), F.count(F.lit(1)).alias("towns"))
        .select(
            "name",
            F.col("first.place_id").alias("first_place_id"),
            F.col("first.as_of").alias("first_seen"),
            "national_at",
            "towns",
            F.floor(lead / 60_000_000).cast("bigint").alias("lead_minutes"),
        )
    )


# Where a name stands under several categories in one snapshot, the first of these counts.
CATEGORY_ORDER = (HASHTAGS, TOP, LOW, EMERGING)


def survival(snapshots: DataFrame) -> DataFrame:
    """Share of trends still listed after each quarter hour, per place and starting category.

    The product-limit estimate over sessions (see `sessions`): a session that reaches its
    place's last snapshot still runs, so it counts as at risk up to its length but never
    as ended. Sessions that begin at the place's first snapshot are left out, as they may
    be older. Takes snapshots numbered by `number_snapshots`. The windows at the end run over
    lengths of sessions, already counted, so they stay small however many topics there are.
    """
    newest = F.lead("as_of").over(Window.partitionBy("place_id").orderBy("as_of")).isNull()
    listed = categorize(observations(snapshots.withColumn("newest", newest), keep=("seq", "newest")))
    order = F.array_position(F.array(*map(F.lit, CATEGORY_ORDER)), F.col("category"))
    sightings = (
        listed.where(F.col("name").isNotNull() & (F.col("category") != TRENDING))
        .groupBy("place_id", "name", "seq", "as_of", "newest")
        .agg(F.min_by("category", order).alias("category"))
    )
    run = Window.partitionBy("place_id", "name").orderBy("seq")
    quarter = F.floor(F.unix_seconds("as_of") / 900)
    lengths = (
        sightings.withColumn("island", F.col("seq") - F.row_number().over(run))
        .groupBy("place_id", "name", "island")
        .agg(
            F.min("seq").alias("first"),
            F.min_by("category", "seq").alias("category"),
            (F.max(quarter) - F.min(quarter) + 1).alias("quarters"),
            F.max("newest").alias("open"),
        )
        .where("first > 1")
        .groupBy("place_id", "category", "quarters")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(~F.col("open")).alias("ended"))
    )
    group = Window.partitionBy("place_id", "category")
    so_far = group.orderBy("quarters").rowsBetween(Window.unboundedPreceding, 0)
    onwards = group.orderBy("quarters").rowsBetween(0, Window.unboundedFollowing)
    return (
        lengths.withColumn("at_risk", F.sum("sessions").over(onwards))
        .withColumn("surviving", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
        .where("ended > 0")
        .select("place_id", "category", "quarters", "at_risk", "ended", "surviving")
    )


def listing_counts(snapshots: DataFrame) -> DataFrame:
    """Per place and name, in how many snapshots the name is listed; the row without a name counts all snapshots."""
    names = F.filter(F.transform("trends", lambda t: t.getField("name")), lambda name: name.isNotNull())
    each = F.array_union(names, F.array(F.lit(None).cast("string")))
    return snapshots.select("place_id", F.explode(each).alias("name")).groupBy("place_id", "name").agg(F.count(F.lit(1)).alias("n"))


def local_topics(counts: DataFrame, k: int = 10) -> DataFrame:
    """The `k` names whose share of a place's snapshots most exceeds their share of all other places' snapshots.

    Takes `listing_counts`, stored, as it is read three times. Scores are rounded to six
    decimals, ties go to the smaller name, and only scores above 0 count.
    """
    of_place = counts.where("name is null").select("place_id", F.col("n").alias("snapshots"))
    # The total over all places comes with the row that has no name.
    of_name = counts.groupBy("name").agg(F.sum("n").alias("everywhere"))
    total = of_name.where("name is null").select(F.col("everywhere").alias("total"))
    others = F.col("total") - F.col("snapshots")
    elsewhere = F.when(others > 0, (F.col("everywhere") - F.col("n")) / others).otherwise(F.lit(0.0))
    order = Window.partitionBy("place_id").orderBy(F.col("score").desc(), "name")
    return (
        counts.join(of_name, "name")
        .join(of_place.withColumn("total", total.scalar()), "place_id")
        .select("place_id", "name", (F.col("n") / F.col("snapshots")).alias("here"), elsewhere.alias("elsewhere"))
        .withColumn("score", F.round(F.col("here") - F.col("elsewhere"), 6))
        .where("score > 0")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("place_id", "rank", "name", "here", "elsewhere", "score")
    )
