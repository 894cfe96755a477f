"""Named jobs over one deployment's landed tables.

Each job takes a Spark session and the folder that holds the landed tables
(`trend_responses`, `trend_places`, `flow_runs`, `old_lake`, one Parquet file
each) and returns a DataFrame. Report jobs use the report clock of
`last_request_clock` unless `now` is given, and the sample seed 42.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.config import DEFAULT, EMERGING, HASHTAGS, LOW, REPORT_CATEGORIES, TOP, LakeConfig
from trendlake.functions.names import is_hashtag
from trendlake.functions.paths import snapshot_path as path_of
from trendlake.functions.time import as_local_datetime, local_instant, to_local
from trendlake.operators import audits, classify, graph, history, models, reports, sketches, snapshots, topic_state, topics
from trendlake.operators import runs as runs_ops
from trendlake.plans import archive, retention, tables, versions, workspace
from trendlake.plans.compaction import compact, is_closed
from trendlake.plans.history import read_history, store_history
from trendlake.plans.ingest import ingest, lake_rows, lake_with_responses, write_quarantine
from trendlake.plans.refresh import DASHBOARD, refresh
from trendlake.sources import legacy
from trendlake.sources import responses as payloads
from trendlake.sources.lake import drop_index, read_day, read_lake, write_lake
from trendlake.sources.warehouse import publish, read_published
from trendlake.streaming import alerts, state
from trendlake.streaming import ingest as stream_tables
from trendlake.streaming.ingest import StreamLayout, ingest_until_drained
from trendlake.streaming.source import landed_table, run_to_end

OBSERVATION = ["place_id", "as_of", "pos", "name", "tweet_volume"]
LEGACY_BATCH = "legacy"
QUARANTINE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def _clock(spark: SparkSession, table_dir: str, now, config: LakeConfig) -> dt.datetime:
    if now is not None:
        return as_local_datetime(now)
    return tables.last_request_clock(tables.responses(spark, table_dir), config)


def _lake(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT, since=None, until=None) -> DataFrame:
    return lake_rows(tables.responses(spark, table_dir), config, since=since, until=until)


def _hours_lake(spark, table_dir, now: dt.datetime, config: LakeConfig, hours_back: int) -> DataFrame:
    """Lake rows of the clock hours from `hours_back` before `now`'s hour up to its end."""
    top = now.replace(minute=0, second=0, microsecond=0)
    return _lake(spark, table_dir, config, since=top - dt.timedelta(hours=hours_back), until=top + dt.timedelta(hours=1))


def _observations(spark: SparkSession, table_dir: str) -> DataFrame:
    return classify.observations(snapshots.counted_snapshots(tables.responses(spark, table_dir)))


# Scans and parsing ---------------------------------------------------------


def payload_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each landed response's first payload element: its `as_of` text and trend count."""
    return payloads.scan_payloads(tables.responses(spark, table_dir))


def local_timestamp(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Each response's `as_of` parsed as a UTC instant and as local wall-clock time."""
    return payloads.local_timestamps(tables.responses(spark, table_dir), config.tz)


def trends_flatten(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per trend element of every counted snapshot, with its list position."""
    return snapshots.flatten(snapshots.counted_snapshots(tables.responses(spark, table_dir)))


def snapshot_stamp(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Observations with the local date, hour and minute of their snapshot."""
    obs = trends_flatten(spark, table_dir)
    return snapshots.stamp(obs, config).select("place_id", "as_of", "pos", "date", "hour", "minute")


def hashtag_flag(spark: SparkSession, table_dir: str) -> DataFrame:
    """Observations marked with whether the name's first character is '#'."""
    obs = trends_flatten(spark, table_dir)
    return obs.select("place_id", "as_of", "pos", "name", is_hashtag(F.col("name")).alias("is_hashtag"))


def ingest_responses(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Lake rows: categorized observations of every counted snapshot, written to a lake and read back."""
    root = workspace.fresh_folder(spark, "ingest")
    return ingest(spark, tables.responses(spark, table_dir), f"{root}/lake", config=config)


def payload_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every landed response the ingest skips, with the reason, stored in a quarantine table and read back."""
    root = f"{workspace.fresh_folder(spark, 'quarantine')}/table"
    write_quarantine(tables.responses(spark, table_dir), root, "all")
    columns = ["response_id", "place_id", "landed_at", "http_status", "reason"]
    return spark.read.schema(QUARANTINE).parquet(root).select(*columns)


# Categories ------------------------------------------------------------------


def filter_emerging(spark: SparkSession, table_dir: str) -> DataFrame:
    """Observations that are not hashtags and have no volume."""
    return classify.emerging(_observations(spark, table_dir)).select(*OBSERVATION)


def filter_trending(spark: SparkSession, table_dir: str) -> DataFrame:
    """Observations that are not hashtags and have a volume."""
    return classify.trending(_observations(spark, table_dir)).select(*OBSERVATION)


def filter_top_trending(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trending observations at or above their snapshot's median volume."""
    return classify.top_trending(_observations(spark, table_dir)).select(*OBSERVATION)


def filter_low_trending(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trending observations strictly below their snapshot's median volume."""
    return classify.low_trending(_observations(spark, table_dir)).select(*OBSERVATION)


def filter_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Observations whose name starts with '#'."""
    return classify.hashtags(_observations(spark, table_dir)).select(*OBSERVATION)


def category_fanout(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each observation once per category it belongs to."""
    return classify.categorize(_observations(spark, table_dir)).select(*OBSERVATION, "category")


def snapshot_median(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact interpolated median volume of each snapshot's trending rows."""
    snaps = snapshots.counted_snapshots(tables.responses(spark, table_dir))
    volumes = classify.trending_volumes(F.col("trends"))
    return (
        snaps.select("place_id", "as_of", volumes.alias("v"))
        .where(F.size("v") > 0)
        .select(
            "place_id",
            "as_of",
            classify.array_median(F.col("v")).alias("median_volume"),
            F.size("v").cast("bigint").alias("trending_rows"),
        )
    )


def sort_by_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each snapshot's observations ranked by volume, largest first, nulls last, then position."""
    snaps = snapshots.counted_snapshots(tables.responses(spark, table_dir))
    # The order is taken inside each snapshot's own list, so no shuffle is needed.
    indexed = F.transform(
        F.col("trends"),
        lambda t, i: F.struct(
            t.getField("tweet_volume").alias("tweet_volume"), i.cast("bigint").alias("pos"), t.getField("name").alias("name")
        ),
    )
    ordered = F.array_sort(
        indexed,
        lambda a, b: F.when(a.tweet_volume.isNull() & b.tweet_volume.isNull(), F.lit(0))
        .when(a.tweet_volume.isNull(), F.lit(1))
        .when(b.tweet_volume.isNull(), F.lit(-1))
        .when(a.tweet_volume > b.tweet_volume, F.lit(-1))
        .when(a.tweet_volume < b.tweet_volume, F.lit(1))
        .otherwise(F.signum(a.pos - b.pos).cast("int")),
    )
    return snaps.select("place_id", "as_of", F.posexplode(ordered).alias("i", "t")).select(
        "place_id",
        "as_of",
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("t.pos").alias("pos"),
        F.col("t.name").alias("name"),
        F.col("t.tweet_volume").alias("tweet_volume"),
    )


def snapshot_path(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """The lake file key of each snapshot and category."""
    lake = _lake(spark, table_dir, config)
    return (
        lake.select("place_id", "as_of", "category", "date", "hour", "minute")
        .dropDuplicates(["place_id", "as_of", "category"])
        .select("place_id", "as_of", "category", path_of(F.col("date"), F.col("category"), F.col("hour"), F.col("minute")).alias("path"))
    )


# Report building blocks ----------------------------------------------------------


def recent_hours(spark: SparkSession, table_dir: str, now=None, cross_midnight: bool = False, config: LakeConfig = DEFAULT) -> DataFrame:
    """Lake rows of the current and previous local clock hour of today."""
    now = _clock(spark, table_dir, now, config)
    lake = _hours_lake(spark, table_dir, now, config, 1)
    return reports.recent_hours(lake, now, cross_midnight)


def current_hour(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Lake rows of the current local clock hour."""
    now = _clock(spark, table_dir, now, config)
    return reports.current_hour(_hours_lake(spark, table_dir, now, config, 0), now)


def latest_minute(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Greatest minute of the current local hour per place and category."""
    now = _clock(spark, table_dir, now, config)
    return reports.latest_minute(_hours_lake(spark, table_dir, now, config, 0), now)


def latest_snapshot(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Current-hour lake rows at the greatest minute of their place and category."""
    now = _clock(spark, table_dir, now, config)
    return reports.latest_snapshot(_hours_lake(spark, table_dir, now, config, 0), now)


def bernoulli_sample(spark: SparkSession, table_dir: str, seed: int = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """A reproducible sample of all lake rows: 0.6 of hashtags, 0.7 of the rest."""
    return reports.bernoulli_sample(_lake(spark, table_dir, config), seed, config.fractions)


def appearance_count(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Rows per place, category and name in the two-hour report window."""
    now = _clock(spark, table_dir, now, config)
    return reports.appearance_count(_hours_lake(spark, table_dir, now, config, 1), now)


def snapshot_rollup(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """The latest snapshot's rows collapsed to one row per place, category and name."""
    now = _clock(spark, table_dir, now, config)
    return reports.per_name(reports.latest_snapshot(_hours_lake(spark, table_dir, now, config, 0), now))


def sort_by_count(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Two-hour counts of the top and low categories, ranked by count."""
    return reports.sort_by_count(appearance_count(spark, table_dir, now, config))


def count_to_hours(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Two-hour counts turned into hours at the poll cadence."""
    return reports.count_to_hours(appearance_count(spark, table_dir, now, config), config)


def rename_columns(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Two-hour counts renamed as they are published.

    The aggregate's generated column `count(minute)` becomes `count`, and
    `count` becomes `hour` once it is turned into time.
    """
    now = _clock(spark, table_dir, now, config)
    rows = reports.recent_hours(_hours_lake(spark, table_dir, now, config, 1), now)
    counts = reports.rename(rows.groupBy("place_id", "category", "name").agg(F.count("minute")), {"count(minute)": "count"})
    return reports.count_to_hours(counts, config)


# The eight reports -------------------------------------------------------------


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace the published table `name` with `df` and return the table as read back."""
    sink = workspace.fresh_folder(spark, "warehouse")
    publish(df, name, sink)
    return read_published(spark, name, sink)


def _duration(spark, table_dir, category, now, config):
    now = _clock(spark, table_dir, now, config)
    report = reports.duration(_hours_lake(spark, table_dir, now, config, 1), now, category, config=config)
    return _published(spark, f"{category}_1hr", report)


def _latest(spark, table_dir, category, now, seed, config):
    now = _clock(spark, table_dir, now, config)
    report = reports.latest(_hours_lake(spark, table_dir, now, config, 0), now, category, seed=seed, config=config)
    return _published(spark, category, report)


def top_trending_1hr(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Hours each topic spent in the top half over the current and previous clock hour."""
    return _duration(spark, table_dir, TOP, now, config)


def low_trending_1hr(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Hours each topic spent in the bottom half over the current and previous clock hour."""
    return _duration(spark, table_dir, LOW, now, config)


def hashtags_1hr(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Hours each hashtag trended over the current and previous clock hour."""
    return _duration(spark, table_dir, HASHTAGS, now, config)


def emerging_trends_1hr(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Hours each topic without a volume trended over the current and previous clock hour."""
    return _duration(spark, table_dir, EMERGING, now, config)


def top_trending(spark: SparkSession, table_dir: str, now=None, seed: int = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """A 0.7 sample of each place's latest high-volume topics in the current hour."""
    return _latest(spark, table_dir, TOP, now, seed, config)


def low_trending(spark: SparkSession, table_dir: str, now=None, seed: int = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """A 0.7 sample of each place's latest low-volume topics in the current hour."""
    return _latest(spark, table_dir, LOW, now, seed, config)


def emerging_trends(spark: SparkSession, table_dir: str, now=None, seed: int = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """A 0.7 sample of each place's latest emerging topics in the current hour."""
    return _latest(spark, table_dir, EMERGING, now, seed, config)


def hashtags(spark: SparkSession, table_dir: str, now=None, seed: int = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """A 0.6 sample of each place's latest hashtags in the current hour."""
    return _latest(spark, table_dir, HASHTAGS, now, seed, config)


def top_by_volume_2h(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Top-half topics of the last two hours with their greatest volume."""
    now = _clock(spark, table_dir, now, config)
    lake = _lake(spark, table_dir, config, since=now - dt.timedelta(hours=2), until=now + dt.timedelta(microseconds=1))
    return reports.top_by_volume(lake, now, 2, config)


def emerging_last_hour(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Emerging topics of the last 60 minutes with their first sighting."""
    now = _clock(spark, table_dir, now, config)
    lake = _lake(spark, table_dir, config, since=now - dt.timedelta(minutes=60), until=now + dt.timedelta(microseconds=1))
    return reports.emerging_since(lake, now, 60, config)


# Lake storage ----------------------------------------------------------------------


def _country(spark: SparkSession, table_dir: str):
    """The country's place id as a scalar subquery: the catalog row whose type is Country."""
    places_df = tables.places(spark, table_dir)
    return places_df.where(F.col("place_type.name") == "Country").select(F.min("place_id")).scalar()


def _written_lake(spark: SparkSession, table_dir: str, config: LakeConfig) -> str:
    root = workspace.fresh_folder(spark, "lake")
    write_lake(_lake(spark, table_dir, config), root)
    return root


def lake_write(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Lake rows written as Parquet partitioned by date, category and batch, read back."""
    root = _written_lake(spark, table_dir, config)
    return read_lake(spark, root)


def lake_day_scan(spark: SparkSession, table_dir: str, day: dt.date | None = None, categories=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """One local day of chosen categories read from a written lake.

    Defaults: the day of the report clock and the four report categories.
    """
    if day is None:
        day = _clock(spark, table_dir, None, config).date()
    categories = list(categories or REPORT_CATEGORIES)
    root = _written_lake(spark, table_dir, config)
    return read_day(spark, root, day, categories)


def drop_index_column(spark: SparkSession, table_dir: str) -> DataFrame:
    """Old lake rows without the pandas index column."""
    return drop_index(tables.old_lake(spark, table_dir))


def _legacy_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return legacy.import_rows(tables.old_lake(spark, table_dir), _country(spark, table_dir))


def legacy_lake_import(spark: SparkSession, table_dir: str) -> DataFrame:
    """Old single-place lake files in the lake's columns, appended to a lake and read back.

    The import is written as its own batch, so running it again replaces it.
    """
    root = workspace.fresh_folder(spark, "legacy")
    rows = _legacy_rows(spark, table_dir)
    write_lake(rows, root, LEGACY_BATCH)
    write_lake(rows, root, LEGACY_BATCH)
    return read_lake(spark, root)


def lake_retention(spark: SparkSession, table_dir: str, today: dt.date | None = None, config: LakeConfig = DEFAULT) -> DataFrame:
    """The lake of ingested and imported rows after expiring dates 30 days before `today`.

    `today` defaults to the report clock's date. Expired date partitions are
    deleted from storage; the rows left are returned.
    """
    if today is None:
        today = _clock(spark, table_dir, None, config).date()
    root = _written_lake(spark, table_dir, config)
    write_lake(_legacy_rows(spark, table_dir), root, LEGACY_BATCH)
    retention.expire(spark, root, today, config.retention_days)
    return read_lake(spark, root)


def warehouse_overwrite(spark: SparkSession, table_dir: str, now=None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Publish top_trending_1hr over an older copy of it and read the table back."""
    now = _clock(spark, table_dir, now, config)
    sink = workspace.fresh_folder(spark, "warehouse")
    older = now - dt.timedelta(hours=3)
    publish(reports.duration(_hours_lake(spark, table_dir, older, config, 1), older, TOP, config=config), "top_trending_1hr", sink)
    publish(reports.duration(_hours_lake(spark, table_dir, now, config, 1), now, TOP, config=config), "top_trending_1hr", sink)
    return read_published(spark, "top_trending_1hr", sink)


def refresh_reports(spark: SparkSession, table_dir: str, now=None, seed: int = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """Ingest into a lake, then publish all eight reports for `now` and return them together."""
    now = _clock(spark, table_dir, now, config)
    root = _written_lake(spark, table_dir, config)
    return refresh(spark, root, now, workspace.fresh_folder(spark, "reports"), seed=seed, config=config, as_release=True)


def report_history(spark: SparkSession, table_dir: str, seed: int = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """The eight reports of every quarter hour, each from what had landed by then, stored by clock and read back."""
    root = f"{workspace.fresh_folder(spark, 'history')}/reports"
    store_history(tables.responses(spark, table_dir), root, seed=seed, config=config)
    return read_history(spark, root)


def report_releases(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Which release of the reports readers saw at each scheduled clock, as runs that broke off published none."""
    return runs_ops.releases(tables.runs(spark, table_dir), report_history(spark, table_dir, config=config), config)


def report_corrections(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Durations that were published wrong because responses landed late or were replaced, with the right value."""
    responses = tables.responses(spark, table_dir)
    published, clocks = report_history(spark, table_dir, config=config), history.clock_span(responses, config)
    if clocks is None:
        return spark.createDataFrame([], "clock timestamp_ntz, report string, place_id long, name string, published_hours double, final_hours double")
    return history.corrections(published, snapshots.valid_responses(responses), clocks, config)


def publish_dashboard(
    spark: SparkSession, table_dir: str, now=None, fmt: str = "parquet", options=None, config: LakeConfig = DEFAULT
) -> DataFrame:
    """Publish the eight reports and the dashboard table to a sink addressed by options; return the dashboard.

    `options` hold `{table}` where the sink wants a table's name. By default each table
    is a new Parquet folder, named by the option `path`.
    """
    now = _clock(spark, table_dir, now, config)
    options = options or {"path": workspace.fresh_folder(spark, "warehouse") + "/{table}"}
    root = _written_lake(spark, table_dir, config)
    refresh(spark, root, now, None, fmt=fmt, config=config, options=options, places=tables.places(spark, table_dir))
    return read_published(spark, DASHBOARD, None, fmt, options)


def scheduled_ingest(spark: SparkSession, table_dir: str, runs: int = 4, config: LakeConfig = DEFAULT) -> DataFrame:
    """The lake after ingesting the landed table in `runs` runs, each with what landed since the run before.

    Every row carries the id and landing time of its response.
    """
    landed = tables.responses(spark, table_dir)
    at = F.unix_micros("landed_at")
    first, last = landed.agg(F.min(at), F.max(at)).first()
    root = workspace.fresh_folder(spark, "lake")
    if first is not None:
        span = (last - first) // runs + 1
        for run in range(runs):
            start = first + run * span
            ingest(spark, landed.where((at >= start) & (at < start + span)), root, config=config)
    return lake_with_responses(spark, root)


def _last_landing(spark: SparkSession, table_dir: str, config: LakeConfig) -> dt.datetime | None:
    """Local time of the latest landing."""
    return tables.responses(spark, table_dir).agg(to_local(F.max("landed_at"), config.tz)).first()[0]


def lake_compaction(
    spark: SparkSession, table_dir: str, now=None, lake_root: str | None = None, config: LakeConfig = DEFAULT
) -> DataFrame:
    """The whole lake after its closed days were rewritten into few files, each row marked with whether its day was.

    `lake_root` names an existing lake; without it, the landed responses are ingested into a new
    one. `now` defaults to the local time of the latest landing.
    """
    if lake_root is None:
        lake_root = f"{workspace.fresh_folder(spark, 'compaction')}/lake"
        ingest(spark, tables.responses(spark, table_dir), lake_root, config=config)
    now = now or _last_landing(spark, table_dir, config)
    if now is None:
        return read_lake(spark, lake_root).withColumn("compacted", F.lit(False))
    compact(spark, lake_root, now)
    return read_lake(spark, lake_root).withColumn("compacted", is_closed(F.col("date"), now))


def lake_takeover(spark: SparkSession, table_dir: str, cutover: dt.datetime | None = None, config: LakeConfig = DEFAULT) -> DataFrame:
    """A lake that other jobs wrote, after going on to ingest into it what landed since.

    The lake found holds what had landed before the local time `cutover`, by default an hour
    before the latest request, and the old single-place rows at other minutes. It has no record of responses.
    """
    landed = tables.responses(spark, table_dir)
    root = f"{workspace.fresh_folder(spark, 'takeover')}/lake"
    cutover = cutover or tables.last_request_clock(landed, config) - dt.timedelta(hours=1)
    before = F.col("landed_at") < local_instant(cutover, config.tz)
    found = workspace.saved(lake_rows(landed.where(before), config), "found-lake")
    minute = ["place_id", "date", "hour", "minute"]
    imported = _legacy_rows(spark, table_dir).join(found.select(*minute).distinct(), minute, "left_anti")
    write_lake(found.unionByName(imported.select(*found.columns)), root, "found")
    return ingest(spark, landed.where(~before), root, config=config)


def retention_report(
    spark: SparkSession, table_dir: str, today: dt.date | None = None, lake_root: str | None = None, config: LakeConfig = DEFAULT
) -> DataFrame:
    """Dates and categories of a lake that are 30 days old or older, with their rows; nothing is deleted.

    `lake_root` names an existing lake; without it, the ingested and the imported rows
    are written to a new one. `today` defaults to the local date of the latest landing.
    """
    if today is None:
        today = tables.responses(spark, table_dir).agg(F.to_date(to_local(F.max("landed_at"), config.tz))).first()[0]
    if lake_root is None:
        lake_root = _written_lake(spark, table_dir, config)
        write_lake(_legacy_rows(spark, table_dir), lake_root, LEGACY_BATCH)
    return retention.expired_parts(read_lake(spark, lake_root), today, config.retention_days)


def history_archive(spark: SparkSession, table_dir: str, today: dt.date | None = None, config: LakeConfig = DEFAULT) -> DataFrame:
    """Daily topic statistics of all lake days that are 30 days old or older, archived before these days are deleted.

    The ingested and the imported rows are first written to a new lake. `today` defaults to
    the local date of the latest landing.
    """
    now = _last_landing(spark, table_dir, config)
    root = _written_lake(spark, table_dir, config)
    write_lake(_legacy_rows(spark, table_dir), root, LEGACY_BATCH)
    store = f"{workspace.fresh_folder(spark, 'archive')}/days"
    if today is not None or now is not None:
        archive.archive_and_expire(spark, root, store, today or now.date(), config)
    return archive.read_archive(spark, store)


def lake_versions(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Every version of each snapshot that the lake held, with the span of time in which it counted."""
    root = f"{workspace.fresh_folder(spark, 'versions')}/lake"
    ingest(spark, tables.responses(spark, table_dir), root, config=config)
    return versions.versions(spark, root)


# Topic analytics ---------------------------------------------------------------------


def _numbered_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    snaps = topics.number_snapshots(snapshots.counted_snapshots(tables.responses(spark, table_dir)))
    return snapshots.flatten(snaps, keep=("seq",))


def _stamped(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    return snapshots.stamp(trends_flatten(spark, table_dir), config)


def trend_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unbroken runs of a place's consecutive snapshots that list a topic."""
    return topics.sessions(_numbered_observations(spark, table_dir))


def topic_daily_summary(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per place, local day and topic: sightings, first and last time, peak volume and hours."""
    return topics.daily_summary(_stamped(spark, table_dir, config), config)


def national_spread(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per topic and local day: in how many places it trended and where it appeared first."""
    return topics.national_spread(_stamped(spark, table_dir, config), tables.places(spark, table_dir))


def topic_lifecycle(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per place and topic, the categories it passed through in turn and the hours spent in each."""
    return topics.lifecycle(_lake(spark, table_dir, config), config)


def national_breakthroughs(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Topics that towns listed before the country did: where each started and its lead in minutes."""
    return topics.breakthroughs(trends_flatten(spark, table_dir), _country(spark, table_dir), config)


def trend_survival(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per place and starting category, the share of trends still listed after each quarter hour."""
    return topics.survival(topics.number_snapshots(snapshots.counted_snapshots(tables.responses(spark, table_dir))))


def local_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten topics of each place whose share of snapshots most exceeds that at all other places."""
    counts = topics.listing_counts(snapshots.counted_snapshots(tables.responses(spark, table_dir)))
    return topics.local_topics(workspace.saved(counts, "listing-counts"))


def rising_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Volume change of each topic between a place's consecutive snapshots."""
    return topics.rising(_numbered_observations(spark, table_dir))


def rank_movement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Movement of each topic in the list between a place's consecutive snapshots."""
    return topics.rank_movement(_numbered_observations(spark, table_dir))


def emerging_to_volume(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Time each topic took at a place from its first sighting without volume to one with volume."""
    return topics.emerging_to_volume(_lake(spark, table_dir, config))


def volume_spikes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Topics whose volume at least tripled since the place's previous snapshot."""
    return topics.spikes(rising_topics(spark, table_dir))


def top_topics_per_day(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """The ten topics that trended longest at each place on each local day."""
    return topics.top_per_day(topic_daily_summary(spark, table_dir, config))


def hashtag_share(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Shares of hashtags and of topics without volume, per place and local hour."""
    return topics.hashtag_share(_stamped(spark, table_dir, config))


def town_leaderboard(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Each town's longest-trending topic per local day, with the town's name."""
    return topics.town_leaderboard(top_topics_per_day(spark, table_dir, config), tables.places(spark, table_dir))


# Audits of runs, responses and names ---------------------------------------------------


def _valid_flag():
    return F.col("valid")


def missed_polls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scheduled runs that landed no valid snapshot of the country."""
    parsed = payloads.parse_responses(tables.responses(spark, table_dir))
    return runs_ops.missed_polls(tables.runs(spark, table_dir), parsed, _valid_flag(), _country(spark, table_dir))


def run_sla(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per collector and local day: how runs ended and how many overran the 15-minute interval."""
    return runs_ops.run_sla(tables.runs(spark, table_dir), config)


def run_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each scheduled run beside the responses it landed, valid ones and distinct places."""
    parsed = payloads.parse_responses(tables.responses(spark, table_dir))
    return runs_ops.reconcile(tables.runs(spark, table_dir), runs_ops.landed_per_run(parsed, _valid_flag()))


def orphan_responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed responses with no run, an unknown run or a place outside the catalog."""
    return runs_ops.orphans(tables.responses(spark, table_dir), tables.runs(spark, table_dir), tables.places(spark, table_dir))


def duplicate_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Snapshots landed more than once, across retries, repeated appends and collectors."""
    return audits.duplicate_snapshots(snapshots.valid_responses(tables.responses(spark, table_dir)))


def late_arrivals(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Valid responses that landed more than an hour after their snapshot time."""
    return audits.late_arrivals(snapshots.valid_responses(tables.responses(spark, table_dir)), config)


def name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Topic names that differ only by case or surrounding white space."""
    return audits.name_variants(trends_flatten(spark, table_dir))


def legacy_path_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Old lake files whose key names another local date, hour or minute than their rows."""
    return legacy.path_drift(tables.old_lake(spark, table_dir))


def legacy_category_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Old lake trends stored under categories the rules do not give, or missing from ones they do."""
    return audits.category_audit(tables.old_lake(spark, table_dir))


def collector_agreement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether the collectors saw each country snapshot identically."""
    valid = snapshots.valid_responses(tables.responses(spark, table_dir))
    return audits.collector_agreement(valid.where(F.col("place_id") == _country(spark, table_dir)))


def snapshot_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per snapshot: trends of each kind, median and greatest volume."""
    return audits.snapshot_stats(snapshots.counted_snapshots(tables.responses(spark, table_dir)))


def hourly_category_cube(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Lake row and snapshot counts by place, date, hour and category with all subtotals."""
    return audits.hourly_category_cube(_lake(spark, table_dir, config))


# Sketches and graphs ---------------------------------------------------------------------


def distinct_topics_approx(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Estimated distinct topic names trending per local day across all places."""
    return sketches.distinct_topics(_stamped(spark, table_dir, config))


def volume_quantiles_approx(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile volumes per place and local day."""
    return sketches.volume_quantiles(_stamped(spark, table_dir, config))


def landing_lag_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate percentiles of the delay between request and landing, per collector."""
    return sketches.landing_lag(tables.responses(spark, table_dir))


def heavy_hitter_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Topic names making up at least 0.1% of all observations, with their counts."""
    return sketches.heavy_hitters(trends_flatten(spark, table_dir))


def _snapshot_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counted snapshots with the names they list; all else of the lists is left out before the shuffle."""
    valid = snapshots.valid_responses(tables.responses(spark, table_dir))
    return snapshots.choose_counted(valid.withColumn("trends", F.col("trends.name"))).withColumnRenamed("trends", "names")


def cooccurring_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of topics listed together in the same snapshot at least 50 times."""
    return graph.cooccurring(_snapshot_names(spark, table_dir))


def topic_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Connected clusters of the topic co-occurrence graph."""
    return graph.connected_components(graph.cooccurrence_edges(_snapshot_names(spark, table_dir)))


def similar_places(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of places whose sets of trending topics overlap strongly."""
    return graph.similar_places(_snapshot_names(spark, table_dir))


# Streaming ---------------------------------------------------------------------------------


def _landing(table_dir: str) -> str:
    return landed_table(tables.table_path(table_dir, "trend_responses"))


def _stream_layout(spark: SparkSession, purpose: str) -> StreamLayout:
    return StreamLayout(workspace.fresh_folder(spark, purpose))


def _drain(spark: SparkSession, table_dir: str, layout: StreamLayout, **kwargs) -> None:
    ingest_until_drained(spark, _landing(table_dir), layout, **kwargs)


def stream_ingest(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """The lake after streaming every landed response into it, read back."""
    layout = _stream_layout(spark, "stream-ingest")
    _drain(spark, table_dir, layout, config=config)
    return read_lake(spark, layout.lake)


def stream_refresh(spark: SparkSession, table_dir: str, now=None, seed: int = 42, config: LakeConfig = DEFAULT) -> DataFrame:
    """The eight reports as republished after the last streamed batch, for the clock `now`."""
    now = _clock(spark, table_dir, now, config)
    layout = _stream_layout(spark, "stream-refresh")
    reports_root = layout.path("reports")
    _drain(spark, table_dir, layout, refresh_clock=lambda: now, reports_root=reports_root, seed=seed, config=config)
    return reports.union_reports({name: read_published(spark, name, reports_root) for name in reports.REPORT_NAMES})


def _stream_table(spark, table_dir, name, columns, config):
    layout = _stream_layout(spark, f"stream-{name}")
    _drain(spark, table_dir, layout, tables=(name,), config=config)
    return stream_tables.read_table(spark, layout, name).select(*columns)


def stream_hourly_counts(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Lake rows and snapshots per place, category and local clock hour, kept by a stream."""
    return _stream_table(spark, table_dir, stream_tables.HOURLY, ["place_id", "category", "hour_start", "rows", "snapshots"], config)


def stream_sliding_duration(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Hours per topic in two-hour windows sliding every 15 minutes, kept by a stream."""
    columns = ["place_id", "category", "name", "window_start", "window_end", "hours"]
    return _stream_table(spark, table_dir, stream_tables.SLIDING, columns, config)


def stream_snapshot_dedup(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """One counted response per place and minute, kept by a stream."""
    columns = ["place_id", "minute_start", "response_id", "as_of", "landed_at", "trend_count"]
    return _stream_table(spark, table_dir, stream_tables.DEDUP, columns, config)


def stream_collector_health(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per collector and local day: landed, valid, late and failed responses, kept by a stream."""
    columns = ["collector", "date", "landed", "distinct_responses", "valid", "late", "errors"]
    return _stream_table(spark, table_dir, stream_tables.HEALTH, columns, config)


def _stateful(spark, table_dir, kind):
    root = workspace.fresh_folder(spark, f"stream-{kind}")
    table, checkpoint = f"{root}/table", f"{root}/_checkpoint"
    run_to_end(state.start_stateful(spark, _landing(table_dir), kind, table, checkpoint, {"availableNow": True}))
    return table


def stream_latest_per_place(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each place's newest snapshot, upserted by place as responses stream in."""
    return state.read_newest(spark, _stateful(spark, table_dir, "newest"))


def stream_topic_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions of each topic per place, closed after a 30-minute gap, kept by a stream."""
    return state.read_sessions(spark, _stateful(spark, table_dir, "sessions"))


def trend_alerts(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """One alert a day for each topic that reaches a place's top half, raised by a stream."""
    root = workspace.fresh_folder(spark, "stream-alerts")
    table, checkpoint = f"{root}/table", f"{root}/_checkpoint"
    run_to_end(alerts.start_alerts(spark, _landing(table_dir), table, checkpoint, {"availableNow": True}, config=config))
    return alerts.read_alerts(spark, table)


def topic_state_upsert(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per place and topic, first and last sighting merged from the lake batch by batch."""
    table = f"{workspace.fresh_folder(spark, 'topic-state')}/table"
    topic_state.merge_batches(_lake(spark, table_dir, config), table)
    return topic_state.current(spark, table)


# Models ------------------------------------------------------------------------------------


def breakout_classifier(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Scores of the last week's emerging sightings for reaching the top half within two hours."""
    return models.breakout_scores(_lake(spark, table_dir, config))


def volume_forecast(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Each trending sighting's volume forecast one hour ahead, beside the volume then seen, if any."""
    forecasts, _ = models.volume_forecast(_lake(spark, table_dir, config))
    return forecasts


def category_transitions(spark: SparkSession, table_dir: str, config: LakeConfig = DEFAULT) -> DataFrame:
    """Per place, counts of topics moving between categories from one snapshot to the next."""
    snaps = topics.number_snapshots(snapshots.counted_snapshots(tables.responses(spark, table_dir)))
    obs = classify.observations(snaps, keep=("seq",))
    lake = classify.categorize(snapshots.stamp(obs, config))
    return topics.category_transitions(lake)
