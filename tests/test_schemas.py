"""Published and stored outputs keep their declared column types."""

from trendlake import schemas
from trendlake.plans import jobs


def _types(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def test_lake_and_report_schemas(spark, sf0001):
    assert _types(jobs.ingest_responses(spark, sf0001)) == [(f.name, f.dataType.simpleString()) for f in schemas.LAKE.fields]
    assert _types(jobs.top_trending(spark, sf0001)) == [(f.name, f.dataType.simpleString()) for f in schemas.LATEST_REPORT.fields]
    assert _types(jobs.top_trending_1hr(spark, sf0001)) == [(f.name, f.dataType.simpleString()) for f in schemas.DURATION_REPORT.fields]
    assert _types(jobs.refresh_reports(spark, sf0001)) == [
        ("report", "string"), ("place_id", "bigint"), ("name", "string"), ("date", "date"),
        ("hour", "int"), ("tweet_volume", "bigint"), ("hours", "double"),
    ]


def test_zoneless_and_stream_schemas(spark, sf0001):
    assert dict(_types(jobs.local_timestamp(spark, sf0001)))["local_time"] == "timestamp_ntz"
    assert dict(_types(jobs.stream_hourly_counts(spark, sf0001)))["hour_start"] == "timestamp_ntz"
    sliding = dict(_types(jobs.stream_sliding_duration(spark, sf0001)))
    assert sliding["window_start"] == sliding["window_end"] == "timestamp_ntz"
    assert _types(jobs.stream_latest_per_place(spark, sf0001)) == [
        ("place_id", "bigint"), ("pos", "bigint"), ("as_of", "timestamp"), ("name", "string"), ("tweet_volume", "bigint"),
    ]
