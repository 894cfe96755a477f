"""Every job agrees with its DuckDB restatement on the landed tables."""

import pytest

from compare import assert_same
from trendlake.plans import jobs, duckdb_sql

JOBS = [
    "payload_scan",
    "local_timestamp",
    "trends_flatten",
    "snapshot_stamp",
    "hashtag_flag",
    "ingest_responses",
    "payload_quarantine",
    "filter_emerging",
    "filter_trending",
    "filter_top_trending",
    "filter_low_trending",
    "filter_hashtags",
    "category_fanout",
    "snapshot_median",
    "sort_by_volume",
    "snapshot_path",
    "recent_hours",
    "current_hour",
    "latest_minute",
    "latest_snapshot",
    "bernoulli_sample",
    "appearance_count",
    "snapshot_rollup",
    "sort_by_count",
    "count_to_hours",
    "rename_columns",
    "top_trending_1hr",
    "low_trending_1hr",
    "hashtags_1hr",
    "emerging_trends_1hr",
    "top_trending",
    "low_trending",
    "emerging_trends",
    "hashtags",
    "top_by_volume_2h",
    "emerging_last_hour",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    table_dir = str(data_root / folder)
    sql = getattr(duckdb_sql, f"{name.upper()}_SQL")
    df = getattr(jobs, name)(spark, table_dir)
    assert_same(df, table_dir, sql)
