"""Storage jobs and the final state of every stream agree with DuckDB restatements."""

import pytest

from compare import assert_same
from trendlake.plans import jobs, duckdb_sql

JOBS = [
    "lake_write",
    "lake_day_scan",
    "drop_index_column",
    "legacy_lake_import",
    "lake_retention",
    "retention_report",
    "scheduled_ingest",
    "publish_dashboard",
    "warehouse_overwrite",
    "refresh_reports",
    "stream_ingest",
    "stream_refresh",
    "stream_hourly_counts",
    "stream_snapshot_dedup",
    "stream_collector_health",
    "stream_sliding_duration",
    "stream_latest_per_place",
    "stream_topic_sessions",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    table_dir = str(data_root / folder)
    sql = getattr(duckdb_sql, f"{name.upper()}_SQL")
    df = getattr(jobs, name)(spark, table_dir)
    assert_same(df, table_dir, sql)
