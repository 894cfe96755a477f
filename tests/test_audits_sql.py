"""Audits of runs, responses and names agree with their DuckDB restatements."""

import pytest

from compare import assert_same
from trendlake.plans import jobs, duckdb_sql

JOBS = [
    "missed_polls",
    "run_sla",
    "run_reconciliation",
    "orphan_responses",
    "duplicate_snapshots",
    "late_arrivals",
    "legacy_path_drift",
    "legacy_category_audit",
    "collector_agreement",
    "snapshot_stats",
    "hourly_category_cube",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    table_dir = str(data_root / folder)
    sql = getattr(duckdb_sql, f"{name.upper()}_SQL")
    df = getattr(jobs, name)(spark, table_dir)
    assert_same(df, table_dir, sql)
