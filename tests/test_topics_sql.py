"""Topic analytics agree with their DuckDB restatements."""

import pytest

from compare import assert_same, duckdb_rows
from trendlake.plans import jobs, duckdb_sql

JOBS = [
    "trend_sessions",
    "topic_daily_summary",
    "national_spread",
    "rising_topics",
    "rank_movement",
    "emerging_to_volume",
    "volume_spikes",
    "top_topics_per_day",
    "hashtag_share",
    "town_leaderboard",
    "category_transitions",
    "topic_lifecycle",
    "national_breakthroughs",
    "history_archive",
    "lake_versions",
    "local_topics",
    "trend_alerts",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    table_dir = str(data_root / folder)
    sql = getattr(duckdb_sql, f"{name.upper()}_SQL")
    df = getattr(jobs, name)(spark, table_dir)
    assert_same(df, table_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_sql(spark, data_root, folder):
    table_dir = str(data_root / folder)
    columns, expected = duckdb_rows(table_dir, duckdb_sql.TREND_SURVIVAL_SQL)
    found = jobs.trend_survival(spark, table_dir)
    assert found.columns == columns
    # The product is taken in another order there, so its last digits can differ.
    assert {tuple(r[:5]): r[5] for r in found.collect()} == pytest.approx({r[:5]: r[5] for r in expected})
