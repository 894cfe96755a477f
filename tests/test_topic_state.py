"""The merged topic table is the same however batches are merged, and re-merging changes nothing."""

import pytest

from compare import assert_same, multiset
from trendlake.operators import topic_state
from trendlake.plans import jobs, duckdb_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    table_dir = str(data_root / folder)
    assert_same(jobs.topic_state_upsert(spark, table_dir), table_dir, duckdb_sql.TOPIC_STATE_UPSERT_SQL)


def test_merge_order_and_replay(spark, sf001, tmp_path):
    lake = jobs.ingest_responses(spark, sf001).cache()
    slots = sorted((r["date"], r["hour"]) for r in lake.select("date", "hour").distinct().collect())
    at_once, one_by_one = str(tmp_path / "a"), str(tmp_path / "b")
    topic_state.merge_batches(lake, at_once)
    for day, hour in reversed(slots):
        topic_state.merge_batches(lake.where((lake.date == day) & (lake.hour == hour)), one_by_one)
    day, hour = slots[0]
    topic_state.merge_batches(lake.where((lake.date == day) & (lake.hour == hour)), one_by_one)
    want = multiset(topic_state.current(spark, at_once).collect())
    assert multiset(topic_state.current(spark, one_by_one).collect()) == want
