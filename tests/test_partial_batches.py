"""Batches smaller than an hour, superseding copies and very late rows; all responses are made up."""

import datetime as dt
import json

import pytest

from compare import multiset
from trendlake import schemas
from trendlake.operators import topic_state
from trendlake.plans.ingest import lake_rows

START = dt.datetime(2026, 3, 2, 9, 0, 5)


def response(i, as_of, landed, *trends):
    listed = [{"name": n, "tweet_volume": v} for n, v in trends]
    body = json.dumps([{"as_of": f"{as_of.isoformat()}Z", "created_at": "", "locations": [], "trends": listed}])
    return (i, 1, "c", 7, landed, landed, 200, body)


def table(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.RESPONSES)


def test_snapshots_merged_one_at_a_time(spark, tmp_path):
    at = [START + dt.timedelta(minutes=15 * i) for i in range(5)]
    rows = [
        response(0, at[0], at[0], ("#a", None), ("b", 20000)),
        response(1, at[1], at[1], ("#a", 30000)),
        response(2, at[2], at[2], ("#a", 10000), ("c", None)),
        response(3, at[3], at[3], ("b", 40000)),
        response(4, at[4], at[4], ("#a", None)),
    ]
    merged = str(tmp_path / "merged")
    for i in (3, 0, 4, 2, 1, 0, 2):
        topic_state.merge_batches(lake_rows(table(spark, rows[i])), merged)
    got = {r["name"]: r for r in topic_state.current(spark, merged).collect()}
    assert {n: (r["snapshots"], r["peak_volume"], r["last_volume"], r["last_category"]) for n, r in got.items()} == {
        "#a": (4, 30000, None, "hashtags"),
        "b": (2, 40000, 40000, "top_trending"),
        "c": (1, None, None, "emerging_trends"),
    }
    once = str(tmp_path / "once")
    topic_state.merge_batches(lake_rows(table(spark, *rows)), once)
    assert multiset(topic_state.current(spark, once).collect()) == multiset(got.values())


def test_a_later_copy_takes_a_topic_out(spark, tmp_path):
    merged = str(tmp_path / "merged")
    topic_state.merge_batches(lake_rows(table(spark, response(0, START, START, ("c", None)))), merged)
    topic_state.merge_batches(lake_rows(table(spark, response(1, START, START, ("b", 20000)))), merged)
    assert [r["name"] for r in topic_state.current(spark, merged).collect()] == ["b"]
