"""Runs that bring one poll at a time, late or superseding rows, and malformed bodies; all rows are made up."""

import datetime as dt
import itertools
import json

from compare import multiset

from trendlake import schemas
from trendlake.plans.ingest import ingest, lake_rows
from trendlake.sources.responses import quarantine, scan_payloads


def body(minute, *names):
    trends = [{"name": n, "tweet_volume": v} for n, v in names]
    return json.dumps([{"as_of": f"2026-03-02T09:{minute:02d}:05Z", "created_at": "", "locations": [], "trends": trends}])


def response(i, text, minutes=0):
    at = dt.datetime(2026, 3, 2, 10) + dt.timedelta(minutes=minutes)
    return (i, 1, "c", 7, at, at, 200, text)


def test_runs_in_any_order_give_one_lake(spark, tmp_path):
    rows = [
        response(1, body(0, ("#a", None), ("b", 20000))),
        response(2, body(15, ("#a", None), ("c", None))),
        response(3, body(30, ("#a", None))),
        # A later copy of every poll of the hour that drops the hashtags.
        *(response(10 + i, body(15 * i, ("b", 30000)), 60) for i in range(3)),
    ]
    every = spark.createDataFrame(rows, schemas.RESPONSES)
    expected = multiset(lake_rows(every).collect())
    for k, order in enumerate([[0, 1, 2, 3, 4, 5], [5, 2, 0, 4, 3, 1, 1]]):
        for i in order:
            lake = ingest(spark, spark.createDataFrame([rows[i]], schemas.RESPONSES), f"{tmp_path}/lake{k}")
        assert multiset(lake.collect()) == expected
        assert {r["category"] for r in lake.select("category").distinct().collect()} == {"trending", "top_trending"}


def test_only_whole_lists_are_valid(spark):
    good = body(0, ("b", 20000))
    bodies = {
        good: None,
        good[:-1] + ", 5]": None,
        good + " tail": "not_json",
        good + good: "not_json",
        good + ', "x": 1': "not_json",
        good + ", " + good: "not_json",
        good.replace('"', "'"): "not_json",
        good[:-2]: "not_json",
        "null": "no_payload",
        "[]": "no_payload",
        '{"a": 1}': "no_payload",
        "[5]": "bad_as_of",
    }
    table = spark.createDataFrame([response(i, b) for i, b in enumerate(bodies)], schemas.RESPONSES)
    reasons = {r["response_id"]: r["reason"] for r in quarantine(table).collect()}
    assert reasons == {i: r for i, r in enumerate(bodies.values()) if r}
    counts = {r["response_id"]: r["trend_count"] for r in scan_payloads(table).collect()}
    assert [counts[i] for i in range(2)] == [1, 1] and not any(counts[i] for i in range(2, len(bodies)))
