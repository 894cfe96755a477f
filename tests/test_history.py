"""Reports at every clock equal those computed for one clock alone; corrections follow late copies."""

import datetime as dt
import json
from dataclasses import replace

import pytest

from compare import multiset
from trendlake import schemas
from trendlake.config import DEFAULT
from trendlake.operators import reports
from trendlake.operators.history import clock_of
from trendlake.plans import jobs, tables
from trendlake.plans.history import read_history, store_history
from trendlake.plans.ingest import lake_rows
from pyspark.sql import functions as F

QUARTER = dt.timedelta(minutes=15)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_clock_equals_a_run_of_its_own(spark, data_root, folder):
    table_dir = str(data_root / folder)
    responses = tables.responses(spark, table_dir)
    history = jobs.report_history(spark, table_dir).cache()
    clocks = sorted(r[0] for r in history.select("clock").distinct().collect())
    assert len(clocks) > 10
    midnight = next(c for c in clocks if c.hour == 0)
    for clock in (clocks[0], midnight, clocks[len(clocks) // 2], clocks[-1]):
        known = responses.where(clock_of(F.col("landed_at")) <= F.lit(clock).cast("timestamp_ntz"))
        alone = reports.union_reports(reports.all_reports(lake_rows(known), clock))
        assert multiset(history.where(F.col("clock") == F.lit(clock)).drop("clock").collect()) == multiset(alone.collect())


def response(i, polled, landed, *trends):
    """A made-up response; times are minutes after 09:00 UTC, 10:00 local."""
    at = lambda minutes: dt.datetime(2026, 3, 2, 9, 0, 5) + dt.timedelta(minutes=minutes)
    listed = [{"name": n, "tweet_volume": v} for n, v in trends]
    return (i, 1, "c", 7, at(polled), at(landed), 200, json.dumps([{"as_of": f"{at(polled).isoformat()}Z", "trends": listed}]))


def landed(spark, tmp_path, *rows):
    spark.createDataFrame(list(rows), schemas.RESPONSES).write.mode("overwrite").parquet(str(tmp_path / "trend_responses.parquet"))
    return str(tmp_path)


def test_corrections(spark, tmp_path):
    on_time = [response(i, 15 * i, 15 * i, ("#a", None), ("b", 20000)) for i in range(4)]
    assert jobs.report_corrections(spark, landed(spark, tmp_path, *on_time)).count() == 0
    late = response(9, 15, 40, ("#a", None), (None, None))  # replaces the second poll two clocks later, without b
    got = jobs.report_corrections(spark, landed(spark, tmp_path, *on_time, late)).collect()
    ten = dt.datetime(2026, 3, 2, 10)
    assert {tuple(r) for r in got} == {
        (ten + QUARTER, "top_trending_1hr", 7, "b", 0.5, 0.25),
        (ten + QUARTER, "emerging_trends_1hr", 7, None, 0.0, 0.25),
    }


def test_a_clock_computed_again_replaces_only_its_rows(spark, tmp_path):
    rows = [response(i, 15 * i, 15 * i, ("#a", None)) for i in range(4)]
    table, root = spark.createDataFrame(rows, schemas.RESPONSES), str(tmp_path / "history")
    store_history(table, root)
    before = multiset(read_history(spark, root).collect())
    ten = dt.datetime(2026, 3, 2, 10)
    store_history(table, root, (ten + QUARTER, ten + QUARTER))
    assert multiset(read_history(spark, root).collect()) == before
    store_history(table.where("response_id < 0"), root, (ten, ten))
    left = multiset(read_history(spark, root).collect())
    assert left == {k: n for k, n in before.items() if k[0] != ten} and left != before
    store_history(table.where("false"), str(tmp_path / "none"))
    assert read_history(spark, str(tmp_path / "none")).count() == 0


def test_durations_shuffle_whole_snapshots_only(spark):
    from trendlake.operators.history import durations, rows_at_clocks

    known = "place_id long, as_of timestamp, trends array<struct<name:string,tweet_volume:long,url:string>>, since timestamp_ntz, until timestamp_ntz"
    ten = dt.datetime(2026, 3, 2, 10)
    rows = durations(rows_at_clocks(spark.createDataFrame([], known), (ten, ten + QUARTER)))
    planned = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert len(planned) == 1 and "hashpartitioning(reading" in planned[0]


def test_each_clock_is_stored_as_one_file_without_another_shuffle(spark, tmp_path):
    rows = [response(i, 15 * i, 15 * i, ("#a", None), ("b", 20000)) for i in range(12)]
    store_history(spark.createDataFrame(rows, schemas.RESPONSES), str(tmp_path), (dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 5, 10)))
    files = [path.parent for path in tmp_path.glob("day=*/at=*/*.parquet")]
    assert len(files) == len(set(files)) == 3 * 96 + 1


def test_rows_are_repeated_for_clocks_only_after_grouping(spark):
    from trendlake.operators.history import durations, latest, rows_at_clocks, snapshots_as_known
    from trendlake.operators.snapshots import valid_responses

    ten = dt.datetime(2026, 3, 2, 10)
    # Names that are null or listed twice, and a copy of the first poll that lands half an hour later; all made up.
    table = [response(1, 0, 0, (None, None), (None, None), ("b", 5)), response(2, 0, 30, ("b", 7)), response(3, 15, 15, ("b", 9))]
    known = snapshots_as_known(valid_responses(spark.createDataFrame(table, schemas.RESPONSES)))
    rows = rows_at_clocks(known, (ten, ten + 7 * QUARTER)).cache()
    # The first list's three rows are out of date after half an hour; the others are read in two clock hours.
    assert rows.count() == 3 + 2 + 2
    hours = {(r["clock"], r["report"], r["name"]): r["hours"] for r in durations(rows).collect()}
    assert hours == {
        **{(ten + i * QUARTER, "emerging_trends_1hr", None): 0.5 for i in range(2)},
        **{(ten + i * QUARTER, "top_trending_1hr", "b"): 0.25 if i == 0 else 0.5 for i in range(8)},
    }
    # Each category shows its own newest poll.
    shown = {(r["clock"], r["report"], r["name"]): r["tweet_volume"] for r in latest(rows, 42, replace(DEFAULT, fractions=dict.fromkeys(DEFAULT.fractions, 1.0))).collect()}
    assert shown == {
        **{(ten + i * QUARTER, "emerging_trends", None): None for i in range(2)},
        **{(ten + i * QUARTER, "top_trending", "b"): 5 if i == 0 else 9 for i in range(4)},
    }
