"""Versions, archive, alerts and survival over small tables; all responses are made up."""

import datetime as dt
import json

import pytest

from compare import multiset
from trendlake import schemas
from trendlake.operators import snapshots, topics
from trendlake.plans import archive, versions, workspace
from trendlake.plans.compaction import compact
from trendlake.plans.ingest import ingest, lake_rows
from trendlake.sources.lake import read_lake, write_lake
from trendlake.streaming import alerts

START = dt.datetime(2026, 3, 2, 9, 0, 5)


def response(i, minutes, landed, *trends, place=7):
    at = lambda m: START + dt.timedelta(minutes=m)
    listed = [{"name": n, "tweet_volume": v} for n, v in trends]
    return (i, 1, "c", place, at(landed), at(landed), 200, json.dumps([{"as_of": f"{at(minutes).isoformat()}Z", "trends": listed}]))


def table(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.RESPONSES)


def local(minutes):
    """The local time, an hour ahead of UTC, so many minutes after the start."""
    return START + dt.timedelta(hours=1, minutes=minutes)


FIRST = response(1, 0, 1, ("#a", None), ("b", 20000))
OTHER = response(2, 15, 16, ("b", 20000), ("c", None))
LATER = response(3, 0, 300, ("b", 30000))


def test_versions(spark, tmp_path):
    root = str(tmp_path / "lake")
    same_moment = response(0, 0, 300, ("x", 5))
    ingest(spark, table(spark, LATER, FIRST, FIRST, OTHER, same_moment), root)
    found = sorted(tuple(r) for r in versions.versions(spark, root).select("version", "response_id", "topics", "valid_to").collect())
    assert [r[:3] for r in found] == [(1, 1, 2), (1, 2, 2), (2, 3, 1)]
    assert [r[3] is None for r in found] == [False, True, True]


@pytest.mark.parametrize("compacted", [False, True])
def test_restore(spark, tmp_path, compacted):
    root = str(tmp_path / "lake")
    # A snapshot that another job wrote, of which no response is stored.
    found = lake_rows(table(spark, response(9, 30, 31, ("old", 7))))
    write_lake(found, root)
    ingest(spark, table(spark, FIRST, OTHER, LATER), root)
    if compacted:
        compact(spark, root, local(5 * 24 * 60))
    for moment, landed in ((20, [FIRST, OTHER]), (5, [FIRST]), (400, [OTHER, LATER])):
        rows = lake_rows(table(spark, *landed))
        assert multiset(versions.lake_at(spark, root, local(moment)).collect()) == multiset(rows.collect())
    assert len(versions.restore(spark, root, local(20))) == 1
    before = lake_rows(table(spark, FIRST, OTHER)).unionByName(found)
    assert multiset(read_lake(spark, root).collect()) == multiset(before.collect())
    assert versions.restore(spark, root, local(400)) == []


def test_archive(spark):
    root = workspace.fresh_folder(spark, "test-archive")
    lake, store, days = f"{root}/lake", f"{root}/days", 24 * 60
    write_lake(lake_rows(table(spark, FIRST, OTHER, response(4, 40 * days, 40 * days, ("new", 1)))), lake)
    today = START.date() + dt.timedelta(days=30)
    assert archive.archive_and_expire(spark, lake, store, today - dt.timedelta(days=1)) == []
    assert archive.read_archive(spark, store).count() == 0
    assert archive.archive_and_expire(spark, lake, store, today) == ["date=2026-03-02"]
    expected = {("#a", 0.25, None, 0), ("b", 0.5, 20000, 0), ("c", 0.25, None, 1)}
    read = lambda: {tuple(r) for r in archive.read_archive(spark, store).drop("place_id", "date").collect()}
    assert read() == expected
    assert {r["name"] for r in read_lake(spark, lake).collect()} == {"new"}
    assert archive.archive_and_expire(spark, lake, store, today) == []
    assert read() == expected
    # One late snapshot of the deleted day adds to its archive and takes nothing away.
    write_lake(lake_rows(table(spark, LATER)), lake)
    archive.archive_and_expire(spark, lake, store, today)
    assert read() == (expected - {("b", 0.5, 20000, 0)}) | {("b", 0.5, 30000, 0)}


def test_survival(spark):
    lists = ["ab", "abcd", "abc", "ad", "a"]  # c lasts two quarters; d one, twice; a and b are as old as the table
    polls = [response(i, 15 * i, 15 * i, *((name, None) for name in names)) for i, names in enumerate(lists)]
    snaps = topics.number_snapshots(snapshots.counted_snapshots(table(spark, *polls)))
    rows = sorted(tuple(r)[2:] for r in topics.survival(snaps).collect())
    assert rows == [(1, 3, 2, pytest.approx(1 / 3)), (2, 1, 1, 0.0)]
    still_running = topics.number_snapshots(snapshots.counted_snapshots(table(spark, *polls[:3])))
    assert [tuple(r)[2:] for r in topics.survival(still_running).collect()] == [(1, 2, 1, 0.5)]


def test_empty_tables(spark):
    snaps = snapshots.counted_snapshots(table(spark))
    assert topics.survival(topics.number_snapshots(snaps)).count() == 0
    assert topics.local_topics(topics.listing_counts(snaps)).count() == 0
    assert alerts.alerts(table(spark)).count() == 0
