"""Lakes that others wrote, rewritten batches and compacted days; all responses are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import multiset
from trendlake import schemas
from trendlake.plans import compaction, jobs, tables
from trendlake.plans.ingest import ingest, lake_rows
from trendlake.sources.lake import read_lake, stored_parts, write_lake

START = dt.datetime(2026, 3, 2, 9, 0, 5)


def response(i, minutes, landed, *trends):
    at = lambda m: START + dt.timedelta(minutes=m)
    listed = [{"name": n, "tweet_volume": v} for n, v in trends]
    return (i, 1, "c", 7, at(landed), at(landed), 200, json.dumps([{"as_of": f"{at(minutes).isoformat()}Z", "trends": listed}]))


def table(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.RESPONSES)


POLLS = [response(i, 15 * i, 15 * i, ("#a", None), ("b", 20000), ("c", None)) for i in range(6)]


@pytest.mark.parametrize("batch", [None, "found"])
def test_ingest_into_a_lake_without_stored_responses(spark, tmp_path, batch):
    root = str(tmp_path / "lake")
    write_lake(lake_rows(table(spark, *POLLS[:3])), root, batch)
    # A new poll of the same hour, and a later copy of the first that has no hashtag.
    new = [POLLS[3], response(9, 0, 500, ("b", 30000))]
    expected = multiset(lake_rows(table(spark, *POLLS[:4], new[1])).collect())
    for _ in range(2):
        assert multiset(ingest(spark, table(spark, *new), root).collect()) == expected


def test_a_rewritten_batch_is_replaced_in_full(spark, tmp_path):
    for batch in (None, "b1"):
        root = str(tmp_path / f"lake-{batch}")
        write_lake(lake_rows(table(spark, *POLLS)), root, batch)
        again = lake_rows(table(spark, response(1, 0, 0, ("b", 5)))).where("category != 'hashtags'")
        write_lake(again, root, batch)
        # The other hour is a batch of its own by default, and part of the one named batch.
        kept = lake_rows(table(spark, *POLLS[4:])) if batch is None else again.limit(0)
        assert multiset(read_lake(spark, root).collect()) == multiset(again.unionByName(kept).collect())


def test_compaction(spark, tmp_path):
    root, days = str(tmp_path / "lake"), 24 * 60
    rows = [*POLLS, response(20, days, days, ("b", 5))]
    ingest(spark, table(spark, *rows), root)
    before = multiset(read_lake(spark, root).collect())
    midnight = dt.datetime(2026, 3, 5)
    assert compaction.compact(spark, root, midnight - dt.timedelta(minutes=1)) == []
    assert compaction.compact(spark, root, midnight) == ["2026-03-02"]
    files = {part: names for part, names in stored_parts(spark, root).items() if part[0] == "2026-03-02"}
    assert {part[2] for part in files} == {"day"} and all(len(names) == 1 for names in files.values())
    assert multiset(read_lake(spark, root).collect()) == before
    assert compaction.compact(spark, root, midnight) == []

    # A run that broke off after the copy was made: one category's rows are gone from the lake.
    day = read_lake(spark, root).where("date = '2026-03-02'")
    day.write.mode("overwrite").parquet(f"{root}/_compacting/2026-03-02")
    gone = spark.createDataFrame([], schemas.LAKE).drop("date", "category")
    gone.write.mode("overwrite").parquet(f"{root}/date=2026-03-02/category=hashtags/batch_id=day")
    assert compaction.compact(spark, root, midnight) == ["2026-03-02"]
    assert multiset(read_lake(spark, root).collect()) == before

    late = response(30, 15, 4 * days, ("b", 70000))
    expected = multiset(lake_rows(table(spark, *rows, late)).collect())
    assert multiset(ingest(spark, table(spark, late), root).collect()) == expected
    assert compaction.compact(spark, root, midnight) == ["2026-03-02"]
    assert multiset(read_lake(spark, root).collect()) == expected


def test_several_days_are_compacted_at_once(spark, tmp_path):
    root, day = str(tmp_path / "lake"), 24 * 60
    ingest(spark, table(spark, *(response(i, i * day, i * day, ("#a", None), ("b", 5)) for i in range(4))), root)
    before = multiset(read_lake(spark, root).collect())
    assert compaction.compact(spark, root, dt.datetime(2026, 3, 7)) == ["2026-03-02", "2026-03-03", "2026-03-04"]
    assert {part[2] for part in stored_parts(spark, root) if part[0] < "2026-03-05"} == {"day"}
    assert multiset(read_lake(spark, root).collect()) == before


def test_jobs_over_the_landed_tables(spark, sf0001):
    responses = tables.responses(spark, sf0001)
    whole = multiset(lake_rows(responses).collect())
    taken = jobs.lake_takeover(spark, sf0001).cache()
    assert multiset(taken.where("as_of is not null").collect()) == whole
    assert taken.where("as_of is null").count() == tables.old_lake(spark, sf0001).count()
    compacted = jobs.lake_compaction(spark, sf0001, now="2026-03-04T12:00").cache()
    assert multiset(compacted.drop("compacted").collect()) == whole
    assert {r[0] for r in compacted.where("compacted").select(F.col("date").cast("string")).distinct().collect()} == {"2026-03-01"}
