"""Hand-checked reports over six small made-up polls of one place.

The polls cover ties at the median, a name listed twice, an inner '#',
null volumes, empty and null names, a missed poll, midnight, and bodies the
ingest must skip.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.operators import reports, topics
from trendlake.operators.snapshots import counted_snapshots, flatten
from trendlake.plans.ingest import lake_rows
from trendlake.sources.responses import quarantine

PLACE = 880000001

# Made-up polls: UTC snapshot time and (name, volume) in list order.
POLLS = [
    ("2023-04-01T07:45:07Z", [("Alpha", 90000), ("Beta", 10000)]),
    ("2023-04-01T08:45:07Z", [("Alpha", 50000), ("Beta", 30000), ("Gamma", 10000), ("Delta", None), ("#One", None)]),
    ("2023-04-01T09:00:07Z", [("Alpha", 20000), ("Beta", 20000), ("Delta", None), ("#One", 99000)]),
    (
        "2023-04-01T09:15:07Z",
        [("Alpha", 60000), ("Alpha", 55000), ("Beta", 20001), ("Gamma", 12000), ("Delta", None), ("C# tips", None), ("#One", 100000), ("#Two", None)],
    ),
    ("2023-04-01T22:45:07Z", [("Alpha", 10000)]),
    ("2023-04-01T23:00:07Z", [("Alpha", 11000), ("", None), (None, None)]),
]

# Made-up bodies the ingest must skip: empty list, cut-off text, bad time, no trends, error object, no body.
BAD = ["[]", '[{"as_of": "2023-04-01T09:15:07Z", "trends": [{"name": "x"', '[{"as_of": "nope", "trends": [{"name": "x"}]}]',
       '[{"as_of": "2023-04-01T09:30:07Z", "trends": []}]', '{"errors": [{"code": 88}]}', None]


def _body(as_of, trends):
    items = []
    for name, volume in trends:
        item = {"name": name, "url": "http://example.invalid", "promoted_content": None, "query": name}
        if volume is not None or name == "Delta":
            item["tweet_volume"] = volume
        items.append(item)
    return json.dumps([{"as_of": as_of, "created_at": as_of, "locations": [{"name": "X", "woeid": PLACE}], "trends": items}])


def _responses(spark, polls=POLLS):
    rows = []
    landed = dt.datetime(2023, 4, 1, 12, 0, tzinfo=dt.timezone.utc)
    for i, (as_of, trends) in enumerate(polls):
        rows.append((i + 1, 1, "col-00", PLACE, landed, landed, 200, _body(as_of, trends)))
    for j, body in enumerate(BAD):
        rows.append((100 + j, 1, "col-00", PLACE, landed, landed, 200 if body else 504, body))
    return spark.createDataFrame(rows, schemas.RESPONSES)


@pytest.fixture(scope="module")
def lake(spark):
    return lake_rows(_responses(spark)).cache()


def _pairs(df, value):
    return sorted(((r["name"], r[value]) for r in df.collect()), key=str)


def test_lake_row_counts(lake):
    counts = {r["category"]: r["count"] for r in lake.groupBy("category").count().collect()}
    assert counts == {"emerging_trends": 6, "hashtags": 4, "top_trending": 9, "low_trending": 4, "trending": 13}


def test_bad_bodies_are_quarantined(spark):
    reasons = sorted(r["reason"] for r in quarantine(_responses(spark)).collect())
    assert reasons == sorted(["no_payload", "not_json", "bad_as_of", "no_trends", "no_payload", "null_body"])


NOW = dt.datetime(2023, 4, 1, 10, 20)


@pytest.mark.parametrize(
    "category,want",
    [
        ("top_trending", [("Alpha", 60000)]),
        ("low_trending", [("Beta", 20001), ("Gamma", 12000)]),
        ("emerging_trends", [("C# tips", None), ("Delta", None)]),
        ("hashtags", [("#One", 100000), ("#Two", None)]),
    ],
)
def test_latest_reports(lake, category, want):
    got = reports.latest(lake, NOW, category, sample=False)
    assert sorted(_pairs(got, "tweet_volume"), key=str) == sorted(want, key=str)
    assert {(r["date"], r["hour"]) for r in got.collect()} == {(dt.date(2023, 4, 1), 10)}


@pytest.mark.parametrize(
    "category,want",
    [
        ("top_trending", [("Alpha", 1.0), ("Beta", 0.5)]),
        ("low_trending", [("Beta", 0.25), ("Gamma", 0.5)]),
        ("emerging_trends", [("C# tips", 0.25), ("Delta", 0.75)]),
        ("hashtags", [("#One", 0.75), ("#Two", 0.25)]),
    ],
)
def test_duration_reports(lake, category, want):
    assert _pairs(reports.duration(lake, NOW, category), "hour") == want


def test_missed_poll(lake):
    later = dt.datetime(2023, 4, 1, 11, 5)
    for category in ("top_trending", "low_trending", "emerging_trends", "hashtags"):
        assert reports.latest(lake, later, category, sample=False).count() == 0
    assert _pairs(reports.duration(lake, later, "top_trending"), "hour") == [("Alpha", 0.75), ("Beta", 0.25)]


def test_midnight(lake):
    after = dt.datetime(2023, 4, 2, 0, 5)
    assert _pairs(reports.duration(lake, after, "top_trending"), "hour") == [("Alpha", 0.25)]
    assert reports.recent_hours(lake.where("category = 'top_trending'"), after, cross_midnight=True).count() == 2
    emerging = [(r["name"], r["hour"]) for r in reports.duration(lake, after, "emerging_trends").collect()]
    assert sorted(emerging, key=str) == sorted([("", 0.25), (None, 0.25)], key=str)


def test_fallback_per_category(spark):
    swapped = list(POLLS)
    swapped[2] = (POLLS[3][0], POLLS[2][1])
    swapped[3] = (POLLS[2][0], POLLS[3][1])
    lake = lake_rows(_responses(spark, swapped))
    assert _pairs(reports.latest(lake, NOW, "top_trending", sample=False), "tweet_volume") == [("Alpha", 20000), ("Beta", 20000)]
    assert _pairs(reports.latest(lake, NOW, "low_trending", sample=False), "tweet_volume") == [("Beta", 20001), ("Gamma", 12000)]


def test_partition_laws(lake):
    obs = lake.groupBy("as_of", "pos").agg({"category": "collect_set"}).collect()
    for row in obs:
        cats = set(row[2])
        assert len(cats & {"hashtags", "emerging_trends", "top_trending", "low_trending"}) == 1
        assert ("trending" in cats) == bool(cats & {"top_trending", "low_trending"})


def test_sample_is_subset_and_ignores_partitioning(lake):
    one = reports.bernoulli_sample(lake.coalesce(1), 42)
    many = reports.bernoulli_sample(lake.repartition(7), 42)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    assert one.subtract(lake).count() == 0


def test_laws_on_landed_snapshots(spark, sf001):
    from pyspark.sql import functions as F

    from trendlake.plans import jobs

    stats = jobs.snapshot_stats(spark, sf001)
    broken = stats.where(
        (F.col("hashtags") + F.col("emerging") + F.col("top") + F.col("low") != F.col("trends"))
        | (F.col("top") < F.col("low"))
        | ((F.col("top") + F.col("low") > 0) & F.col("median_volume").isNull())
    )
    assert stats.count() > 0 and broken.count() == 0
    fanout = jobs.category_fanout(spark, sf001)
    trending = fanout.where("category = 'trending'").count()
    assert trending == fanout.where("category IN ('top_trending', 'low_trending')").count()
    assert fanout.where("category <> 'trending'").count() == jobs.trends_flatten(spark, sf001).count()


def test_unseeded_sample_is_a_subset(lake):
    drawn = reports.latest(lake, NOW, "low_trending", seed=None)
    full = reports.latest(lake, NOW, "low_trending", sample=False)
    assert drawn.subtract(full).count() == 0


def _seen(minute, name, category, place=7):
    """One made-up lake row of 09:`minute`."""
    at = dt.datetime(2026, 3, 2, 9, minute)
    return (place, at, 0, name, None, at.date(), 10, minute, category)


def test_lifecycle_stages(spark):
    rows = [
        _seen(0, "Alpha", "emerging_trends"),
        _seen(15, "Alpha", "low_trending"),
        _seen(15, "Alpha", "top_trending"),  # listed twice: the top half counts
        _seen(45, "Alpha", "top_trending"),  # a missed poll does not end the stage
        _seen(50, "Alpha", "emerging_trends"),
        _seen(0, None, "emerging_trends"),
        _seen(0, "#One", "hashtags"),
    ]
    found = topics.lifecycle(spark.createDataFrame(rows, schemas.LAKE)).orderBy("stage").collect()
    assert [(r.name, r.stage, r.category, r.first_seen.minute, r.last_seen.minute, r.hours) for r in found] == [
        ("Alpha", 1, "emerging_trends", 0, 0, 0.25),
        ("Alpha", 2, "top_trending", 15, 45, 0.5),
        ("Alpha", 3, "emerging_trends", 50, 50, 0.25),
    ]


def test_breakthroughs_need_an_earlier_quarter_hour(spark):
    rows = [
        _seen(0, "Alpha", "trending", place=8),
        _seen(0, "Alpha", "trending", place=7),
        _seen(31, "Alpha", "trending", place=PLACE),
        _seen(30, "Beta", "trending", place=7),  # same quarter hour as the country
        _seen(31, "Beta", "trending", place=PLACE),
        _seen(0, "Gamma", "trending", place=7),  # never national
        _seen(0, "Delta", "trending", place=PLACE),
    ]
    found = topics.breakthroughs(spark.createDataFrame(rows, schemas.LAKE), F.lit(PLACE)).collect()
    assert [(r.name, r.first_place_id, r.towns, r.lead_minutes) for r in found] == [("Alpha", 7, 2, 31)]


def test_sessions_and_rises_between_consecutive_snapshots(spark):
    polls = [  # made-up polls of one place: Alpha misses the third
        ("2023-04-01T09:00:07Z", [("Alpha", 10000), ("Beta", 40000)]),
        ("2023-04-01T09:15:07Z", [("Alpha", 30000), ("Beta", 50000)]),
        ("2023-04-01T09:30:07Z", [("Beta", 45000)]),
        ("2023-04-01T09:45:07Z", [("Alpha", 90000), ("Beta", 45000)]),
    ]
    numbered = flatten(topics.number_snapshots(counted_snapshots(_responses(spark, polls))), keep=("seq",))
    found = {(r.name, r.session_start.minute, r.session_end.minute, r.snapshots, r.peak_volume) for r in topics.sessions(numbered).collect()}
    assert found == {("Alpha", 0, 15, 2, 30000), ("Alpha", 45, 45, 1, 90000), ("Beta", 0, 45, 4, 50000)}
