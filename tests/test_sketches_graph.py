"""Approximate statistics within their bounds, and the graph jobs against exact forms."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from compare import assert_same, duckdb_rows
from trendlake.plans import jobs, duckdb_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_forms(spark, data_root, folder):
    table_dir = str(data_root / folder)
    for name in ["heavy_hitter_topics", "cooccurring_topics"]:
        assert_same(getattr(jobs, name)(spark, table_dir), table_dir, getattr(duckdb_sql, f"{name.upper()}_SQL"))


def test_distinct_topics_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, duckdb_sql.EXACT_DISTINCT_TOPICS_SQL)
    exact = {d: (n, obs) for d, n, obs in exact}
    got = {r["date"]: r for r in jobs.distinct_topics_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, (n, obs) in exact.items():
        assert abs(got[day]["distinct_names"] - n) <= 0.05 * n
        assert got[day]["observations"] == obs


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_volume_quantiles_rank_error(spark, sf001):
    obs = jobs.snapshot_stamp(spark, sf001).join(jobs.trends_flatten(spark, sf001), ["place_id", "as_of", "pos"])
    groups = defaultdict(list)
    for r in obs.where("tweet_volume IS NOT NULL").select("place_id", "date", "tweet_volume").collect():
        groups[(r[0], r[1])].append(r[2])
    rows = jobs.volume_quantiles_approx(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r["place_id"], r["date"])]
        assert r["n"] == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, q, r[col]), (r, col)


def test_landing_lag_rank_error(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT response_id, collector, date_diff('microsecond', requested_at, landed_at) / 1e6 "
        f"FROM read_parquet('{sf001}/trend_responses.parquet')"
    ).fetchall()
    groups = defaultdict(list)
    for _, collector, lag in rows:
        groups[collector].append(lag)
    for r in jobs.landing_lag_quantiles(spark, sf001).collect():
        values = groups[r["collector"]]
        assert r["n"] == len(values)
        assert r["max_lag"] == pytest.approx(max(values))
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert _rank_ok(values, q, r[col]), (r, col)


def test_similar_places_bounds(spark, sf001):
    _, exact = duckdb_rows(sf001, duckdb_sql.EXACT_PLACE_JACCARD_SQL)
    exact = {(a, b): j for a, b, j in exact}
    got = {(r["place_a"], r["place_b"]): r["est_jaccard"] for r in jobs.similar_places(spark, sf001).collect()}
    for pair, j in exact.items():
        if j >= 0.35:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.25
        assert abs(est - exact[pair]) <= 0.05


def test_topic_clusters_are_components(spark, sf001):
    edges = [(r["name_a"], r["name_b"]) for r in jobs.cooccurring_topics(spark, sf001).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for v in list(parent):
        members[find(v)].add(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r["name"]: (r["cluster"], r["cluster_size"]) for r in jobs.topic_clusters(spark, sf001).collect()}
    assert got == want


def test_made_up_graph_components(spark):
    from trendlake.operators.graph import connected_components

    # Two chains and a pair, labelled out of order on purpose.
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("x", "z"), ("z", "y"), ("m", "n")], "name_a string, name_b string")
    got = {r["name"]: (r["cluster"], r["cluster_size"]) for r in connected_components(edges).collect()}
    assert got == {
        "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
        "x": ("x", 3), "y": ("x", 3), "z": ("x", 3), "m": ("m", 2), "n": ("m", 2),
    }


def test_long_chain_converges(spark):
    from trendlake.operators.graph import connected_components

    # A made-up path of 200 vertices, numbered so the least label starts at one end.
    names = [f"v{i:03d}" for i in range(200)]
    edges = spark.createDataFrame(list(zip(names[1:], names[:-1])), "name_a string, name_b string")
    got = {r["name"]: (r["cluster"], r["cluster_size"]) for r in connected_components(edges).collect()}
    assert got == {n: ("v000", 200) for n in names}


def _made_up_snapshots(spark, *rows):
    return spark.createDataFrame(list(rows), "place_id long, as_of timestamp, names array<string>")


def test_similar_places_of_made_up_lists(spark):
    from trendlake.operators.graph import similar_places

    at = dt.datetime(2026, 3, 31, 23, 45)
    got = similar_places(_made_up_snapshots(spark, (1, at, ["a", "b", "b", None]), (2, at, ["a", "b", "c"]), (3, at, ["x", "y"]), (4, at, ["a"])), min_names=2)
    assert [(r["place_a"], r["place_b"], round(r["est_jaccard"], 6)) for r in got.collect()] == [(1, 2, 0.666667)]


def test_pairs_are_counted_across_months_and_places(spark):
    from trendlake.operators.graph import cooccurring

    times = [dt.datetime(2026, 3, 31, 12), dt.datetime(2026, 4, 2, 12)]
    rows = [(place, at, ["b", "a", "a", None, f"only{place}"]) for place in (1, 2) for at in times]
    got = cooccurring(_made_up_snapshots(spark, *rows), min_snapshots=3).collect()
    assert [tuple(r) for r in got] == [("a", "b", 4, 2)]


def test_pairs_of_a_places_year_are_counted_before_they_are_shuffled(spark):
    from trendlake.operators.graph import cooccurring

    snapshots = spark.createDataFrame([], "place_id long, as_of timestamp, names array<string>")
    plan = cooccurring(snapshots)._jdf.queryExecution().optimizedPlan().toString()
    assert "date_trunc(year, as_of" in plan and "date_trunc(month" not in plan


def test_cluster_edges_are_counted_over_all_places_at_once(spark):
    from trendlake.operators.graph import cooccurrence_edges

    times = [dt.datetime(2026, 12, 31, 12), dt.datetime(2027, 1, 2, 12)]
    rows = [(place, at, ["b", "a", "a", None, f"only{place}"]) for place in (1, 2) for at in times]
    edges = cooccurrence_edges(_made_up_snapshots(spark, *rows), min_snapshots=3)
    assert [tuple(r) for r in edges.collect()] == [("a", "b", 4)]
    counts = [line for line in edges._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line and "count(1)" in line]
    assert counts and not any("place_id" in line for line in counts)
