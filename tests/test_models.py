"""Breakout scores: right examples and labels, and ranking better than chance on held-out days."""

import datetime as dt

import pytest

from compare import duckdb_rows
from trendlake.plans import jobs, duckdb_sql


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    if not pos or not neg:
        return None
    ordered = sorted(pairs, key=lambda p: p[0])
    ranks, i = {}, 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2.0
        i = j
    pos_ranks = sum(ranks[k] for k, (_, y) in enumerate(ordered) if y)
    return (pos_ranks - len(pos) * (len(pos) + 1) / 2.0) / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_breakout_auc_and_labels(spark, data_root, folder):
    table_dir = str(data_root / folder)
    rows = jobs.breakout_classifier(spark, table_dir).collect()
    assert rows
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    _, expected = duckdb_rows(table_dir, duckdb_sql.BREAKOUT_LABELS_SQL)
    labels = {(p, naive(a), n): y for p, a, n, y in expected}
    got = {(r["place_id"], r["as_of"], r["name"]): r["label"] for r in rows}
    newest = max(k[1] for k in labels)
    want = {k: y for k, y in labels.items() if k[1] >= newest - dt.timedelta(days=7)}
    assert got == want
    assert auc([(r["score"], r["label"]) for r in rows]) >= 0.55


def test_forecast_holds_up_on_later_data(spark, sf001):
    from pyspark.sql import functions as F

    from trendlake.operators import models

    lake = jobs.ingest_responses(spark, sf001)
    forecasts, damping = models.volume_forecast(lake)
    rows = forecasts.where(F.col("actual_volume").isNotNull()).collect()
    assert rows and damping in models.DAMPING
    split = sorted(r["as_of"] for r in rows)[int(0.7 * len(rows))]
    held = [r for r in rows if r["as_of"] >= split and r["actual_volume"] > 0 and r["forecast_volume"] > 0]
    import math

    model = sum(abs(math.log(r["forecast_volume"]) - math.log(r["actual_volume"])) for r in held) / len(held)
    persistence = sum(abs(math.log(r["tweet_volume"]) - math.log(r["actual_volume"])) for r in held) / len(held)
    assert model <= persistence * 1.05
    assert forecasts.count() == lake.where("category = 'trending' AND name IS NOT NULL").select("place_id", "name", "as_of").distinct().count()
