"""Streams stopped and restarted between batches end where the batch jobs do."""

import pyarrow.parquet as pq
import pytest

from compare import multiset
from trendlake.plans import jobs
from trendlake.sources.lake import read_lake


def _land(table_dir, landing, parts):
    """Split the landed table, in landing order, into `parts` files; return a function adding them."""
    table = pq.read_table(f"{table_dir}/trend_responses.parquet")
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]

    def add(indexes):
        for i in indexes:
            pq.write_table(chunks[i], f"{landing}/part-{i:04d}.parquet")

    return add


@pytest.fixture(scope="module")
def landed(tmp_path_factory, sf001):
    landing = tmp_path_factory.mktemp("landing")
    return str(landing), _land(sf001, str(landing), 6)


def test_replaying_a_batch_changes_nothing(spark, sf001, tmp_path):
    from trendlake.plans.ingest import lake_rows
    from trendlake.sources.lake import write_lake
    from trendlake.plans import tables

    root = str(tmp_path / "lake")
    rows = lake_rows(tables.responses(spark, sf001))
    write_lake(rows, root)
    before = multiset(read_lake(spark, root).collect())
    write_lake(rows, root)
    assert multiset(read_lake(spark, root).collect()) == before
    # Rewriting one hour of snapshots replaces that hour and leaves the rest of its day.
    first = rows.orderBy("date", "hour").select("date", "hour").first()
    hour_rows = rows.where((rows.date == first["date"]) & (rows.hour == first["hour"]))
    write_lake(hour_rows, root)
    assert multiset(read_lake(spark, root).collect()) == before


def _in_folder(table_dir, root):
    """A copy of the landed table under `root` as a folder of three files."""
    folder = root / "trend_responses.parquet"
    folder.mkdir()
    _land(table_dir, str(folder), 3)(range(3))
    return str(root)


@pytest.mark.parametrize("name", ["stream_collector_health", "trend_alerts", "stream_hourly_counts", "stream_latest_per_place", "stream_refresh", "stream_sliding_duration", "stream_snapshot_dedup"])
def test_table_in_a_folder_is_streamed(spark, sf0001, tmp_path, name):
    query = getattr(jobs, name)
    want = query(spark, sf0001).collect()
    assert want and multiset(query(spark, _in_folder(sf0001, tmp_path)).collect()) == multiset(want)


@pytest.mark.parametrize("name", ["stream_hourly_counts", "stream_latest_per_place", "stream_sliding_duration", "stream_snapshot_dedup"])
def test_stream_without_responses_gives_no_rows(spark, sf0001, tmp_path, name):
    none = pq.read_table(f"{sf0001}/trend_responses.parquet").slice(0, 0)
    pq.write_table(none, str(tmp_path / "trend_responses.parquet"))
    assert getattr(jobs, name)(spark, str(tmp_path)).collect() == []
