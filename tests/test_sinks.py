"""Published tables are replaced in full, in folders and in the catalog, even by an empty report."""

import datetime as dt

from compare import multiset
from trendlake.operators import reports
from trendlake.plans import jobs
from trendlake.sources.lake import read_day, read_lake, write_lake
from trendlake.sources.warehouse import publish, read_published


def plan_text(df):
    """The formatted physical plan, with metadata strings long enough to hold every filter."""
    session = df.sparkSession
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    jvm = session.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_publish_replaces_folder_and_catalog_tables(spark, sf001, tmp_path):
    report = jobs.top_trending_1hr(spark, sf001)
    older = jobs.top_trending_1hr(spark, sf001, now=dt.datetime(2026, 3, 2, 9, 10))
    for root in (str(tmp_path), None):
        publish(older, "top_trending_1hr", root)
        publish(report, "top_trending_1hr", root)
        assert multiset(read_published(spark, "top_trending_1hr", root).collect()) == multiset(report.collect())
        publish(report.limit(0), "top_trending_1hr", root)
        assert read_published(spark, "top_trending_1hr", root).count() == 0


def test_day_scan_prunes_partitions_and_tolerates_missing_days(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    write_lake(jobs.ingest_responses(spark, sf001), root)
    day = read_day(spark, root, dt.date(2026, 3, 2), ["hashtags"])
    plan = plan_text(day)
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "2026-03-02" in filters[0] and "hashtags" in filters[0]
    assert read_day(spark, root, dt.date(2020, 1, 1), ["hashtags"]).count() == 0
    assert read_lake(spark, str(tmp_path / "nothing")).count() == 0


def test_report_plan_prunes_and_stays_in_the_jvm(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    write_lake(jobs.ingest_responses(spark, sf001), root)
    now = dt.datetime(2026, 3, 2, 18, 15)
    plan = plan_text(reports.duration(read_lake(spark, root), now, "top_trending"))
    partition = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert partition and "top_trending" in partition[0] and "2026-03-02" in partition[0]
    assert pushed and "hour" in pushed[0]
    assert "Python" not in plan and "ArrowEval" not in plan


def test_retention_drops_only_expired_dates(spark, sf001):
    from trendlake.plans import retention, workspace

    root = workspace.fresh_folder(spark, "retention-test")
    write_lake(jobs.ingest_responses(spark, sf001), root)
    write_lake(jobs.legacy_lake_import(spark, sf001), root, "legacy")
    before = read_lake(spark, root)
    today = dt.date(2026, 3, 2)
    want = multiset(retention.retain(before, today).collect())
    dropped = retention.expire(spark, root, today)
    assert dropped and all(d < "date=2026-02-01" for d in dropped)
    assert multiset(read_lake(spark, root).collect()) == want


def test_retention_refuses_folders_it_did_not_make(spark, tmp_path):
    import pytest

    from trendlake.plans.workspace import delete_own

    (tmp_path / "keep").mkdir()
    with pytest.raises(PermissionError):
        delete_own(spark, str(tmp_path / "keep"))
    assert (tmp_path / "keep").exists()


class Recorder:
    """Stands in for a DataFrame and its writer and notes what is called on them."""

    def __init__(self):
        self.calls = []

    @property
    def write(self):
        return self

    def __getattr__(self, method):
        def call(*args, **kwargs):
            self.calls.append((method, args, kwargs))
            return self

        return call


def test_warehouse_tables_are_addressed_by_option():
    report = Recorder()
    publish(report, "hashtags", fmt="jdbc", options={"dbtable": "trends.{table}", "user": "reports"})
    assert ("format", ("jdbc",), {}) in report.calls and ("mode", ("overwrite",), {}) in report.calls
    assert ("options", (), {"dbtable": "trends.hashtags", "user": "reports"}) in report.calls
    assert report.calls[-1] == ("save", (), {})


def test_expired_parts_are_listed_and_stay(spark, tmp_path, capsys):
    from trendlake import schemas
    from trendlake.__main__ import main

    def row(day, category):  # made-up sightings
        return (7, dt.datetime(2026, 3, day, 12), 0, "Alpha", None, dt.date(2026, 3, day), 13, 0, category)

    root = str(tmp_path / "lake")
    rows = [row(1, "hashtags"), row(1, "hashtags"), row(2, "trending"), row(3, "trending")]
    write_lake(spark.createDataFrame(rows, schemas.LAKE), root)
    main(["expired", "--lake", root, "--today", "2026-04-01"])
    assert capsys.readouterr().out.splitlines() == ["2026-03-01\thashtags\t31\t2", "2026-03-02\ttrending\t30\t1"]
    assert read_lake(spark, root).count() == 4
