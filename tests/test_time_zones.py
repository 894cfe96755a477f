"""Results do not depend on the session time zone."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.plans import jobs


def _fingerprint(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name).cast("string")
        for f in df.schema.fields
    ]
    return sorted(tuple(r) for r in df.select(cols).collect())


def test_session_zone_plays_no_part(spark, sf001):
    names = ["top_trending_1hr", "top_by_volume_2h", "emerging_last_hour", "hashtags", "local_timestamp", "snapshot_stamp"]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: _fingerprint(getattr(jobs, n)(spark, sf001)) for n in names}
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = {n: _fingerprint(getattr(jobs, n)(spark, sf001)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert utc == other
