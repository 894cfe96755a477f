"""Instants and local wall-clock time, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant with an explicit zone: `Z` or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"



def parse_utc(text: Column) -> Column:
    """Parse ISO-8601 text with a zone designator as an instant; null if it does not parse."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def utc_wall_clock(instant: Column) -> Column:
    """The instant as a zoneless UTC wall-clock time, without consulting the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def to_local(instant: Column, tz: str) -> Column:
    """The instant as zoneless wall-clock time in zone `tz`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(instant))


def local_parts(instant: Column, tz: str) -> dict[str, Column]:
    """Local date, hour and minute of an instant."""
    local = to_local(instant, tz)
    return {
        "date": F.to_date(local),
        "hour": F.hour(local).cast("int"),
        "minute": F.minute(local).cast("int"),
    }


def local_instant(local: dt.datetime, tz: str) -> Column:
    """The instant at which the wall clock in `tz` reads `local`, as a literal built from epoch microseconds."""
    aware = local.replace(tzinfo=ZoneInfo(tz))
    micros = (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def as_local_datetime(now) -> dt.datetime:
    """Accept a datetime or ISO text for a report clock."""
    if isinstance(now, dt.datetime):
        return now.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(now)).replace(tzinfo=None)
