"""Turning row counts into time at the poll cadence."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hours(count: Column, cadence_minutes: int = 15) -> Column:
    """Each row stands for one poll interval: `count * cadence / 60`, exact for quarters."""
    return count.cast("double") * F.lit(cadence_minutes / 60.0)
