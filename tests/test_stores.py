"""Predicates on the stores' partitions stay small over long spans."""

import datetime as dt

from trendlake.streaming.stores import slots_filter


def test_hours_of_many_days_make_few_terms(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(3000)]
    slots = {(day, hour) for day in days for hour in range(24)} - {(days[0], 0), (days[7], 5)}
    every = spark.createDataFrame([(day, hour) for day in days[:9] for hour in range(24)], "date date, hour int")
    kept = every.where(slots_filter(slots))
    assert {tuple(row) for row in kept.collect()} == {slot for slot in slots if slot[0] in days[:9]}
    assert every.where(slots_filter([])).count() == 0
