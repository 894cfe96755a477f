"""Report tables published together: readers stay on the last complete release; runs are made up."""

import datetime as dt

import pytest

from trendlake.operators import runs
from trendlake.operators.history import REPORTS

TEN = dt.datetime(2026, 3, 2, 10)
QUARTER = dt.timedelta(minutes=15)


def test_what_readers_saw(spark):
    # 09:00 UTC is 10:00 local time.
    at = lambda i, minutes=0: dt.datetime(2026, 3, 2, 9, minutes) + i * QUARTER
    columns = "run_id long, scheduled_at timestamp, report_exit_code int"
    made = [(1, at(0), None), (2, at(1), 0), (3, at(1, 3), 1), (4, at(2), 1), (5, at(4), None), (6, at(5), 0)]
    history = [(TEN + i * QUARTER, "hashtags", 7, name, None, 10, None, None) for i in (0, 1, 2) for name in "ab"]
    got = runs.releases(spark.createDataFrame(made, columns), spark.createDataFrame(history, REPORTS)).collect()
    clock = lambda i: TEN + i * QUARTER
    assert sorted(tuple(r) for r in got if r["shown_clock"]) == [
        (clock(1), True, clock(1), 0, 2),
        (clock(2), False, clock(1), 15, 2),
        (clock(4), False, clock(1), 45, 2),
        (clock(5), True, clock(5), 0, 0),
    ]
    assert [tuple(r) for r in got if not r["shown_clock"]] == [(clock(0), False, None, None, 0)]
