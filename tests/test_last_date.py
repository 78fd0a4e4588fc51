"""The last date there is works as a bound of a report."""

from __future__ import annotations

import datetime as dt

from monthwise.functions.calendar import last_of_month
from monthwise.operators.filters import within_days


def test_range_that_ends_with_the_last_date(spark):
    last = dt.date(9999, 12, 31)
    rows = spark.sql("select timestamp_ntz'9999-12-31 23:59:59.999999' as occurred_at")
    assert within_days(rows, dt.date(2024, 1, 1), last).count() == 1
    assert last_of_month(last) == last
