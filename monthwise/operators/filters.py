"""Row filters: the soft-delete flag and whole-day time ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.calendar import day_start, next_day_start


def active_rows(df: DataFrame, flag: str = "active") -> DataFrame:
    """Keep rows whose soft-delete flag is true; false and null both drop the row.

    Nothing is de-duplicated: a row stored twice is kept twice. The predicate is
    a plain column test, so it reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col(flag))


def within_days(
    df: DataFrame,
    start: dt.date | Column,
    end: dt.date | Column,
    ts: str = "occurred_at",
) -> DataFrame:
    """Keep rows whose time falls in whole days ``start`` .. ``end``, both included.

    The range is half-open on instants: from ``start`` at midnight up to, but
    not including, midnight after ``end``, so the end day counts to its last
    microsecond. A null time never qualifies. With date arguments the bounds are
    literals and are pushed into the scan; with columns they are evaluated per row.
    """
    t = F.col(ts)
    return df.where((t >= day_start(start)) & (t < next_day_start(end)))
