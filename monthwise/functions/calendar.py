"""Calendar column expressions: month floors, month ends and whole-day bounds.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Bounds given as Python dates become literals that Catalyst
folds and pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from calendar import monthrange

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month columns of the report, January first.
MONTH_COLUMNS = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

# The same columns under the headings that the Spanish dashboard shows.
MONTH_HEADINGS_ES = (
    "ENE", "FEB", "MAR", "ABR", "MAY", "JUN",
    "JUL", "AGO", "SEP", "OCT", "NOV", "DIC",
)


def date_lit(day: dt.date | None) -> Column:
    """A date literal for any year 1-9999 (built from ISO text, folded by Catalyst)."""
    if day is None:
        return F.lit(None).cast("date")
    return F.lit(day.isoformat()).cast("date")


def timestamp_ntz_lit(instant: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal: a wall-clock time, never moved by a time zone."""
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def as_column(value: Column | dt.date | str | None) -> Column:
    """A date given as a Column, a ``datetime.date`` or a column name."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return date_lit(value)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or a ``timestamp_ntz`` (no zone shift)."""
    return F.trunc(as_column(col), "MM")


def month_end(col: Column | str) -> Column:
    """Last day of the month of a date or a ``timestamp_ntz``."""
    return F.last_day(as_column(col))


def day_start(day: Column | dt.date | str) -> Column:
    """Midnight opening a day, as a ``timestamp_ntz``."""
    return as_column(day).cast("timestamp_ntz")


def next_day_start(day: Column | dt.date | str) -> Column:
    """Midnight closing a day, i.e. the exclusive upper bound of that whole day."""
    return F.date_add(as_column(day), 1).cast("timestamp_ntz")


def month_index(col: Column | str) -> Column:
    """Months since year 0: consecutive months differ by one."""
    c = as_column(col)
    return F.year(c) * 12 + F.month(c) - 1


def months_spanned(start: Column | str, end: Column | str) -> Column:
    """Calendar months from ``start``'s month to ``end``'s month, both included."""
    return (month_index(end) - month_index(start) + 1).cast("int")


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def last_of_month(day: dt.date) -> dt.date:
    return day.replace(day=monthrange(day.year, day.month)[1])
