"""Report periods: validation of requested dates, history bounds and month spines."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.calendar import (
    date_lit,
    first_of_month,
    last_of_month,
    month_end,
    month_start,
)
from monthwise.operators.filters import active_rows

# Names of the rules a report call can break, in the order they are checked.
START_MISSING = "start_missing"
END_MISSING = "end_missing"
NO_ACTIVE_HISTORY = "no_active_history"
START_AFTER_END = "start_after_end"

MESSAGES = {
    START_MISSING: "a start date is required when an end date is given",
    END_MISSING: "an end date is required when a start date is given",
    NO_ACTIVE_HISTORY: "no active history: there is no active, dated transaction to derive a period from",
    START_AFTER_END: "the start date is after the end date",
}


class ReportError(ValueError):
    """A report call that cannot run. ``code`` names the rule it breaks."""

    def __init__(self, code: str):
        super().__init__(MESSAGES[code])
        self.code = code


@dataclass(frozen=True)
class Period:
    """Whole days ``start`` .. ``end`` (both included) covered by a report."""

    start: dt.date
    end: dt.date

    @property
    def first_month(self) -> dt.date:
        return first_of_month(self.start)

    @property
    def last_month(self) -> dt.date:
        return first_of_month(self.end)

    @property
    def months(self) -> int:
        a, b = self.first_month, self.last_month
        return (b.year - a.year) * 12 + b.month - a.month + 1


def history_bounds(
    transactions: DataFrame, ts: str = "occurred_at", flag: str = "active"
) -> DataFrame:
    """One row with the whole months spanned by all active, dated transactions.

    ``period_start`` is the first day of the earliest month and ``period_end``
    the last day of the latest. Every active row counts, whatever procedure it
    belongs to. Without such a row both values are null. This is a global
    aggregate: each task keeps only a running min and max, so it is one cheap
    pass over two columns of the fact table.
    """
    active = active_rows(transactions, flag)
    return active.agg(
        month_start(F.min(ts)).alias("period_start"),
        month_end(F.max(ts)).alias("period_end"),
    )


def date_rule_broken(start: dt.date | None, end: dt.date | None) -> str | None:
    """The first date rule that needs no data and is broken, or None."""
    if start is None and end is not None:
        return START_MISSING
    if start is not None and end is None:
        return END_MISSING
    if start is not None and end is not None and start > end:
        return START_AFTER_END
    return None


def resolve_period(
    transactions: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    ts: str = "occurred_at",
    flag: str = "active",
) -> Period:
    """The period a report covers, or a ``ReportError`` before any other work.

    Explicit dates are used as given (never widened). When both are missing the
    period is the whole active history (``history_bounds``), which is the only
    case that runs a Spark job here: a single-row aggregate.
    """
    if start is None and end is None:
        row = history_bounds(transactions, ts, flag).first()
        if row is None or row["period_start"] is None:
            raise ReportError(NO_ACTIVE_HISTORY)
        start, end = row["period_start"], row["period_end"]
    rule = date_rule_broken(start, end)
    if rule is not None:
        raise ReportError(rule)
    return Period(start, end)


def month_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month from ``start``'s month to ``end``'s, both included.

    Both ends are floored to the first of their month before the sequence is
    generated, so a range from the 31st to the 5th still yields the last month.
    There is no cap on the number of months.
    """
    months = F.sequence(
        date_lit(first_of_month(start)),
        date_lit(first_of_month(end)),
        F.expr("INTERVAL 1 MONTH"),
    )
    return spark.range(1).select(F.explode(months).alias("month_start"))


def period_of(start: dt.date, end: dt.date) -> Period:
    """A period of whole months from ``start``'s month to ``end``'s month."""
    return Period(first_of_month(start), last_of_month(end))
