"""The monthly history report, composed from the operators.

One row per merged label set (block order, block name, procedure order,
procedure name) and calendar year of the period, with twelve month cells and
a yearly total. A cell is:

* ``'ST'`` when the month ended before the procedure was enabled;
* the number of active transactions of the month as text (``'0'`` if none);
* null when the month lies outside the requested period.

Plan shape, whatever the parameters:

1. the period is validated first. A whole-history call counts the facts once
   per procedure and month, checkpoints those counts (a small table) and reads
   the period from them, so the fact table is scanned once; without a
   checkpoint folder it falls back to a single-row min/max job, then counts;
2. the fact table is filtered on the bare time column (pushed to Parquet) and
   aggregated to one row per procedure and month with partial aggregation in
   every task; counts are joined to the selected procedures afterwards;
3. the small monthly counts are joined to the selected catalog and pivoted in
   a single aggregation (``year_report``); no dense grid, no cross join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.calendar import last_of_month, timestamp_ntz_lit
from monthwise.functions.names import split_selection
from monthwise.operators.catalog import active_catalog, select_names
from monthwise.operators.counts import monthly_counts
from monthwise.operators.filters import active_rows, within_days
from monthwise.operators.grid import ST, fill_months, mark_availability, month_grid
from monthwise.operators.periods import NO_ACTIVE_HISTORY, Period, ReportError, resolve_period
from monthwise.operators.pivot import LABELS, REPORT_COLUMNS, pivot_year, sort_report, year_report

Selection = str | Iterable[str] | DataFrame | None


def selected_catalog(
    procedures: DataFrame,
    blocks: DataFrame,
    block_names: Selection = None,
    procedure_names: Selection = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """Active procedures of active blocks that match both selections (AND)."""
    catalog = active_catalog(procedures, blocks)
    catalog = select_names(catalog, "block_name", block_names, case_sensitive)
    return select_names(catalog, "procedure_name", procedure_names, case_sensitive)


def _narrows(selection: Selection) -> bool:
    if isinstance(selection, DataFrame):
        return True
    return split_selection(selection) is not None


def period_counts(
    transactions: DataFrame,
    period: Period,
    catalog: DataFrame | None = None,
    ts: str = "occurred_at",
) -> DataFrame:
    """Monthly counts of active transactions inside the period's whole days.

    When ``catalog`` is given, the counts of its procedures are kept. They are joined
    after counting, so a hot procedure leaves each task as one row per month.
    """
    counts = monthly_counts(within_days(active_rows(transactions), period.start, period.end, ts), ts=ts)
    if catalog is not None:  # Spark would move a semi-join below the count
        counts = counts.join(catalog.select("procedure_id").distinct(), "procedure_id")
    return counts


def monthly_history(
    blocks: DataFrame,
    procedures: DataFrame,
    transactions: DataFrame,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
    block_names: Selection = None,
    procedure_names: Selection = None,
    case_sensitive: bool = False,
    marker: str = ST,
    ts: str = "occurred_at",
    strategy: str = "sparse",
) -> DataFrame:
    """The monthly history report; see the module docstring for its rows.

    Parameters mirror the report client: an optional inclusive day range (both
    dates or neither; neither means the whole active history), and optional
    block and procedure selections (pipe-separated strings, lists of names or
    DataFrames of pieces), combined by AND. Names match ignoring case and their
    trailing spaces unless ``case_sensitive``. Raises ``ReportError`` before any
    other work when the dates are not usable.

    ``strategy="sparse"`` (the default) pivots the monthly counts directly.
    ``strategy="dense"`` first builds the full procedure-by-month grid of
    labelled cells (``month_grid``, ``fill_months``, ``mark_availability``) and
    pivots that; it gives the same rows and suits callers that also keep the
    cells, at the cost of one row per procedure and month.
    """
    catalog = selected_catalog(procedures, blocks, block_names, procedure_names, case_sensitive)
    narrowing = _narrows(block_names) or _narrows(procedure_names)
    if start is None and end is None and _can_checkpoint(transactions):
        period, counts = history_counts(transactions, ts)
        if narrowing:
            counts = counts.join(catalog.select("procedure_id"), "procedure_id", "left_semi")
    else:
        period = resolve_period(transactions, start, end, ts=ts)
        counts = period_counts(transactions, period, catalog if narrowing else None, ts)
    if strategy == "dense":
        report = dense_report(catalog, counts, period, case_sensitive, marker)
    elif strategy == "sparse":
        report = year_report(
            catalog, counts, period.start, period.end, case_sensitive=case_sensitive, marker=marker
        )
    else:
        raise ValueError(f"unknown strategy {strategy!r}; use 'sparse' or 'dense'")
    return sort_report(report).select(*REPORT_COLUMNS)


def dense_report(
    catalog: DataFrame,
    counts: DataFrame,
    period: Period,
    case_sensitive: bool = False,
    marker: str = ST,
) -> DataFrame:
    """The report through the dense grid of labelled cells, then ``pivot_year``."""
    grid = month_grid(catalog, period.start, period.end, carry=("enabled_on", *LABELS))
    cells = mark_availability(fill_months(grid, counts), marker=marker)
    return pivot_year(cells, case_sensitive=case_sensitive)


def _can_checkpoint(df: DataFrame) -> bool:
    return bool(df.sparkSession.sparkContext.getCheckpointDir())


def history_counts(transactions: DataFrame, ts: str = "occurred_at") -> tuple[Period, DataFrame]:
    """The whole-history period and its monthly counts, from one pass over the facts.

    The monthly counts of all active, dated rows (every procedure, known or
    not) are checkpointed to the session's checkpoint folder: a table bounded
    by procedures times months, whatever the number of transactions. The
    period's bounds are then read from that small table, so a whole-history
    report scans the fact table once instead of once for the bounds and once
    for the counts. Raises ``ReportError('no_active_history')`` when empty.
    """
    counts = monthly_counts(active_rows(transactions), ts=ts).checkpoint(eager=True)
    row = counts.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ReportError(NO_ACTIVE_HISTORY)
    return Period(row["lo"], last_of_month(row["hi"])), counts


def history_as_of(transactions: DataFrame, as_of: dt.datetime, recorded: str = "recorded_at") -> DataFrame:
    """The transactions that existed at instant ``as_of`` (recorded by then)."""
    return transactions.where(F.col(recorded) <= timestamp_ntz_lit(as_of))


def history_period(transactions: DataFrame, ts: str = "occurred_at") -> Period | None:
    """The whole-history period, or None when there is no active, dated transaction."""
    try:
        return resolve_period(transactions, ts=ts)
    except ReportError:
        return None


def history_from_counts(
    blocks: DataFrame,
    procedures: DataFrame,
    counts: DataFrame,
    *,
    block_names: Selection = None,
    procedure_names: Selection = None,
    case_sensitive: bool = False,
    marker: str = ST,
) -> DataFrame:
    """The whole-history report rendered from stored monthly counts.

    ``counts`` is a monthly-count table (``procedure_id, month_start, n``) kept
    current by ``monthwise.plans.incremental`` or ``monthwise.streaming``. It
    holds every procedure, known or not, so its first and last month are the
    whole-history period. The report then never touches the transactions: its
    cost follows the catalog and the calendar, whatever the size of the facts.
    """
    row = counts.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ReportError(NO_ACTIVE_HISTORY)
    period = Period(row["lo"], last_of_month(row["hi"]))
    catalog = selected_catalog(procedures, blocks, block_names, procedure_names, case_sensitive)
    report = year_report(
        catalog,
        counts.select("procedure_id", "month_start", "n"),
        period.start,
        period.end,
        case_sensitive=case_sensitive,
        marker=marker,
    )
    return sort_report(report).select(*REPORT_COLUMNS)
