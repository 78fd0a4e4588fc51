"""DataFrame operators for gap-filled, availability-aware monthly reports."""

from monthwise.operators.catalog import active_catalog, select_names
from monthwise.operators.counts import monthly_counts
from monthwise.operators.filters import active_rows, within_days
from monthwise.operators.grid import ST, before_enablement, fill_months, mark_availability, month_grid
from monthwise.operators.periods import (
    Period,
    ReportError,
    date_rule_broken,
    history_bounds,
    month_spine,
    resolve_period,
)

__all__ = [
    "ST",
    "Period",
    "ReportError",
    "active_catalog",
    "active_rows",
    "before_enablement",
    "date_rule_broken",
    "fill_months",
    "history_bounds",
    "mark_availability",
    "month_grid",
    "month_spine",
    "monthly_counts",
    "resolve_period",
    "select_names",
    "within_days",
]
