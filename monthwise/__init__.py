"""monthwise: monthly activity reports over large transaction tables, on Spark.

Given dated transactions and a two-level catalog of the services they belong
to (blocks holding procedures), monthwise produces one row per service and
year with twelve month cells and a total, telling apart months with activity,
months with none, months before the service was available and months outside
the requested period. Everything is built from DataFrame operators that use
Spark built-ins only.
"""

from monthwise.operators import (
    ReportError,
    active_catalog,
    active_rows,
    fill_months,
    history_bounds,
    mark_availability,
    month_grid,
    month_spine,
    monthly_counts,
    resolve_period,
    select_names,
    within_days,
)
from monthwise.plans.report import monthly_history

__all__ = [
    "ReportError",
    "active_catalog",
    "active_rows",
    "fill_months",
    "history_bounds",
    "mark_availability",
    "month_grid",
    "month_spine",
    "monthly_counts",
    "monthly_history",
    "resolve_period",
    "select_names",
    "within_days",
]
