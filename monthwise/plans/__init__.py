"""Composed plans: the monthly history report and ready-to-run jobs."""

from monthwise.plans.report import history_as_of, monthly_history, period_counts, selected_catalog

__all__ = ["history_as_of", "monthly_history", "period_counts", "selected_catalog"]
