"""Structured Streaming jobs: running monthly counts and a self-refreshing report table."""

from monthwise.streaming.counts import read_counts, running_counts, start_monthly_counts
from monthwise.streaming.report import read_report, refresh_years, start_report_refresh

__all__ = [
    "read_counts",
    "read_report",
    "refresh_years",
    "running_counts",
    "start_monthly_counts",
    "start_report_refresh",
]
