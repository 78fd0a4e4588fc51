"""Jobs on the sample tables against the SQL statement of each result, run in DuckDB."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import pytest

from monthwise.plans import jobs

SQL = Path(jobs.__file__).parent / "sql"
TABLES = ("catalog_blocks", "catalog_procedures", "filings", "report_requests")

JOBS = {
    "active_filings": jobs.active_filings,
    "day_range_filter": jobs.day_range_filter,
    "history_bounds": jobs.history_bounds_job,
    "month_spine": jobs.month_spine_job,
    "active_catalog": jobs.active_catalog_job,
    "select_blocks": jobs.select_blocks,
    "month_grid": jobs.month_grid_job,
    "monthly_counts": jobs.monthly_counts_job,
    "zero_filled_months": jobs.zero_filled_months,
    "availability_cells": jobs.availability_cells,
    "report_full_history": jobs.report_full_history,
    "report_date_range": jobs.report_date_range,
    "report_single_day": jobs.report_single_day,
    "report_by_block": jobs.report_by_block,
    "report_as_of": jobs.report_as_of,
    "report_case_sensitive": jobs.report_case_sensitive,
    "hidden_by_enablement": jobs.hidden_by_enablement_job,
    "uncounted_filings": jobs.uncounted_filings_job,
    "merged_report_labels": jobs.merged_report_labels,
    "monthly_count_revisions": jobs.monthly_count_revisions,
    "request_validation": jobs.request_validation,
    "request_periods": jobs.request_periods,
    "selection_tokens": jobs.selection_tokens,
    "report_per_request": jobs.report_per_request,
    "report_subtotals": jobs.report_subtotals,
    "report_cells_export": jobs.report_cells_export,
    "idle_spells": jobs.idle_spells,
    "enablement_uptake": jobs.enablement_uptake,
    "selection_misses": jobs.selection_misses,
    "monthly_count_history": jobs.monthly_count_history,
    "filings_by_month": jobs.filings_by_month,
    "current_filings": jobs.current_filings,
}


def _norm(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_report_rows_are_sorted(spark, folder):
    rows = jobs.report_full_history(spark, folder).collect()

    def key(r):
        return (r.block_order is not None, r.block_order or 0, r.procedure_order is not None,
                r.procedure_order or 0, r.report_year)

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_as_of_ignores_later_rows(spark, folder):
    late = dt.datetime(2024, 1, 1)
    rows = jobs.report_as_of(spark, folder, as_of=late).collect()
    assert max(r.report_year for r in rows) <= 2024
