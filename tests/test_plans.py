"""Plan checks: bounds reach the scan, no cartesian products, no Python in the plan."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from monthwise.plans import jobs
from monthwise.plans.report import monthly_history
from monthwise.sources.tables import read_table
from tests.plans import plan_text

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "job",
    [jobs.report_full_history, jobs.report_date_range, jobs.report_by_block, jobs.report_as_of,
     jobs.uncounted_filings_job, jobs.hidden_by_enablement_job, jobs.availability_cells],
)
def test_no_cartesian_or_python(spark, folder, job):
    plan = plan_text(job(spark, folder))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_date_range_bounds_reach_the_scan(spark, folder):
    plan = plan_text(jobs.report_date_range(spark, folder))
    assert "GreaterThanOrEqual(occurred_at,2019-03-15T00:00)" in plan
    assert "LessThan(occurred_at,2021-08-11T00:00)" in plan
    assert "EqualTo(active,true)" in plan


def test_fact_scan_reads_only_needed_columns(spark, folder):
    plan = plan_text(jobs.report_date_range(spark, folder))
    assert "ReadSchema: struct<procedure_id:bigint,occurred_at:timestamp_ntz,active:boolean>" in plan


def test_facts_are_counted_before_a_selection_joins_them(spark, folder):
    b, p, f = (read_table(spark, folder, t) for t in ("catalog_blocks", "catalog_procedures", "filings"))
    report = monthly_history(b, p, f, start=dt.date(2019, 1, 1), end=dt.date(2020, 6, 30), block_names="Salud")
    plan = plan_text(report)
    tree = plan.split("\n\n")[0]
    child = r" \(\d+\)\n[ :+-]*"
    assert re.search(f"HashAggregate{child}Project{child}Filter{child}Scan parquet", tree)
    assert "LeftSemi" not in tree


def test_whole_history_scans_the_facts_once(spark, folder):
    plan = plan_text(jobs.report_full_history(spark, folder))
    assert "filings.parquet" not in plan


def test_counts_aggregate_partially_before_the_shuffle(spark, folder):
    plan = plan_text(jobs.monthly_counts_job(spark, folder))
    assert "partial_count" in plan
