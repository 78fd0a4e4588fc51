"""Subtotals, idle spells, uptake, missed names, cells, current versions and storage by month, on rows made for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from monthwise.functions.calendar import MONTH_HEADINGS_ES
from monthwise.operators.catalog import active_catalog
from monthwise.operators.counts import monthly_counts
from monthwise.operators.feed import latest_versions
from monthwise.operators.filters import active_rows
from monthwise.operators.periods import Period, ReportError
from monthwise.operators.spells import enablement_uptake, idle_spells
from monthwise.operators.subtotals import block_subtotals
from monthwise.plans import jobs
from monthwise.plans.report import monthly_history
from monthwise.sources.by_month import read_months, store_by_month
from monthwise.sources.tables import FILINGS
from tests.fixture_tables import tables
from tests.plans import plan_text

D, T = dt.date, dt.datetime
PERIOD = Period(D(2023, 11, 1), D(2024, 3, 31))


def _inputs(spark):
    b, p, f = tables(spark)
    return active_catalog(p, b), monthly_counts(active_rows(f))


def test_subtotals_add_up_and_keep_silent_years(spark):
    rows = block_subtotals(*_inputs(spark), Period(D(2022, 11, 1), D(2024, 3, 31)), MONTH_HEADINGS_ES).collect()
    found = {(r.level, r.block_name, r.report_year): r for r in rows}
    assert len(found) == len(rows) == 9
    assert tuple(found["block", "Permits", 2024])[4:] == (0, 3, 0, *[None] * 9, 3)
    assert tuple(found["all", None, 2024])[4:] == (1, 3, 1, *[None] * 9, 5)
    assert tuple(found["all", None, 2022])[4:] == (*[None] * 10, 0, 0, 0)
    for year in (2022, 2023, 2024):
        assert sum(r.total for r in rows if r.level == "block" and r.report_year == year) == found["all", None, year].total


def test_subtotals_without_a_catalog_or_with_a_nameless_block(spark):
    catalog, counts = _inputs(spark)
    rows = block_subtotals(catalog.limit(0), counts, PERIOD).collect()
    assert sorted((r.level, r.report_year, r.total) for r in rows) == [("all", 2023, 0), ("all", 2024, 0)]
    nameless = catalog.selectExpr("procedure_id", "enabled_on", "cast(null as int) block_order", "cast(null as string) block_name")
    rows = block_subtotals(nameless, counts, PERIOD).collect()
    assert Counter((r.level, r.report_year) for r in rows) == {(x, y): 1 for x in ("all", "block") for y in (2023, 2024)}


def test_idle_spells_cross_years_and_start_when_enabled(spark):
    found = {(r.procedure_id, r.first_month, r.last_month, r.months) for r in idle_spells(*_inputs(spark), PERIOD).collect()}
    assert found == {
        (10, D(2023, 11, 1), D(2023, 11, 1), 1), (10, D(2024, 1, 1), D(2024, 1, 1), 1), (10, D(2024, 3, 1), D(2024, 3, 1), 1),
        (11, D(2024, 3, 1), D(2024, 3, 1), 1), (20, D(2024, 2, 1), D(2024, 2, 1), 1),
    }
    catalog, counts = _inputs(spark)
    found = [tuple(r) for r in idle_spells(catalog.where("procedure_id = 10"), counts.limit(0), PERIOD).collect()]
    assert found == [(10, D(2023, 11, 1), D(2024, 3, 1), 5)]


def test_uptake_counts_procedures_from_their_enabling_month(spark):
    found = sorted(map(tuple, enablement_uptake(*_inputs(spark), PERIOD).collect()))
    assert found == [(2024, 0, 2, 2, 3), (2024, 1, 2, 2, 0), (2024, 2, 1, 1, 1)]


def test_jobs_refuse_missing_dates_and_empty_histories(spark, scratch):
    for start, end, code in ((None, D(2020, 1, 1), "start_missing"), (D(2020, 1, 1), None, "end_missing"), (D(2020, 2, 1), D(2020, 1, 1), "start_after_end")):
        with pytest.raises(ReportError) as error:
            jobs.report_cells_export(spark, "no such folder", start, end)
        assert error.value.code == code
    b, p, f = tables(spark)
    for name, table in (("catalog_blocks", b), ("catalog_procedures", p), ("filings", f.where("not active"))):
        table.write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.report_subtotals, jobs.idle_spells, jobs.enablement_uptake):
        with pytest.raises(ReportError, match="no active history"):
            job(spark, scratch)


def test_latest_versions_set_contradictions_apart(spark):
    a, b = T(2024, 1, 1), T(2024, 1, 2)
    rows = [
        (1, 5, a, a, True), (1, 5, a, b, False), (1, 5, a, b, False),
        (2, None, None, b, None), (2, None, None, b, None), (2, 7, a, a, True),
        (3, 5, a, b, True), (3, 5, None, b, True), (3, 5, a, a, True),
    ]
    found = {tuple(r) for r in latest_versions(spark.createDataFrame(rows, FILINGS)).collect()}
    assert {r for r in found if not r[-1]} == {(1, 5, a, b, False, False), (2, None, None, b, None, False)}
    assert [r[0] for r in found if r[-1]] == [3]


def test_a_period_reads_only_its_own_months(spark, scratch):
    b, p, f = tables(spark)
    store_by_month(f, scratch)
    assert Counter(read_months(spark, scratch).select(*FILINGS.names).collect()) == Counter(f.collect())
    start, end = D(2024, 1, 10), D(2024, 2, 10)
    months = read_months(spark, scratch, start, end)
    assert {r.month_start for r in months.select("month_start").collect()} == {D(2024, 1, 1), D(2024, 2, 1)}
    scan = next(line for line in plan_text(months).splitlines() if line.startswith("PartitionFilters"))
    assert "month_start" in scan
    from_months = monthly_history(b, p, months, start=start, end=end).collect()
    assert from_months == monthly_history(b, p, f, start=start, end=end).collect()
