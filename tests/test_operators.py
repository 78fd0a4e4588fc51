"""Each operator on its own: filters, periods, catalog selections, grids, audits, request log."""

from __future__ import annotations

import datetime as dt

import pytest

from monthwise.functions.names import split_selection
from monthwise.operators.audit import count_revisions, merged_labels, uncounted_filings
from monthwise.operators.catalog import active_catalog, select_names
from monthwise.operators.counts import monthly_counts
from monthwise.operators.filters import active_rows, within_days
from monthwise.operators.grid import fill_months, mark_availability, month_grid
from monthwise.operators.periods import Period, history_bounds, month_spine
from monthwise.sources.tables import BLOCKS, FILINGS, PROCEDURES
from tests.fixture_tables import tables
from tests.plans import plan_text

D, T = dt.date, dt.datetime


def test_active_rows_drop_false_and_null(spark):
    _, _, f = tables(spark)
    assert active_rows(f).count() == 12


def test_within_days_keeps_the_whole_end_day(spark):
    rows = [
        (1, 1, T(2020, 2, 1, 0, 0), T(2020, 2, 1), True),
        (2, 1, T(2020, 2, 29, 23, 59, 59, 999999), T(2020, 3, 1), True),
        (3, 1, T(2020, 3, 1, 0, 0), T(2020, 3, 1), True),
        (4, 1, T(2020, 1, 31, 23, 59, 59, 999999), T(2020, 3, 1), True),
        (5, 1, None, T(2020, 3, 1), True),
    ]
    f = spark.createDataFrame(rows, FILINGS)
    kept = sorted(r.txn_id for r in within_days(f, D(2020, 2, 1), D(2020, 2, 29)).collect())
    assert kept == [1, 2]


def test_within_days_pushes_bounds_to_the_scan(spark, tmp_path):
    path = str(tmp_path / "filings")
    spark.createDataFrame([(1, 1, T(2020, 2, 3), T(2020, 2, 3), True)], FILINGS).write.parquet(path)
    df = within_days(active_rows(spark.read.schema(FILINGS).parquet(path)), D(2020, 2, 1), D(2020, 2, 29))
    plan = plan_text(df)
    assert "GreaterThanOrEqual(occurred_at,2020-02-01T00:00)" in plan
    assert "LessThan(occurred_at,2020-03-01T00:00)" in plan


def test_history_bounds(spark):
    _, _, f = tables(spark)
    row = history_bounds(f).first()
    assert (row.period_start, row.period_end) == (D(2023, 11, 1), D(2024, 3, 31))
    empty = spark.createDataFrame([], FILINGS)
    row = history_bounds(empty).first()
    assert (row.period_start, row.period_end) == (None, None)


def test_month_spine_floors_both_ends(spark):
    months = [r.month_start for r in month_spine(spark, D(2024, 1, 31), D(2024, 3, 5)).collect()]
    assert months == [D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)]
    assert month_spine(spark, D(1, 1, 1), D(9999, 12, 31)).count() == 119988
    assert Period(D(2024, 1, 31), D(2024, 3, 5)).months == 3


def test_active_catalog_drops_orphans_and_inactive(spark):
    b, p, _ = tables(spark)
    ids = sorted(r.procedure_id for r in active_catalog(p, b).collect())
    assert ids == [10, 11, 20, 21]
    assert active_catalog(p, b).columns == [
        "procedure_id", "block_id", "procedure_name", "procedure_order", "enabled_on", "block_name", "block_order"
    ]


@pytest.mark.parametrize(
    "selection, expected",
    [
        (None, None),
        ("", None),
        ("   ", None),
        ("a", ["a"]),
        (" a | b |", ["a", "b", ""]),
        ("|", ["", ""]),
        (["x ", " y"], ["x", "y"]),
        ([], None),
    ],
)
def test_split_selection(selection, expected):
    assert split_selection(selection) == expected


def test_select_names_rules(spark):
    rows = [(1, "Salud"), (2, "Salud  "), (3, " Salud"), (4, "SALUD"), (5, "Salud "), (6, None),
            (7, ""), (8, "   "), (9, "Sálud"), (10, "a|b")]
    df = spark.createDataFrame(rows, "id long, name string")

    def ids(sel, cs=False):
        return sorted(r.id for r in select_names(df, "name", sel, cs).collect())

    assert ids(" salud |Nope") == [1, 2, 4]
    assert ids("Salud", cs=True) == [1, 2]
    assert ids("|") == [7, 8]
    assert ids("a|b") == []
    assert ids("Salud|") == [1, 2, 4, 7, 8]
    assert ids(None) == list(range(1, 11))


def test_dense_grid_fill_and_availability(spark):
    b, p, f = tables(spark)
    catalog = active_catalog(p, b)
    grid = month_grid(catalog, D(2024, 1, 1), D(2024, 3, 31))
    assert grid.count() == 12
    cells = mark_availability(fill_months(grid, monthly_counts(active_rows(f))))
    got = {(r.procedure_id, r.month_start.month): (r.cell, r.value) for r in cells.collect()}
    assert got[(11, 1)] == ("ST", 0)
    assert got[(11, 2)] == ("2", 2)
    assert got[(20, 1)] == ("1", 1)
    assert got[(21, 3)] == ("ST", 0)
    assert got[(10, 3)] == ("0", 0)


def test_monthly_counts_keep_copies_and_null_keys(spark):
    rows = [(1, None, T(2024, 1, 5), T(2024, 1, 5), True)] * 2 + [(2, 7, T(2024, 1, 6), T(2024, 1, 6), True)]
    f = spark.createDataFrame(rows, FILINGS)
    got = sorted((r.procedure_id or 0, r.n) for r in monthly_counts(f).collect())
    assert got == [(0, 2), (7, 1)]


def test_uncounted_reasons_in_order(spark):
    b, p, f = tables(spark)
    got = sorted((r.txn_id, r.reason) for r in uncounted_filings(f, p, b).collect())
    assert got == [
        (1003, "inactive_row"),
        (1004, "before_enablement"),
        (1009, "inactive_procedure"),
        (1010, "inactive_block"),
        (1011, "inactive_row"),
        (1012, "no_time"),
        (1013, "no_procedure"),
        (1014, "inactive_row"),
    ]


def test_merged_labels_lists_shared_label_sets(spark):
    blocks = spark.createDataFrame([(1, "B", 1, True)], BLOCKS)
    procs = spark.createDataFrame(
        [(3, 1, "Twin", 1, None, True), (1, 1, "twin ", 1, None, True), (2, 1, "Solo", 1, None, True)],
        PROCEDURES,
    )
    rows = merged_labels(procs, blocks).collect()
    assert [(r.procedure_name, r.procedures, r.procedure_ids) for r in rows] == [("Twin", 2, [1, 3])]


def test_count_revisions(spark):
    cut = T(2025, 1, 1)
    rows = [
        (1, 5, T(2024, 12, 3), T(2024, 12, 3), True),
        (2, 5, T(2024, 12, 9), T(2025, 3, 1), True),
        (3, 5, T(2024, 11, 9), T(2024, 11, 9), True),
        (4, 5, T(2025, 1, 9), T(2025, 1, 9), True),
        (5, 5, T(2024, 12, 9), T(2025, 3, 1), False),
    ]
    got = [tuple(r) for r in count_revisions(spark.createDataFrame(rows, FILINGS), cut).collect()]
    assert got == [(5, D(2024, 12, 1), 1, 1)]
