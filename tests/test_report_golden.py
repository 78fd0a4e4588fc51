"""The report on the hand-made tables: every cell rule, parameter case and error."""

from __future__ import annotations

import datetime as dt

import pytest

from monthwise.operators.periods import ReportError
from monthwise.plans.report import monthly_history
from tests.fixture_tables import tables

D = dt.date
N = None
STRATEGIES = ["sparse", "dense"]


def run(spark, strategy="sparse", blocks=None, procedures=None, transactions=None, **params):
    kwargs = {}
    if blocks is not None:
        kwargs["blocks"] = blocks
    if procedures is not None:
        kwargs["procedures"] = procedures
    if transactions is not None:
        kwargs["transactions"] = transactions
    b, p, f = tables(spark, **kwargs)
    return [tuple(r) for r in monthly_history(b, p, f, strategy=strategy, **params).collect()]


def months(row):
    return dict(zip(("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"), row[5:17]))


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_whole_history(spark, strategy):
    rows = run(spark, strategy)
    assert rows == [
        (1, "Permits", 1, "License", 2023) + (N,) * 10 + ("0", "2", 2),
        (1, "Permits", 1, "License", 2024, "0", "1", "0") + (N,) * 9 + (1,),
        (1, "Permits", 2, "Renewal", 2023) + (N,) * 10 + ("ST", "ST", 0),
        (1, "Permits", 2, "Renewal", 2024, "ST", "2", "0") + (N,) * 9 + (2,),
        (2, "Health", 1, "License", 2023) + (N,) * 10 + ("ST", "ST", 0),
        (2, "Health", 1, "License", 2024, "1", "0", "1") + (N,) * 9 + (2,),
        (2, "Health", 2, "Inspección", 2023) + (N,) * 10 + ("ST", "ST", 0),
        (2, "Health", 2, "Inspección", 2024, "ST", "ST", "ST") + (N,) * 9 + (0,),
    ]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_edge_days_are_not_widened(spark, strategy):
    rows = run(spark, strategy, start=D(2024, 2, 10), end=D(2024, 2, 29))
    assert [months(r)["feb"] for r in rows] == ["1", "1", "0", "ST"]
    assert all(r[4] == 2024 for r in rows)
    assert all(v is None for r in rows for k, v in months(r).items() if k != "feb")


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_enabling_month_is_never_hidden(spark, strategy):
    rows = run(spark, strategy, start=D(2024, 2, 2), end=D(2024, 2, 10), procedure_names="Renewal")
    assert len(rows) == 1 and months(rows[0])["feb"] == "0"


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_single_day_counts_to_the_last_instant(spark, strategy):
    rows = run(
        spark, strategy, start=D(2023, 12, 31), end=D(2023, 12, 31),
        block_names="Permits", procedure_names="License",
    )
    assert len(rows) == 1 and months(rows[0])["dec"] == "1" and rows[0][-1] == 1


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_explicit_range_without_transactions(spark, strategy):
    rows = run(spark, strategy, transactions=[], start=D(2024, 1, 1), end=D(2024, 1, 31))
    assert [months(r)["jan"] for r in rows] == ["0", "ST", "0", "ST"]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_long_range_has_no_cap(spark, strategy):
    rows = run(spark, strategy, start=D(2000, 1, 1), end=D(2024, 12, 31))
    assert len(rows) == 100
    assert sum(r[-1] for r in rows) == 7
    assert all(c is not None for r in rows for c in r[5:17])


@pytest.mark.parametrize(
    "blocks, procedures, case_sensitive, n_rows, total",
    [
        (" Health | Health |Nope", None, False, 4, 2),
        ("Health|", None, False, 4, 2),
        ("health", None, False, 4, 2),
        ("health", None, True, 0, 0),
        ("   ", None, False, 8, 7),
        ("", None, False, 8, 7),
        ("|", None, False, 0, 0),
        ("Retired", None, False, 0, 0),
        (None, "License", False, 4, 5),
        (None, "Inspeccion", False, 0, 0),
        ("Permits", "Inspección", False, 0, 0),
        (["Health"], None, False, 4, 2),
        ([], None, False, 8, 7),
    ],
)
def test_selections(spark, blocks, procedures, case_sensitive, n_rows, total):
    rows = run(spark, block_names=blocks, procedure_names=procedures, case_sensitive=case_sensitive)
    assert (len(rows), sum(r[-1] for r in rows)) == (n_rows, total)


def test_selection_as_dataframe(spark):
    pieces = spark.createDataFrame([(" health ",), ("nope",)], "piece string")
    rows = run(spark, block_names=pieces)
    assert (len(rows), sum(r[-1] for r in rows)) == (4, 2)


@pytest.mark.parametrize(
    "start, end, transactions, code",
    [
        (None, D(2024, 1, 31), None, "start_missing"),
        (D(2024, 1, 1), None, None, "end_missing"),
        (None, None, [], "no_active_history"),
        (None, None, [(10, dt.datetime(2024, 1, 1), False)], "no_active_history"),
        (None, None, [(10, None, True)], "no_active_history"),
        (D(2024, 1, 20), D(2024, 1, 10), None, "start_after_end"),
    ],
)
def test_errors(spark, start, end, transactions, code):
    with pytest.raises(ReportError) as err:
        run(spark, transactions=transactions, start=start, end=end)
    assert err.value.code == code


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_merged_labels_take_the_text_maximum(spark, strategy):
    blocks = [(1, "Permits", 1, True)]
    twins = [(50, 1, "Twin", 1, None, True), (51, 1, "Twin ", 1, None, True)]
    jan = dt.datetime(2024, 1, 10)
    transactions = [(50, jan, True)] * 9 + [(51, jan, True)] * 10
    rows = run(spark, strategy, blocks=blocks, procedures=twins, transactions=transactions)
    assert len(rows) == 1 and months(rows[0])["jan"] == "9" and rows[0][-1] == 19
    later = twins + [(52, 1, "TWIN", 1, D(2024, 6, 1), True)]
    rows = run(spark, strategy, blocks=blocks, procedures=later, transactions=transactions)
    assert len(rows) == 1 and months(rows[0])["jan"] == "ST" and rows[0][-1] == 19
    assert rows[0][3] == "TWIN"


def test_case_sensitive_keeps_spellings_apart(spark):
    blocks = [(1, "Salud", 1, True), (2, "SALUD ", 1, True)]
    procs = [(1, 1, "A", 1, None, True), (2, 2, "a", 1, None, True)]
    transactions = [(1, dt.datetime(2024, 1, 1), True), (2, dt.datetime(2024, 1, 2), True)]
    merged = run(spark, blocks=blocks, procedures=procs, transactions=transactions)
    assert len(merged) == 1 and merged[0][1] == "SALUD " and merged[0][-1] == 2
    apart = run(spark, blocks=blocks, procedures=procs, transactions=transactions, case_sensitive=True)
    assert len(apart) == 2


def test_output_schema(spark):
    b, p, f = tables(spark)
    df = monthly_history(b, p, f)
    assert [(x.name, x.dataType.simpleString()) for x in df.schema.fields] == [
        ("block_order", "int"), ("block_name", "string"), ("procedure_order", "int"),
        ("procedure_name", "string"), ("report_year", "int"),
        *[(m, "string") for m in ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")],
        ("total", "bigint"),
    ]
