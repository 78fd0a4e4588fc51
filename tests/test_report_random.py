"""The report against a row-by-row Python statement of it, on seeded random tables.

The tables are invented: a few blocks and procedures whose names collide in
case and trailing spaces, enabling dates around the data, and transactions with
nulls, inactive rows, copies, midnight and last-microsecond times.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from monthwise.plans.report import monthly_history
from monthwise.sources.tables import BLOCKS, FILINGS, PROCEDURES
from tests.brute import brute_report

NAMES = ["Alta", "alta", "Alta ", " Alta", "Baja", "BAJA", "Cambio", "Cambio|Nuevo", "", "   ", None, "Ñandú"]


def random_tables(seed: int):
    rnd = random.Random(seed)
    blocks = [
        (b, rnd.choice(NAMES), rnd.choice([1, 2, 2, None]), rnd.choice([True, True, True, False, None]))
        for b in range(1, 6)
    ]
    procedures = []
    for p in range(1, 31):
        enabled = rnd.choice([None, dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randrange(0, 1000))])
        procedures.append(
            (p, rnd.choice([1, 2, 3, 4, 5, 9, None]), rnd.choice(NAMES), rnd.choice([1, 2, None]),
             enabled, rnd.choice([True, True, True, False, None]))
        )
    filings = []
    for i in range(400):
        day = dt.datetime(2022, 1, 1) + dt.timedelta(days=rnd.randrange(0, 1000))
        t = rnd.choice([
            day,
            day + dt.timedelta(hours=rnd.randrange(8, 18), minutes=rnd.randrange(60)),
            day + dt.timedelta(days=1) - dt.timedelta(microseconds=1),
            None,
        ])
        row = (i, rnd.choice(list(range(1, 33)) + [None]), t, day + dt.timedelta(days=3),
               rnd.choice([True, True, True, True, False, None]))
        filings.append(row)
        if rnd.random() < 0.05:
            filings.append(row)
    return blocks, procedures, filings


PARAMS = [
    {},
    {"start": dt.date(2022, 3, 15), "end": dt.date(2023, 2, 14)},
    {"start": dt.date(2023, 5, 31), "end": dt.date(2023, 5, 31)},
    {"block_names": " alta |baja|"},
    {"procedure_names": "cambio|Alta"},
    {"block_names": "Alta|BAJA", "case_sensitive": True},
    {"start": dt.date(2021, 1, 1), "end": dt.date(2025, 12, 31), "block_names": "|", "procedure_names": "alta"},
]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("params", PARAMS, ids=[str(i) for i in range(len(PARAMS))])
def test_matches_row_by_row_statement(spark, seed, params):
    blocks, procedures, filings = random_tables(seed)
    expected = brute_report(blocks, procedures, filings, **params)
    b = spark.createDataFrame(blocks, BLOCKS)
    p = spark.createDataFrame(procedures, PROCEDURES)
    f = spark.createDataFrame(filings, FILINGS)
    for strategy in ("sparse", "dense"):
        got = [tuple(r) for r in monthly_history(b, p, f, strategy=strategy, **params).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr), strategy


@pytest.mark.parametrize("seed", [4, 5])
def test_report_properties(spark, seed):
    blocks, procedures, filings = random_tables(seed)
    b = spark.createDataFrame(blocks, BLOCKS)
    p = spark.createDataFrame(procedures, PROCEDURES)
    f = spark.createDataFrame(filings, FILINGS)
    rows = [tuple(r) for r in monthly_history(b, p, f).collect()]
    timelines = {}
    for r in sorted(rows, key=lambda r: r[4]):
        timelines.setdefault(r[:4], []).extend(c for c in r[5:17] if c is not None)
        assert r[-1] >= 0
    for cells in timelines.values():
        # 'ST' cells form a prefix of each label set's timeline.
        marked = [c == "ST" for c in cells]
        assert marked == sorted(marked, reverse=True)
    # Passing the history bounds explicitly gives the same report.
    active = [x[2] for x in filings if x[4] is True and x[2] is not None]
    start = min(active).date().replace(day=1)
    end_month = max(active).date().replace(day=28) + dt.timedelta(days=4)
    end = end_month.replace(day=1) - dt.timedelta(days=1)
    explicit = [tuple(r) for r in monthly_history(b, p, f, start=start, end=end).collect()]
    assert explicit == rows
    # A selection returns a subset of the unselected rows, unchanged.
    narrowed = [tuple(r) for r in monthly_history(b, p, f, block_names="alta").collect()]
    assert set(narrowed) <= set(rows)
