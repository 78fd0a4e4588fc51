"""Published versions of monthly counts: dates, late rows, publications added later, past reports."""

from __future__ import annotations

import datetime as dt
import os

from monthwise.plans.count_history import counts_as_published, publish, read_versions
from monthwise.plans.report import history_as_of, history_from_counts, monthly_history
from monthwise.sources.tables import BLOCKS, FILINGS, PROCEDURES
from tests.test_report_random import random_tables

D, T = dt.date, dt.datetime


def _versions(spark, table):
    return sorted(map(tuple, read_versions(spark, table).collect()), key=repr)


def test_versions_hold_until_the_next(spark, scratch):
    may = T(2024, 5, 7)
    rows = [
        (1, 1, may, T(2024, 6, 1), True),  # recorded at the very instant of a publication
        (1, 1, may, T(2024, 6, 1, 0, 0, 0, 1), True),  # just missed it
        (2, 1, may, T(2024, 9, 30), True),
        (3, None, may, T(2024, 6, 2), True),
        (4, 1, may, T(2024, 6, 2), False),
        (5, 1, None, T(2024, 6, 2), True),
    ]
    publish(spark, scratch, spark.createDataFrame(rows, FILINGS))
    assert _versions(spark, scratch) == sorted([
        (1, D(2024, 5, 1), D(2024, 6, 1), 1, D(2024, 7, 1)),
        (1, D(2024, 5, 1), D(2024, 7, 1), 2, D(2024, 10, 1)),
        (1, D(2024, 5, 1), D(2024, 10, 1), 3, None),
        (None, D(2024, 5, 1), D(2024, 7, 1), 1, None),
    ], key=repr)


def test_publishing_month_by_month_equals_publishing_at_once(spark, scratch):
    _, _, filings = random_tables(21)
    f = spark.createDataFrame(filings, FILINGS)
    once, often = f"{scratch}/once", f"{scratch}/often"
    publish(spark, once, f)
    for until in (D(2022, 3, 1), D(2022, 3, 20), D(2023, 1, 1), None, None):
        publish(spark, often, f, until)
    assert _versions(spark, often) == _versions(spark, once)


def test_past_reports_come_from_stored_counts(spark, scratch):
    blocks, procedures, filings = random_tables(22)
    b, p = spark.createDataFrame(blocks, BLOCKS), spark.createDataFrame(procedures, PROCEDURES)
    f = spark.createDataFrame(filings, FILINGS)
    publish(spark, scratch, f)
    day = D(2023, 5, 1)
    stored = counts_as_published(spark, scratch, day)
    assert all("published_on=" in path and path.split("published_on=")[1][:10] <= str(day) for path in stored.inputFiles())
    then = monthly_history(b, p, history_as_of(f, T(2023, 5, 1)))
    assert history_from_counts(b, p, stored).collect() == then.collect()


def test_no_transactions_no_versions(spark, scratch):
    publish(spark, scratch, spark.createDataFrame([], FILINGS))
    assert _versions(spark, scratch) == []
    assert os.path.isdir(f"{scratch}/log")
