"""Identical report calls in the request log, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from monthwise.plans import jobs
from monthwise.sources.tables import FILINGS, REQUESTS


def test_calls_agree_whatever_the_order_case_and_padding(spark, scratch):
    at, day = dt.datetime(2024, 3, 5, 10), dt.date(2024, 1, 1)
    spark.createDataFrame([(1, 1, at, at, True)], FILINGS).write.parquet(f"{scratch}/filings.parquet")
    rows = [
        (1, at, day, day, " Salud|aduanas", None),
        (2, at, day, day, "ADUANAS|salud |salud", "  "),
        (3, at, day, day, "salud|", None),
        (4, at, None, None, None, "x"),
        (5, at, day, None, None, None),  # not valid
    ]
    spark.createDataFrame(rows, REQUESTS).write.parquet(f"{scratch}/report_requests.parquet")
    found = {tuple(r) for r in jobs.request_spec_reuse(spark, scratch).collect()}
    assert found == {
        (day, day, "aduanas|salud", None, 2),
        (day, day, "|salud", None, 1),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 31), None, "x", 1),
    }
