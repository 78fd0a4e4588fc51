"""Transactions stored by the month they occurred in, so that a period reads only its own months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions.calendar import date_lit, month_start
from monthwise.sources.tables import FILINGS

MONTH = "month_start"
STORED = T.StructType([*FILINGS.fields, T.StructField(MONTH, T.DateType())])


def store_by_month(transactions: DataFrame, table: str) -> None:
    """Append transactions to a table partitioned by month; undated ones form a partition of their own.

    Rows are dealt out by time, not by month: a busy month is written by as many
    tasks as its size asks for, and each task writes few files.
    """
    dated = transactions.select(*FILINGS.names, month_start("occurred_at").alias(MONTH))
    dated.repartitionByRange("occurred_at", "txn_id").write.mode("append").partitionBy(MONTH).parquet(table)


def read_months(
    spark: SparkSession, table: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Stored transactions with their ``month_start``, of the months from ``start``'s to ``end``'s if given.

    The bounds select folders: files of other months are never opened.
    """
    rows = spark.read.schema(STORED).parquet(table)
    if start is not None:
        rows = rows.where(F.col(MONTH) >= date_lit(start.replace(day=1)))
    if end is not None:
        rows = rows.where(F.col(MONTH) <= date_lit(end))
    return rows
