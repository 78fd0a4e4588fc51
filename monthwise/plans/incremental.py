"""A stored monthly-count table kept current by merging batches of new transactions.

Recounting the whole fact table for every report does not scale with the
data. Instead the monthly counts (one row per procedure and month, a table
that grows with the catalog and the calendar, not with the transactions) are
stored once and every later batch of newly recorded transactions is merged
in: existing procedure-months gain the batch's counts, new ones are inserted.

The table is stored by month (``monthwise.sources.parts``). A merge reads and
rewrites only the months that its batch has transactions in, and readers see all
of a merge or nothing of it. Each batch carries an id, and a batch whose id is
already committed is skipped, so rerunning a merge changes nothing.

A table that follows a growing folder takes its new files as batches
(``load_new_files``): whatever arrives later is counted, late rows and re-sent
copies included, and no file is counted twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions.calendar import timestamp_ntz_lit
from monthwise.operators.counts import monthly_counts
from monthwise.operators.filters import active_rows
from monthwise.sources.parts import commit_parts, current_version, read_log, read_parts
from monthwise.sources.tables import FILINGS

KEYS = ("procedure_id", "month_start")
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("procedure_id", T.LongType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("n", T.LongType()),
    ]
)


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The table as of its latest commit: ``procedure_id, month_start, n``."""
    return read_parts(spark, table, COUNTS_SCHEMA, "month_start")


def batch_counts(transactions: DataFrame) -> DataFrame:
    """Monthly counts of the active, dated rows of one batch."""
    return monthly_counts(active_rows(transactions)).select(*KEYS, "n")


def merge_batch(spark: SparkSession, table: str, transactions: DataFrame, batch: str) -> int:
    """Merge one batch of transactions into the table; returns the table's version.

    The id must stand for these very rows: a batch whose id is committed is skipped.
    """
    if not read_log(spark, table).where(F.col("batch") == batch).isEmpty():
        return current_version(spark, table)
    return _merge(spark, table, transactions, [batch])


def _merge(spark: SparkSession, table: str, transactions: DataFrame, batches: Iterable[str]) -> int:
    """Add the batches' counts to the months they touch and commit these.

    The batch is aggregated on its own first (partial aggregation absorbs hot
    procedures) and kept, as its months decide what is read of the table.
    """
    added = batch_counts(transactions).checkpoint()
    months = [r.month_start for r in added.select("month_start").distinct().collect()]
    stored = read_parts(spark, table, COUNTS_SCHEMA, "month_start", F.col("part").isin(months))
    merged = stored.unionByName(added).groupBy(*KEYS).agg(F.sum("n").cast("bigint").alias("n"))
    return commit_parts(merged, table, "month_start", batches)


def load_new_files(spark: SparkSession, table: str, source: str) -> int:
    """Merge the Parquet files of ``source`` that the table has not counted yet.

    Files are told apart by path and are never changed once written.
    """
    files = spark.createDataFrame([(f,) for f in spark.read.schema(FILINGS).parquet(source).inputFiles()], "batch string")
    new = sorted(r.batch for r in files.join(read_log(spark, table), "batch", "left_anti").collect())
    if not new:
        return current_version(spark, table)
    return _merge(spark, table, spark.read.schema(FILINGS).parquet(*new), new)


def recorded_between(
    transactions: DataFrame,
    since: dt.datetime | None,
    until: dt.datetime | None,
    recorded: str = "recorded_at",
) -> DataFrame:
    """Rows recorded in ``[since, until)``; an open end when a bound is None."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col(recorded) >= timestamp_ntz_lit(since))
    if until is not None:
        cond = cond & (F.col(recorded) < timestamp_ntz_lit(until))
    return transactions.where(cond)
