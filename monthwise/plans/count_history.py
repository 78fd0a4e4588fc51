"""Every published version of the monthly counts, so that any past report can be shown again.

Counts are published at midnight on the first day of every month: whatever had
been recorded by then counts. A late transaction thus changes the count of its
month at a later publication. The table keeps each version with the day it was
published; a version holds until the next one of its procedure and month.

A publication only adds a part to the table (``monthwise.sources.parts``), with
the counts that it changed. It reads the transactions recorded since the last one
and the counts that stand; no earlier version is touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions.calendar import date_lit, day_start, month_start
from monthwise.operators.filters import active_rows
from monthwise.plans.incremental import COUNTS_SCHEMA, KEYS
from monthwise.sources.parts import commit_parts, read_log, read_parts

VERSIONS_SCHEMA = T.StructType([*COUNTS_SCHEMA.fields, T.StructField("published_on", T.DateType())])


def publish(spark: SparkSession, table: str, transactions: DataFrame, until: dt.date | None = None) -> int:
    """Add every publication due by ``until`` (all that the transactions call for when None).

    Returns the table's version. Transactions must reach ``transactions`` before the first
    publication after their ``recorded_at``; publications that are stored never change.
    """
    last = read_log(spark, table).agg(F.max("part")).first()[0]
    recorded = F.col("recorded_at")
    new = active_rows(transactions).where("occurred_at is not null")
    if last is not None:
        new = new.where(recorded > day_start(last))
    if until is not None:
        new = new.where(recorded <= day_start(until.replace(day=1)))
    due = F.add_months(month_start(recorded - F.expr("INTERVAL 1 MICROSECOND")), 1)
    added = new.groupBy("procedure_id", month_start("occurred_at").alias("month_start"), due.alias("published_on")).agg(
        F.count(F.lit(1)).alias("n")
    )
    standing = counts_as_published(spark, table).withColumn("published_on", F.lit(None).cast("date"))
    so_far = Window.partitionBy(*KEYS).orderBy(F.col("published_on").asc_nulls_first())
    versions = standing.unionByName(added).withColumn("n", F.sum("n").over(so_far)).where("published_on is not null")
    return commit_parts(versions.select(*VERSIONS_SCHEMA.names), table, "published_on")


def counts_as_published(spark: SparkSession, table: str, day: dt.date | None = None) -> DataFrame:
    """The monthly counts that stood on ``day`` (the latest when None); later publications aren't read."""
    only = None if day is None else F.col("part") <= date_lit(day)
    versions = read_parts(spark, table, VERSIONS_SCHEMA, "published_on", only)
    return versions.groupBy(*KEYS).agg(F.max_by("n", "published_on").alias("n"))


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """Every version and the day it was replaced on: ``procedure_id, month_start, published_on, n, replaced_on``.

    ``replaced_on`` is null for versions that still hold.
    """
    following = Window.partitionBy(*KEYS).orderBy("published_on")
    return read_parts(spark, table, VERSIONS_SCHEMA, "published_on").select(
        *KEYS, "published_on", "n", F.lead("published_on").over(following).alias("replaced_on")
    )
