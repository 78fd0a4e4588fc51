"""Stored tables cut into parts by a date column, changed part by part.

Layout of a table folder::

    <table>/parts/version=3/month_start=2024-05-01/...   rows of one part, never changed once written
    <table>/log/...                                      one small file per commit

A commit names the parts that it replaces or adds and the batches that it took in.
Readers use the latest committed version of each part. They read the log first, so
they see all of a commit or nothing of it, and a write that dies half-way leaves
the table as it was. One writer at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A row names a part that the version holds, or a batch that it took in.
LOG_SCHEMA = "version int, part date, batch string"


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """The commit log; empty for a table without commits."""
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{table}/log")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{table}/log")


def current_version(spark: SparkSession, table: str) -> int:
    """The latest committed version, 0 for a table with no commit yet."""
    return read_log(spark, table).agg(F.max("version")).first()[0] or 0


def read_parts(
    spark: SparkSession, table: str, schema: T.StructType, column: str, only: Column | None = None
) -> DataFrame:
    """The table's rows, or those of the parts that ``only`` (a condition on ``part``) holds for.

    Files of other parts and of replaced versions aren't opened. The driver lists
    one folder per part, a number that the calendar bounds.
    """
    log = read_log(spark, table).where("part is not null")
    parts = (log if only is None else log.where(only)).groupBy("part").agg(F.max("version").alias("version")).collect()
    if not parts:
        return spark.createDataFrame([], schema)
    base = f"{table}/parts"
    paths = [f"{base}/version={p.version}/{column}={p.part}" for p in parts]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)


def commit_parts(df: DataFrame, table: str, column: str, batches: Iterable[str] = ()) -> int:
    """Store ``df`` as the new state of the parts it has rows of; returns the table's version."""
    spark = df.sparkSession
    version = current_version(spark, table) + 1
    place = f"{table}/parts/version={version}"
    df.repartition(column).write.mode("overwrite").partitionBy(column).parquet(place)
    written = spark.read.schema(df.schema).parquet(place).select(column).distinct().collect()
    rows: list[tuple[int, dt.date | None, str | None]] = [(version, r[0], None) for r in written]
    rows += [(version, None, batch) for batch in batches]
    spark.createDataFrame(rows or [(version, None, None)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/log")
    return version
