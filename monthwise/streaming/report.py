"""The whole-history report table, refreshed while filings arrive as a stream.

The stream maintains the monthly counts (``monthwise.streaming.counts``).
After each micro-batch the report rows of the affected years are recomputed
from the stored counts of these years and rewritten in a report table
partitioned by ``report_year``:

* a batch that only revises months inside the known period rewrites the
  years of those months;
* a batch that moves the period's first or last month rewrites every year,
  because the months that turn from null to a value belong to all rows, and
  new years appear;
* so does a change of the catalog: the blocks and procedures are read anew for
  each batch and compared with those of the last refresh. A procedure that was
  renamed, moved, enabled or deactivated since then has rows in every year.

Rewriting a year partition is idempotent, so a replayed batch leaves the same
table. The fact rows are read once, by the stream; the report never rescans
them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthwise.functions.calendar import date_lit, last_of_month
from monthwise.operators.grid import ST
from monthwise.operators.pivot import LABELS, REPORT_COLUMNS, sort_report, year_report
from monthwise.plans.report import selected_catalog
from monthwise.streaming.counts import latest_counts, read_changelog, start_monthly_counts

# Reads the blocks and procedures as they are at the time of the call.
CatalogTables = Callable[[], tuple[DataFrame, DataFrame]]


def _bounds(changelog: DataFrame) -> tuple[dt.date, dt.date] | None:
    row = changelog.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).first()
    return None if row is None or row.lo is None else (row.lo, row.hi)


def catalog_folder(report_table: str) -> str:
    """Where the catalogs that the report was made with are kept (a sibling folder)."""
    return f"{report_table.rstrip('/')}_catalogs"


def catalog_changed(spark: SparkSession, report_table: str, catalog: DataFrame) -> bool:
    """Whether ``catalog`` differs from the one that the stored report was last made with."""
    folder = catalog_folder(report_table)
    stored = catalog.withColumn("batch_id", F.lit(None).cast("bigint"))
    stored.limit(0).write.mode("ignore").partitionBy("batch_id").parquet(folder)
    kept = spark.read.schema(stored.schema).parquet(folder)
    last = kept.agg(F.max("batch_id")).first()[0]
    if last is None:
        return True
    old = kept.where(F.col("batch_id") == last).select(*catalog.columns)
    sides = catalog.withColumn("_now", F.lit(1)).unionByName(old.withColumn("_now", F.lit(-1)))
    return not sides.groupBy(*catalog.columns).agg(F.sum("_now").alias("_now")).where("_now <> 0").isEmpty()


def refresh_years(
    spark: SparkSession,
    tables: CatalogTables,
    counts_table: str,
    report_table: str,
    batch_id: int,
    changed_years: list[int],
    case_sensitive: bool = False,
    marker: str = ST,
) -> list[int]:
    """Rewrite the report years touched by micro-batch ``batch_id``; returns them.

    Call it with the latest batch and no years to take in a change of the catalog alone.
    """
    changelog = read_changelog(spark, counts_table, upto=batch_id)
    now = _bounds(changelog)
    if now is None:
        return []
    blocks, procedures = tables()
    catalog = selected_catalog(procedures, blocks, case_sensitive=case_sensitive).select("procedure_id", "enabled_on", *LABELS)
    new_catalog = catalog_changed(spark, report_table, catalog)
    if new_catalog or now != _bounds(read_changelog(spark, counts_table, upto=batch_id - 1)):
        years = list(range(now[0].year, now[1].year + 1))
    else:
        years = sorted(set(changed_years))
    if not years:
        return []
    touched = F.col("month_start").between(date_lit(dt.date(years[0], 1, 1)), date_lit(dt.date(years[-1], 12, 1)))
    report = year_report(
        catalog,
        latest_counts(changelog.where(touched)),
        now[0],
        last_of_month(now[1]),
        case_sensitive=case_sensitive,
        marker=marker,
    ).where(F.col("report_year").isin(years))
    _write(report.select(*REPORT_COLUMNS), "report_year", report_table)
    if new_catalog:
        _write(catalog.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "batch_id", catalog_folder(report_table))
    return years


def _write(rows: DataFrame, column: str, table: str) -> None:
    """Overwrite the partitions of ``table`` that ``rows`` belong to."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(table)


def start_report_refresh(
    spark: SparkSession,
    filings_stream: DataFrame,
    tables: CatalogTables,
    counts_table: str,
    report_table: str,
    checkpoint: str,
    available_now: bool = True,
    case_sensitive: bool = False,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start the stream that keeps ``report_table`` equal to the whole-history report."""

    def on_batch(changes: DataFrame, batch_id: int) -> None:
        years = [r.y for r in changes.select(F.year("month_start").alias("y")).distinct().collect()]
        refresh_years(spark, tables, counts_table, report_table, batch_id, years, case_sensitive)

    return start_monthly_counts(
        filings_stream,
        counts_table,
        checkpoint,
        on_batch=on_batch,
        available_now=available_now,
        compact_every=compact_every,
    )


def read_report(spark: SparkSession, report_table: str) -> DataFrame:
    """The stored report, columns in report order and rows sorted."""
    report = spark.read.parquet(report_table).select(*REPORT_COLUMNS)
    return sort_report(report.withColumn("report_year", F.col("report_year").cast("int"))).select(
        *REPORT_COLUMNS
    )
