"""Ready-to-run jobs over a folder holding the reporting tables.

Each job takes a Spark session and the folder with ``catalog_blocks``,
``catalog_procedures``, ``filings`` and ``report_requests`` (one Parquet table
each), reads them with their declared schemas and returns a DataFrame. The
keyword defaults are the dashboard's standard views; pass other values to run
the same job for another period or selection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions.calendar import MONTH_HEADINGS_ES
from monthwise.operators.audit import (
    count_revisions,
    hidden_by_enablement,
    merged_labels,
    uncounted_filings,
)
from monthwise.operators.catalog import active_catalog, select_names
from monthwise.operators.counts import monthly_counts
from monthwise.operators.feed import latest_versions
from monthwise.operators.filters import active_rows, within_days
from monthwise.operators.grid import fill_months, mark_availability, month_grid, range_cells
from monthwise.operators.periods import (
    START_MISSING,
    Period,
    ReportError,
    date_rule_broken,
    history_bounds,
    month_spine,
    resolve_period,
)
from monthwise.operators.requests import request_periods as periods_of_requests
from monthwise.operators.requests import selection_misses as misses_of_requests
from monthwise.operators.requests import selection_tokens as tokens_of_requests
from monthwise.operators.requests import validate_requests
from monthwise.operators.spells import enablement_uptake as uptake_after_enablement
from monthwise.operators.spells import idle_spells as spells_without_filings
from monthwise.operators.subtotals import block_subtotals
from monthwise.plans import count_history
from monthwise.plans.incremental import (
    load_new_files,
    merge_batch,
    read_counts,
    recorded_between,
)
from monthwise.plans.per_request import reports_per_request
from monthwise.plans.report import (
    history_as_of,
    history_counts,
    history_from_counts,
    history_period,
    monthly_history,
    period_counts,
)
from monthwise.sources.by_month import read_months, store_by_month
from monthwise.sources.storage import ensure_checkpoint_folder, new_job_folder
from monthwise.sources.tables import (
    read_blocks,
    read_filings,
    read_filings_stream,
    read_procedures,
    read_requests,
    stream_source_path,
)
from monthwise.streaming import counts as stream_counts
from monthwise.streaming import report as stream_report


def report_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """The report over the whole active history, with no selection."""
    return monthly_history(
        read_blocks(spark, folder), read_procedures(spark, folder), read_filings(spark, folder)
    )


def report_date_range(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2019, 3, 15),
    end: dt.date = dt.date(2021, 8, 10),
) -> DataFrame:
    """The report for an explicit day range; edge months count only in-range days."""
    return monthly_history(
        read_blocks(spark, folder),
        read_procedures(spark, folder),
        read_filings(spark, folder),
        start=start,
        end=end,
    )


def report_single_day(
    spark: SparkSession, folder: str, day: dt.date = dt.date(2020, 2, 29)
) -> DataFrame:
    """The report for one day: a single month column, counting the whole day."""
    return report_date_range(spark, folder, start=day, end=day)


def report_by_block(
    spark: SparkSession, folder: str, block_names: str | None = " salud |AMBIENTE|Salud|Nope|"
) -> DataFrame:
    """The whole-history report restricted to a pipe-separated block selection."""
    return monthly_history(
        read_blocks(spark, folder),
        read_procedures(spark, folder),
        read_filings(spark, folder),
        block_names=block_names,
    )


def report_by_procedure(spark: SparkSession, folder: str, procedure_names: str | None) -> DataFrame:
    """The whole-history report restricted to a pipe-separated procedure selection."""
    return monthly_history(
        read_blocks(spark, folder),
        read_procedures(spark, folder),
        read_filings(spark, folder),
        procedure_names=procedure_names,
    )


def report_all_filters(
    spark: SparkSession,
    folder: str,
    procedure_names: str | None = None,
    start: dt.date = dt.date(2017, 11, 20),
    end: dt.date = dt.date(2023, 2, 14),
    block_names: str | None = "Salud|ambiente",
) -> DataFrame:
    """The report with a day range, a block selection and a procedure selection."""
    return monthly_history(
        read_blocks(spark, folder),
        read_procedures(spark, folder),
        read_filings(spark, folder),
        start=start,
        end=end,
        block_names=block_names,
        procedure_names=procedure_names,
    )


def report_case_sensitive(
    spark: SparkSession, folder: str, block_names: str | None = "Salud|SALUD |ambiente"
) -> DataFrame:
    """The block-selected whole-history report where letter case matters everywhere."""
    return monthly_history(
        read_blocks(spark, folder),
        read_procedures(spark, folder),
        read_filings(spark, folder),
        block_names=block_names,
        case_sensitive=True,
    )


def report_as_of(
    spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2024, 1, 1)
) -> DataFrame:
    """The whole-history report as it stood at ``as_of``: later-recorded rows are ignored."""
    filings = history_as_of(read_filings(spark, folder), as_of)
    return monthly_history(read_blocks(spark, folder), read_procedures(spark, folder), filings)


def active_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose soft-delete flag is set, copies included."""
    return active_rows(read_filings(spark, folder))


def day_range_filter(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2020, 2, 1),
    end: dt.date = dt.date(2020, 2, 29),
) -> DataFrame:
    """Active transactions in whole days ``start`` .. ``end``, the end day to its last instant."""
    return within_days(active_rows(read_filings(spark, folder)), start, end)


def history_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default report period: whole months spanned by all active, dated transactions."""
    return history_bounds(read_filings(spark, folder))


def month_spine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every month of the default period (whole active history), one row each."""
    period = resolve_period(read_filings(spark, folder))
    return month_spine(spark, period.start, period.end)


def active_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Active procedures joined to their active blocks."""
    return active_catalog(read_procedures(spark, folder), read_blocks(spark, folder))


def select_blocks(
    spark: SparkSession, folder: str, block_names: str | None = " Salud | ADUANAS ||Nope"
) -> DataFrame:
    """Active catalog rows whose block name is in a pipe-separated selection."""
    return select_names(active_catalog_job(spark, folder), "block_name", block_names)


def select_procedures(spark: SparkSession, folder: str, procedure_names: str | None) -> DataFrame:
    """Active catalog rows whose procedure name is in a pipe-separated selection."""
    return select_names(active_catalog_job(spark, folder), "procedure_name", procedure_names)


def _default_grid(spark: SparkSession, folder: str) -> DataFrame:
    filings = read_filings(spark, folder)
    period = resolve_period(filings)
    catalog = active_catalog(read_procedures(spark, folder), read_blocks(spark, folder))
    return month_grid(catalog, period.start, period.end)


def month_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every active catalog procedure times every month of the whole active history."""
    return _default_grid(spark, folder)


def monthly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Active, dated transactions per procedure and calendar month, over the whole table."""
    return monthly_counts(active_rows(read_filings(spark, folder)))


def _filled_grid(spark: SparkSession, folder: str) -> DataFrame:
    counts = monthly_counts_job(spark, folder)
    return fill_months(_default_grid(spark, folder), counts)


def zero_filled_months(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid month with its transaction count, zero where there is none."""
    return _filled_grid(spark, folder).select("procedure_id", "month_start", "n")


def availability_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid month labelled 'ST' (not yet available) or with its count, plus the masked value."""
    cells = mark_availability(_filled_grid(spark, folder))
    return cells.select("procedure_id", "month_start", "cell", "value")


def hidden_by_enablement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure-months whose transactions the 'ST' marker hides."""
    return hidden_by_enablement(
        read_filings(spark, folder), read_procedures(spark, folder), read_blocks(spark, folder)
    )


def uncounted_filings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored transaction the whole-history report cannot count, with the first reason."""
    return uncounted_filings(
        read_filings(spark, folder), read_procedures(spark, folder), read_blocks(spark, folder)
    )


def merged_report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label sets under which the report merges several distinct procedures into one row."""
    return merged_labels(read_procedures(spark, folder), read_blocks(spark, folder))


def monthly_count_revisions(
    spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1)
) -> DataFrame:
    """How rows recorded after ``cutoff`` revise monthly counts already reported at it."""
    return count_revisions(read_filings(spark, folder), cutoff)


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged report call with the first date rule it breaks (null when valid)."""
    history = history_period(read_filings(spark, folder))
    return validate_requests(read_requests(spark, folder), history)


def request_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting period of each valid logged call."""
    history = history_period(read_filings(spark, folder))
    periods = periods_of_requests(read_requests(spark, folder), history)
    return periods.select("request_id", "period_start", "period_end", "months")


def selection_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The trimmed name pieces of each logged call's block and procedure selections."""
    return tokens_of_requests(read_requests(spark, folder))


def incremental_monthly_counts(
    spark: SparkSession,
    folder: str,
    cutoff: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """Build a stored monthly-count table from two recorded-time batches.

    Rows recorded before ``cutoff`` are loaded first, then everything recorded
    since is merged into the stored table; the second batch is then submitted
    again, which the table ignores because it is already committed. The result
    equals counting the whole table at once. The table is a fresh folder under the
    session's shared checkpoint folder; ``load_new_files`` keeps a lasting one.
    """
    table = new_job_folder(spark, "monthly-counts")
    filings = read_filings(spark, folder)
    merge_batch(spark, table, recorded_between(filings, None, cutoff), "before the cutoff")
    for _ in range(2):
        merge_batch(spark, table, recorded_between(filings, cutoff, None), "since the cutoff")
    return read_counts(spark, table)


def streaming_monthly_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Count filings per procedure and month from a stream, then read the counts table.

    The filings table is read as a file stream in stored order and processed to
    the end (available-now trigger). ``work`` holds the counts table and the
    query checkpoint; it defaults to a fresh folder under the shared checkpoint
    folder. Running again with the same ``work`` resumes from the checkpoint.
    """
    work = work or new_job_folder(spark, "streaming-counts")
    stream = read_filings_stream(spark, stream_source_path(folder, "filings"))
    query = stream_counts.start_monthly_counts(stream, f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    return stream_counts.read_counts(spark, f"{work}/counts")


def streaming_report_refresh(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Keep the whole-history report table current from a stream of filings, then read it."""
    work = work or new_job_folder(spark, "streaming-report")
    stream = read_filings_stream(spark, stream_source_path(folder, "filings"))
    query = stream_report.start_report_refresh(
        spark,
        stream,
        lambda: (read_blocks(spark, folder), read_procedures(spark, folder)),
        f"{work}/counts",
        f"{work}/report",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return stream_report.read_report(spark, f"{work}/report")


def report_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """The report of every valid logged call, each row tagged with its request id."""
    ensure_checkpoint_folder(spark)
    return reports_per_request(
        read_requests(spark, folder),
        read_blocks(spark, folder),
        read_procedures(spark, folder),
        read_filings(spark, folder),
    )


def report_from_stored_counts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The whole-history report rendered from a stored monthly-count table.

    Filings files that the table has not counted yet are merged first; the report
    itself reads only that table and the catalogs, never the transactions. ``table``
    defaults to a fresh folder under the session's shared checkpoint folder.
    """
    table = table or new_job_folder(spark, "monthly-counts")
    load_new_files(spark, table, f"{folder}/filings.parquet")
    return history_from_counts(
        read_blocks(spark, folder), read_procedures(spark, folder), read_counts(spark, table)
    )


def request_spec_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """How many valid report calls ask for the same period and selections, to size a cache.

    Selections agree whatever the order, repetition, case and padding of their names.
    """

    def normal(names: str) -> Column:
        pieces = F.transform(F.split(names, r"\|", -1), lambda piece: F.lower(F.trim(piece)))
        return F.when(F.trim(names) != "", F.array_join(F.array_sort(F.array_distinct(pieces)), "|"))

    return (
        request_periods(spark, folder)
        .select("request_id", "period_start", "period_end")
        .join(read_requests(spark, folder), "request_id")
        .groupBy(
            "period_start",
            "period_end",
            normal("block_names").alias("blocks"),
            normal("procedure_names").alias("procedures"),
        )
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def _history(spark: SparkSession, folder: str):
    """The active catalog, the whole-history period and its monthly counts, from one scan of the filings."""
    ensure_checkpoint_folder(spark)
    period, counts = history_counts(read_filings(spark, folder))
    return active_catalog_job(spark, folder), counts, period


def report_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's and year's filings by block and over all blocks, under the dashboard's headings."""
    return block_subtotals(*_history(spark, folder), headings=MONTH_HEADINGS_ES)


def idle_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of months in which an available procedure had no filings."""
    return spells_without_filings(*_history(spark, folder))


def enablement_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """How many newly enabled procedures have started, by year of enablement and months since."""
    return uptake_after_enablement(*_history(spark, folder))


def selection_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Names that logged calls select but no eligible block or procedure has."""
    return misses_of_requests(read_requests(spark, folder), active_catalog_job(spark, folder))


def report_cells_export(
    spark: SparkSession,
    folder: str,
    start: dt.date | None = dt.date(2019, 3, 15),
    end: dt.date | None = dt.date(2021, 8, 10),
    table: str | None = None,
) -> DataFrame:
    """The cells behind the report of a day range, written by year, so that its rows can be drilled into."""
    rule = START_MISSING if start is None else date_rule_broken(start, end)
    if rule is not None:
        raise ReportError(rule)
    counts = period_counts(read_filings(spark, folder), Period(start, end))
    cells = range_cells(active_catalog_job(spark, folder).drop("block_id"), counts, start, end)
    columns = ["procedure_id", "block_order", "block_name", "procedure_order", "procedure_name"]
    cells = cells.select(*columns, "report_year", "report_month", "cell", "value")
    table = table or new_job_folder(spark, "report-cells")
    cells.write.partitionBy("report_year").parquet(table)
    return spark.read.schema(cells.schema).parquet(table).select(*cells.columns)


def monthly_count_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every published version of each monthly count, with the day it was replaced on.

    ``table`` keeps the versions; publications that it lacks are added. It
    defaults to a fresh folder under the session's shared checkpoint folder.
    """
    table = table or new_job_folder(spark, "count-history")
    count_history.publish(spark, table, read_filings(spark, folder))
    return count_history.read_versions(spark, table)


def filings_by_month(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2019, 3, 15),
    end: dt.date = dt.date(2021, 8, 10),
    place: str | None = None,
) -> DataFrame:
    """Store all filings by month and list what each month holds.

    The report of the days ``start`` .. ``end`` is made from the stored months alone and
    written beside them. ``place`` must be new; it defaults to a fresh folder under the
    session's shared checkpoint folder.
    """
    place = place or new_job_folder(spark, "filings-by-month")
    store_by_month(read_filings(spark, folder), f"{place}/filings")
    report = monthly_history(
        read_blocks(spark, folder),
        read_procedures(spark, folder),
        read_months(spark, f"{place}/filings", start, end),
        start=start,
        end=end,
    )
    report.write.parquet(f"{place}/report")
    stored = read_months(spark, f"{place}/filings").groupBy("month_start")
    return stored.agg(F.count(F.lit(1)).alias("filings"), F.count_if("active").alias("active_filings"))


def current_filings(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """The current version of each transaction; contradictory ones are set aside with all their rows.

    Both are written as tables, ``current`` and ``quarantine``, in ``place``, which must be new;
    it defaults to a fresh folder under the session's shared checkpoint folder.
    """
    place = place or new_job_folder(spark, "current-filings")
    filings = read_filings(spark, folder)
    latest_versions(filings).write.partitionBy("contradictory").parquet(f"{place}/current")
    schema = T.StructType([*filings.schema.fields, T.StructField("contradictory", T.BooleanType())])
    latest = spark.read.schema(schema).parquet(f"{place}/current")
    contradictory = latest.where("contradictory").select(F.col("txn_id").alias("_id"))
    aside = filings.join(contradictory, F.col("txn_id").eqNullSafe(F.col("_id")), "left_semi")
    aside.write.parquet(f"{place}/quarantine")
    return latest.where("not contradictory").select(*filings.columns)
