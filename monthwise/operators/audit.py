"""Audits that explain what the report does not show, and why.

The report silently drops or hides data in several ways: inactive rows,
undated rows, unknown or inactive procedures and blocks, months hidden by the
'ST' marker, and procedures merged under a shared label set. These operators
make each of those visible, as ordinary distributed joins and aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.calendar import month_end, month_start, timestamp_ntz_lit
from monthwise.functions.names import name_key
from monthwise.operators.catalog import active_catalog
from monthwise.operators.counts import monthly_counts
from monthwise.operators.filters import active_rows
from monthwise.operators.grid import before_enablement

# Reasons a stored transaction is not counted, in the order they are checked.
UNCOUNTED_REASONS = (
    "inactive_row",
    "no_time",
    "no_procedure",
    "inactive_procedure",
    "no_block",
    "inactive_block",
    "before_enablement",
)


def uncounted_filings(filings: DataFrame, procedures: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every stored transaction the whole-history report cannot count, with the first reason.

    Columns: ``txn_id, procedure_id, occurred_at, reason``. Copies give repeated
    rows. The catalogs are looked up with left equi-joins (procedure and block
    ids are unique, so no row is multiplied); Spark broadcasts them while they
    are small, and AQE splits a hot procedure's partition if they are not.
    """
    procs = procedures.select(
        "procedure_id",
        F.col("block_id").alias("_block_id"),
        F.col("enabled_on").alias("_enabled_on"),
        F.col("active").alias("_procedure_active"),
        F.lit(True).alias("_procedure_known"),
    )
    blks = blocks.select(
        F.col("block_id").alias("_block_key"),
        F.col("active").alias("_block_active"),
        F.lit(True).alias("_block_known"),
    )
    joined = filings.join(procs, "procedure_id", "left").join(
        blks, F.col("_block_id") == F.col("_block_key"), "left"
    )

    def not_true(c: str):
        return ~F.coalesce(F.col(c), F.lit(False))

    checks = [
        not_true("active"),
        F.col("occurred_at").isNull(),
        F.col("_procedure_known").isNull(),
        not_true("_procedure_active"),
        F.col("_block_known").isNull(),
        not_true("_block_active"),
        before_enablement(month_end("occurred_at"), F.col("_enabled_on")),
    ]
    reason = F.when(checks[0], F.lit(UNCOUNTED_REASONS[0]))
    for check, name in zip(checks[1:], UNCOUNTED_REASONS[1:]):
        reason = reason.when(check, F.lit(name))
    return (
        joined.select("txn_id", "procedure_id", "occurred_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def hidden_by_enablement(filings: DataFrame, procedures: DataFrame, blocks: DataFrame) -> DataFrame:
    """Procedure-months whose real transactions the 'ST' marker hides.

    Over the whole active history: one row per eligible procedure and month
    that ended before the procedure's enabling day but has active transactions.
    ``hidden`` is their number (copies included). The facts are counted first
    and only the small monthly counts meet the catalog.
    """
    counts = monthly_counts(active_rows(filings))
    catalog = active_catalog(procedures, blocks).select("procedure_id", "enabled_on")
    return (
        counts.join(catalog, "procedure_id")
        .where(before_enablement(month_end("month_start"), F.col("enabled_on")))
        .select("procedure_id", "month_start", "enabled_on", F.col("n").alias("hidden"))
    )


def merged_labels(procedures: DataFrame, blocks: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Label sets under which the report merges several distinct procedures.

    Eligible procedures are grouped by block order, block name, procedure order
    and procedure name (names compared by ``name_key``; nulls equal). One row per
    group with two or more procedures, showing the least spelling of each name,
    the number of procedures and their ids in ascending order. The id list is
    bounded by the catalog, a dimension table.
    """
    catalog = active_catalog(procedures, blocks)
    groups = catalog.groupBy(
        "block_order",
        name_key("block_name", case_sensitive).alias("_block_key"),
        "procedure_order",
        name_key("procedure_name", case_sensitive).alias("_procedure_key"),
    ).agg(
        F.min("block_name").alias("block_name"),
        F.min("procedure_name").alias("procedure_name"),
        F.count(F.lit(1)).alias("procedures"),
        F.sort_array(F.collect_list("procedure_id")).alias("procedure_ids"),
    )
    return groups.where(F.col("procedures") >= 2).select(
        "block_order", "block_name", "procedure_order", "procedure_name", "procedures", "procedure_ids"
    )


def count_revisions(filings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """How rows recorded after ``cutoff`` revise monthly counts reported at ``cutoff``.

    Among active, dated rows: one row per procedure and month that has at least
    one late row (occurred before the cutoff, recorded after it). ``reported``
    counts the month's rows recorded by the cutoff, ``late`` the late ones.
    Months after the cutoff's month cannot hold late rows, so they are pruned
    at the scan; the rest is a single aggregation with conditional counts.
    """
    cut = timestamp_ntz_lit(cutoff)
    horizon = dt.datetime.combine(_next_month(cutoff.date()), dt.time())
    facts = active_rows(filings).where(
        F.col("occurred_at").isNotNull()
        & (F.col("occurred_at") < timestamp_ntz_lit(horizon))
    )
    late = (F.col("occurred_at") < cut) & (F.col("recorded_at") > cut)
    return (
        facts.groupBy("procedure_id", month_start("occurred_at").alias("month_start"))
        .agg(
            F.count_if(F.col("recorded_at") <= cut).alias("reported"),
            F.count_if(late).alias("late"),
        )
        .where(F.col("late") > 0)
    )


def _next_month(day: dt.date) -> dt.date:
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
