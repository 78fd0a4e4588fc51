"""Monthly numbers added up by block and over all blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.calendar import MONTH_COLUMNS, date_lit, month_end
from monthwise.functions.names import name_key
from monthwise.operators.grid import before_enablement
from monthwise.operators.periods import Period


def block_subtotals(
    catalog: DataFrame,
    counts: DataFrame,
    period: Period,
    headings: Sequence[str] = MONTH_COLUMNS,
    case_sensitive: bool = False,
) -> DataFrame:
    """One row per block label and year (``level`` 'block'), and one per year over all ('all').

    A block label is a block order and name, compared as the report compares
    them and shown in its least spelling; blocks that agree are added up. The
    twelve columns ``headings`` hold each month's transactions (null outside the
    period, months before a procedure's enabling left out), ``total`` the year's.
    The 'all' rows are there even if the catalog is empty.

    Both levels come from one aggregation over grouping sets. Its input is one
    row per non-empty procedure-month and one per block label and year, so a year
    without any transaction still has its rows.
    """
    years = F.explode(F.sequence(F.lit(period.start.year), F.lit(period.end.year))).alias("report_year")
    block = name_key("block_name", case_sensitive).alias("_block")
    nothing = [F.lit(None).cast("int").alias("_month"), F.lit(0).cast("bigint").alias("_n")]

    labels = catalog.groupBy("block_order", block).agg(F.min("block_name").alias("block_name"))
    rows = labels.select("block_order", "_block", "block_name", F.lit(True).alias("_known"), years, *nothing)
    every_year = counts.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("block_order"),
        F.lit(None).cast("string").alias("_block"),
        F.lit(None).cast("string").alias("block_name"),
        F.lit(False).alias("_known"),
        years,
        *nothing,
    )
    shown = counts.join(catalog.select("procedure_id", "block_order", block, "enabled_on"), "procedure_id").where(
        ~before_enablement(month_end("month_start"), F.col("enabled_on"))
    )
    facts = shown.select(
        "block_order",
        "_block",
        F.lit(None).cast("string").alias("block_name"),
        F.lit(True).alias("_known"),
        F.year("month_start").alias("report_year"),
        F.month("month_start").alias("_month"),
        F.col("n").alias("_n"),
    )

    def month(i: int, heading: str):
        day1 = F.make_date(F.col("report_year"), F.lit(i + 1), F.lit(1))
        inside = (day1 >= date_lit(period.first_month)) & (day1 <= date_lit(period.end))
        return F.when(inside, F.coalesce(F.col(f"_m{i}"), F.lit(0))).cast("bigint").alias(heading)

    by_label = ["block_order", "_block", "report_year"]
    summed = (
        rows.unionByName(every_year)
        .unionByName(facts)
        .groupingSets([by_label, ["report_year"]], *by_label)
        .agg(
            F.grouping("_block").alias("_all"),
            F.min("block_name").alias("_name"),
            F.max("_known").alias("_known"),
            *[F.sum(F.when(F.col("_month") == i + 1, F.col("_n"))).alias(f"_m{i}") for i in range(12)],
            F.sum("_n").cast("bigint").alias("total"),
        )
        .where((F.col("_all") == 1) | F.col("_known"))
    )
    return summed.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("block")).alias("level"),
        "block_order",
        F.when(F.col("_all") == 0, F.col("_name")).alias("block_name"),
        F.col("report_year").cast("int").alias("report_year"),
        *[month(i, heading) for i, heading in enumerate(headings)],
        "total",
    )
