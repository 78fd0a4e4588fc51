"""Runs of months in which an available procedure had no transactions, and how new ones come into use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.calendar import date_lit, month_index, month_start
from monthwise.operators.periods import Period


def _month_of_index(index):
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def idle_spells(catalog: DataFrame, counts: DataFrame, period: Period) -> DataFrame:
    """Each longest run of months whose report cell is '0', per procedure.

    Columns: ``procedure_id, first_month, last_month, months``. A run starts no
    earlier than the month of the procedure's ``enabled_on``, crosses year ends
    and stops at the period's edges.

    Runs are the gaps between a procedure's counted months, so the grid of all
    months is never built: a procedure without a single transaction is one
    row throughout. The window sorts a procedure's months only.
    """
    first, last = (F.lit(day.year * 12 + day.month - 1) for day in (period.first_month, period.last_month))
    opened = F.greatest(first, F.coalesce(month_index("enabled_on"), first))
    available = catalog.select("procedure_id", opened.alias("_opened"))
    counted = counts.select("procedure_id", month_index("month_start").alias("_month")).distinct()
    busy = counted.join(available, "procedure_id").where(F.col("_month") >= F.col("_opened"))
    edges = available.select("procedure_id", (F.col("_opened") - 1).alias("_month"))
    following = F.lead("_month").over(Window.partitionBy("procedure_id").orderBy("_month"))
    gaps = edges.unionByName(busy.select("procedure_id", "_month")).withColumn(
        "_next", F.coalesce(following, last + 1)
    )
    return gaps.where(F.col("_next") - F.col("_month") > 1).select(
        "procedure_id",
        _month_of_index(F.col("_month") + 1).alias("first_month"),
        _month_of_index(F.col("_next") - 1).alias("last_month"),
        (F.col("_next") - F.col("_month") - 1).cast("int").alias("months"),
    )


def enablement_uptake(catalog: DataFrame, counts: DataFrame, period: Period) -> DataFrame:
    """How procedures enabled within the period come into use, by year and months since.

    Columns: ``enabled_year, age, procedures, started, filings``. ``procedures``
    is how many reach that age within the period, ``started`` how many of them
    have had a transaction by then, ``filings`` their transactions of exactly
    that age. The month of ``enabled_on`` has age 0; earlier ones don't count.

    Procedures are first grouped by the age they reach and the age of their first
    transaction; only these few groups are spread over the ages.
    """
    enabled = catalog.where(F.col("enabled_on").between(date_lit(period.start), date_lit(period.end))).select(
        "procedure_id",
        F.year("enabled_on").alias("enabled_year"),
        F.floor(F.months_between(date_lit(period.last_month), month_start("enabled_on"))).cast("int").alias("_reached"),
        month_index("enabled_on").alias("_enabled"),
    )
    aged = (
        counts.join(enabled, "procedure_id")
        .withColumn("age", (month_index("month_start") - F.col("_enabled")).cast("int"))
        .where(F.col("age") >= 0)
    )
    first = aged.groupBy("procedure_id").agg(F.min("age").alias("_first"))
    groups = enabled.join(first, "procedure_id", "left").groupBy("enabled_year", "_reached", "_first").count()
    ages = groups.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("_reached"))))
    reached = ages.groupBy("enabled_year", "age").agg(
        F.sum("count").alias("procedures"),
        F.coalesce(F.sum(F.when(F.col("_first") <= F.col("age"), F.col("count"))), F.lit(0)).alias("started"),
    )
    filings = aged.groupBy("enabled_year", "age").agg(F.sum("n").alias("filings"))
    return reached.join(filings, ["enabled_year", "age"], "left").fillna(0, ["filings"])
