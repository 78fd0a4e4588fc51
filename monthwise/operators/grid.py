"""Dense month grids: every procedure times every month, gap-filled and labelled.

These operators materialise one row per procedure and month, which is what a
per-month export needs. The yearly report itself does not go through the dense
grid (see ``monthwise.operators.pivot.year_report``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.calendar import as_column, date_lit, month_end, month_start

ST = "ST"


def month_grid(
    catalog: DataFrame,
    start: dt.date | Column | str,
    end: dt.date | Column | str,
    key: str = "procedure_id",
    carry: Sequence[str] = ("enabled_on",),
    partitions: int | None = None,
) -> DataFrame:
    """One row per catalog row and month from ``start``'s month to ``end``'s.

    Columns: ``key, month_start, month_end, report_year, report_month, carry...``.
    The months are generated per row with ``explode(sequence(...))`` rather than
    a cartesian product, so no nested-loop join is planned. A catalog is often
    stored as one small file, so it is first spread by ``key`` over
    ``partitions`` tasks (default: the session's shuffle partitions): the
    grid, which multiplies its rows by the number of months, is then generated
    on every core. ``start`` and ``end`` may be dates or columns, so one grid
    can hold rows of different periods.
    """
    months = F.sequence(
        month_start(as_column(start)), month_start(as_column(end)), F.expr("INTERVAL 1 MONTH")
    )
    n = partitions or int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = catalog.repartition(n, key)
    grid = spread.select(key, *carry, F.explode(months).alias("month_start"))
    return grid.select(
        key,
        "month_start",
        month_end("month_start").alias("month_end"),
        F.year("month_start").alias("report_year"),
        F.month("month_start").alias("report_month"),
        *carry,
    )


def fill_months(
    grid: DataFrame,
    counts: DataFrame,
    keys: Sequence[str] = ("procedure_id", "month_start"),
    measure: str = "n",
) -> DataFrame:
    """Attach each grid row's count, with zero where there is none.

    A left outer equi-join keeps the empty months. Counts of keys that are not
    in the grid are dropped by the join. Spark picks the strategy: a broadcast
    of the counts while they are small, a shuffled join once they grow.
    """
    right = counts.select(*keys, measure)
    return grid.join(right, list(keys), "left").withColumn(
        measure, F.coalesce(F.col(measure), F.lit(0)).cast("bigint")
    )


def before_enablement(month_end_col: Column, enabled_on: Column) -> Column:
    """True when the whole month ended before the procedure became available.

    The enabling month itself is never "before": it keeps all its transactions,
    even those earlier than the enabling day. A null date is never "before".
    """
    return enabled_on.isNotNull() & (month_end_col < enabled_on)


def mark_availability(
    df: DataFrame,
    enabled_on: str = "enabled_on",
    month_end_col: str = "month_end",
    measure: str = "n",
    marker: str = ST,
) -> DataFrame:
    """Add ``cell`` (the marker or the count as text) and ``value`` (masked count).

    Before enablement the cell is ``marker`` and the value 0, even when
    transactions exist that month: the marker hides them from the cell and the
    total alike. Otherwise the cell is the count as plain decimal text.
    """
    hidden = before_enablement(F.col(month_end_col), F.col(enabled_on))
    return df.withColumn(
        "cell", F.when(hidden, F.lit(marker)).otherwise(F.col(measure).cast("string"))
    ).withColumn(
        "value", F.when(hidden, F.lit(0)).otherwise(F.col(measure)).cast("bigint")
    )


def range_cells(catalog: DataFrame, counts: DataFrame, start: dt.date, end: dt.date, marker: str = ST) -> DataFrame:
    """The cells behind a report of the days ``start`` .. ``end``, one per catalog row and month.

    Every month of the years that the range touches has a row with the catalog's
    columns, ``report_year``, ``report_month``, ``cell`` and ``value``; outside
    the range the last two are null. ``counts`` are those of the range.
    """
    carried = [c for c in catalog.columns if c != "procedure_id"]
    grid = month_grid(catalog, start.replace(month=1, day=1), end.replace(month=12, day=31), carry=carried)
    cells = mark_availability(fill_months(grid, counts), marker=marker)
    inside = F.col("month_start").between(month_start(date_lit(start)), date_lit(end))
    return cells.select(
        "procedure_id",
        *carried,
        "report_year",
        "report_month",
        F.when(inside, F.col("cell")).alias("cell"),
        F.when(inside, F.col("value")).alias("value"),
    )
