"""Monthly transaction counts, the only aggregation that touches the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.calendar import month_start


def monthly_counts(
    transactions: DataFrame,
    keys: Sequence[str] = ("procedure_id",),
    ts: str = "occurred_at",
) -> DataFrame:
    """Rows per key and calendar month of ``ts``: ``keys..., month_start, n``.

    Every stored row counts (no de-duplication); rows without a time are
    skipped; a null key is a group of its own. The month is taken from the
    stored wall-clock time. Spark aggregates partially inside each task before
    the shuffle, so a hot key holding a large share of the rows leaves each
    task as a single row per month and cannot skew the exchange.
    """
    return (
        transactions.where(F.col(ts).isNotNull())
        .groupBy(*keys, month_start(ts).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
