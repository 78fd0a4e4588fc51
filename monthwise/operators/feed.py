"""Reducing a feed of re-sent and corrected transactions to what holds now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(transactions: DataFrame, key: str = "txn_id", version: str = "recorded_at") -> DataFrame:
    """One row per ``key``: its row of the greatest ``version``, and whether others contradict it.

    Adds ``contradictory``: true when rows that differ in any column share that
    version. Equal rows are copies of each other (nulls agree) and count once.
    Copies are merged inside each task, so a row that was sent a million times
    leaves it as one.
    """
    rest = F.struct(*[c for c in transactions.columns if c not in (key, version)])
    versions = transactions.groupBy(key, version).agg(F.min(rest).alias("_least"), F.max(rest).alias("_most"))
    latest = versions.groupBy(key).agg(F.max(F.struct(version, "_least", "_most")).alias("_latest"))
    columns = [F.col(key) if c == key else F.col(f"_latest.{c}") if c == version else F.col(f"_latest._least.{c}") for c in transactions.columns]
    same = F.col("_latest._least").eqNullSafe(F.col("_latest._most"))
    return latest.select(*[c.alias(n) for c, n in zip(columns, transactions.columns, strict=True)], (~same).alias("contradictory"))
