"""Broadcast hints only behind a row-count check."""

from __future__ import annotations

from monthwise.operators.sizing import broadcast_if_small
from tests.plans import plan_text


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    big = spark.range(0, 50_000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_if_small(small, max_rows=100), "k")
        assert "BroadcastHashJoin" in plan_text(hinted)
        unhinted = small.join(broadcast_if_small(big, max_rows=100), "k")
        assert "BroadcastHashJoin" not in plan_text(unhinted)
        assert hinted.count() == 10 and unhinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
