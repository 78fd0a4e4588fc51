"""Connected components of a large graph, by links that move to ever smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.sources.storage import stored


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the least of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return both.withColumn("least", least).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of these."""
    found = links.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    return found.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node without any."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("end"))
    counts = ends.groupBy("end.id").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
    return not counts.filter("up > 1 or up = 1 and least = 0").count()


def connected(links: DataFrame) -> DataFrame:
    """(id, component) of every node in `links` (a, b); a component is its smallest id.

    Links never become more. Each round is written to the checkpoint folder; there are about
    as many as the logarithm of the longest path.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(links):
        links = stored(_smaller_to_least(_larger_to_least(links)), "links")
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.toDF("id", "component").unionByName(roots.select("id", F.col("id").alias("component")))
