"""Comparison of all rows of a group in tiles of bounded size.

A group is cut into blocks, and each two blocks meet in one tile, so that a group of any size
is compared in many tasks, none of which holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(rows: DataFrame, key: str, block: int = 1024, band: str | None = None) -> DataFrame:
    """Add `tile` and `side` to rows (`key`, id, ...); keys with one row go.

    Rows of one key meet in exactly one tile: on the same side if that tile has only side 0,
    else on different ones. With `band`, only rows of equal or neighbouring bands meet.
    """
    rows = rows.withColumn("band", F.col(band) if band else F.lit(0)).withColumn("key", F.col(key))
    sizes = rows.groupBy("key", "band").agg(F.count(F.lit(1)).alias("n"))
    near = F.explode(F.array(*[F.struct((F.col("band") + d).alias("band"), F.lit(-d).alias("off"), F.col("n").alias("n")) for d in (-1, 0, 1)]))
    near = sizes.select("key", near.alias("x")).select("key", "x.*")
    plan = near.groupBy("key", "band").agg(
        F.sum("n").alias("around"), *[F.coalesce(F.max(F.when(F.col("off") == d, F.ceil(F.col("n") / block))), F.lit(0)).alias(name) for d, name in ((0, "own"), (1, "above"))],
        F.coalesce(F.max(F.when(F.col("off") == -1, F.ceil(F.col("n") / block))), F.lit(0)).alias("below"),
    ).filter("own > 0 and around > 1")
    cut = F.pmod(F.xxhash64("id"), F.col("own"))
    last = F.col("own") - 1

    def to(count: str, low, high, side) -> F.Column:
        other = F.sequence(F.lit(0), F.greatest(F.col(count) - 1, F.lit(0)))
        made = F.transform(other, lambda o: F.struct(F.xxhash64("key", *low(o), *high(o)).alias("tile"), side(o).cast("int").alias("side")))
        return F.when(F.col(count) > 0, made).otherwise(F.slice(made, 1, 0))

    same = to("own", lambda o: (F.col("band"), F.least("cut", o)), lambda o: (F.col("band"), F.greatest("cut", o)), lambda o: F.col("cut") > o)
    up = to("above", lambda o: (F.col("band"), F.col("cut")), lambda o: (F.col("band") + 1, o), lambda o: F.lit(0))
    down = to("below", lambda o: (F.col("band") - 1, o), lambda o: (F.col("band"), F.col("cut")), lambda o: F.lit(1))
    met = rows.join(plan.drop("around"), ["key", "band"]).withColumn("cut", cut).withColumn("at", F.explode(F.concat(same, up, down)))
    return met.select(*rows.columns, "at.tile", "at.side").drop("key", "band")


def in_tiles(rows: DataFrame, compare: Callable[[dict[str, np.ndarray], np.ndarray | None], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run `compare` on each tile, with its columns and, where two blocks meet, the mask of the second."""
    dealt = rows.repartition("tile").sortWithinPartitions("tile", "side")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
            tile = table.column("tile").to_numpy()
            starts = np.append(np.flatnonzero(np.diff(tile, prepend=tile[:1] - 1)), len(tile))
            for a, b in zip(starts, starts[1:], strict=False):
                if b - a > 1:
                    part = table.slice(a, b - a)
                    side = part.column("side").to_numpy() == 1
                    if not side.all():
                        columns = {n: part.column(n).combine_chunks() for n in part.schema.names}
                        yield from compare(columns, side if side.any() else None)

        for batch in batches:
            tile = batch.column(batch.schema.names.index("tile")).to_numpy()
            cut = int(np.flatnonzero(tile == tile[-1])[0]) if len(tile) else 0  # the last tile may go on
            if cut or held and len(tile) and held[-1].column(batch.schema.names.index("tile"))[-1].as_py() != tile[0]:
                yield from compared(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from compared(pa.Table.from_batches(held))

    return dealt.mapInArrow(run, schema)


def local_classes(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row is connected with."""
    classes = np.arange(len(linked))
    while True:
        reached = np.where(linked, classes[None], len(linked)).min(axis=1, initial=len(linked))
        reached = np.minimum(classes, reached)
        reached = reached[reached]
        if (reached == classes).all():
            return classes
        classes = reached
