"""Near-duplicate vectors by p-stable hashing and exact cosines.

A table of buckets quantises several random projections of the normalised vectors; vectors at a
small distance mostly fall into the same cell. Several tables find the pairs that one misses.
Equal vectors are compared once. Cosines decide, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.components import connected
from monthwise.llm.tiles import in_tiles, local_classes, spread

#: Tables, projections in each, and the width of a cell. At cosine 0.93 a pair shares a bucket of
#: one table with probability 0.23, of any with 0.985; unrelated vectors share one in 600.
TABLES, PROJECTIONS, WIDTH = 16, 10, 2.2


def buckets(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """A bucket number per row and table; the same projections for each number of dimensions."""
    rng = np.random.default_rng((seed, vectors.shape[1]))
    lines = rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    cells = np.floor((vectors @ lines + rng.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64)
    mixed = np.zeros((len(vectors), TABLES), np.int64)
    for i in range(PROJECTIONS):
        mixed = (mixed * 1_000_003 + cells.reshape(-1, TABLES, PROJECTIONS)[:, :, i]) & 0x7FFFFFFF
    return mixed.astype(np.int32)


def _unit(column: pa.Array) -> np.ndarray:
    lengths = column.value_lengths().to_numpy()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lengths), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(id, n_links, component) for rows (id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least `least`. Null and zero
    vectors, those with null or non-finite components and those without a label link with nothing;
    so do vectors of different length. `n_links` counts the other rows linked directly, equal ones
    included, and `component` is the smallest id reachable.
    """
    x = F.col("embedding")
    fit = F.col("label").isNotNull() & F.exists(x, lambda v: v != 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select("id", x.cast("array<double>").alias("embedding"), "label")
    usable = rows.filter(F.coalesce(fit, F.lit(False)))
    distinct = usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embedding = batch.column(1)
            sizes = embedding.value_lengths().to_numpy()
            codes = np.zeros((len(sizes), TABLES), np.int32)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                codes[at] = buckets(_unit(embedding.take(pa.array(at))))
            codes = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * TABLES, pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], names=["id", "embedding", "label", "copies", "codes"])

    coded = distinct.select("id", "embedding", "label", "copies").mapInArrow(
        hashed, f"id long, embedding array<double>, label {dict(distinct.dtypes)['label']}, copies long, codes array<int>"
    )
    placed = coded.select("*", F.posexplode("codes").alias("table", "bucket")).withColumn(
        "cell", F.xxhash64("label", F.size("embedding"), "table", "bucket")
    )

    def compare(rows: dict, second: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        ids, copies, table = (rows[n].to_numpy() for n in ("id", "copies", "table"))
        unit, codes = _unit(rows["embedding"]), rows["codes"].flatten().to_numpy().reshape(len(ids), -1)
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if second is not None:  # each block meets itself elsewhere
            linked &= second[:, None] != second[None]
        if not linked.any():
            return
        earlier = np.zeros_like(linked)  # counted in the first table that has both
        for t in range(int(table[0])):
            earlier |= codes[:, t, None] == codes[None, :, t]
        links = (linked & ~earlier) @ copies
        at = np.flatnonzero(linked.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(links[at]), pa.array(ids[local_classes(linked)[at]])], names=["id", "links", "near"])

    tiles = spread(placed.select("id", "embedding", "copies", "codes", "table", "cell"), "cell")
    found = in_tiles(tiles, compare, "id long, links long, near long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    known = distinct.join(counts, "id", "left").join(classes, "id", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    linked = usable.join(known, ["label", "embedding"]).select("id", "n_links", "component")
    alone = rows.filter(~F.coalesce(fit, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone)
