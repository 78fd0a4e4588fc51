"""Hard negatives for contrastive training: rows of another label that are almost as near as a positive.

Anchors meet all rows in tiles. Scores of a tile are whole numbers from Strassen's recursive product.
Each tile keeps the best few rows for each anchor; such short lists merge by keeping the best of their union.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.operators.sizing import broadcast_if_small

#: Most anchors, and most rows, that a tile is meant to hold; blocks are cut by a hash of the id.
BLOCK = 2048

#: Strassen's recursion ends when a side is this short.
LEAF = 16


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product: in doubles where every sum fits them, else in the type of the factors."""
    if a.dtype != object and a.size and b.size:
        top = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
        if top < 2**53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two matrices of whole numbers by seven half-size products; odd sides get a line of zeros.

    Sums may wrap around in int64 on the way; the result is exact if it fits itself.
    """
    n, m = a.shape[0], b.shape[1]
    if min(*a.shape, m) <= LEAF:
        return _leaf_product(a, b)
    a = np.pad(a, ((0, n % 2), (0, a.shape[1] % 2)))
    b = np.pad(b, ((0, b.shape[0] % 2), (0, m % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    out = np.zeros((2 * i, 2 * j), a.dtype)
    c11, c12, c21, c22 = out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:]
    for left, right, plus, minus in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        part = strassen(left, right)
        for quarter in plus:
            quarter += part
        for quarter in minus:
            quarter -= part
    return out[:n, :m]


def whole_numbers(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component, one row a vector; shorter vectors end in zeros."""
    rows = column.combine_chunks()
    sizes = rows.value_lengths().to_numpy()
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        scaled = np.floor(flat * scale)
    if not len(flat) or np.abs(scaled).max() < 2**53:
        values = scaled.astype(np.int64)
    else:
        values = np.array([math.floor(x * scale) if abs(x) < 2**53 else int(x) * scale for x in flat.tolist()], object)
    out = np.zeros((len(sizes), sizes.max(initial=0)), values.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def ranked_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of all rows for each anchor, each packed with the row's place so that earlier rows of one score rank higher."""
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, rows))
    top = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * width
    if (top + 2) * len(rows) >= 2**62:
        anchors, rows = anchors.astype(object), rows.astype(object)
    scores = strassen(anchors, rows.T)
    if scores.dtype == object:
        scores = np.clip(scores, -(2**63), 2**63 - 1)
    return scores * len(rows) + np.arange(len(rows))[::-1]


def _in_tiles(anchors: DataFrame, rows: DataFrame, same_label: bool, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run `find` on every block of anchors with every block of rows, of the anchors' label alone or of all."""
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int")
    if same_label:
        of_anchors, of_rows = (side.groupBy(F.col("label").alias("group")).agg(blocks.alias(name)) for side, name in ((anchors, "of_anchors"), (rows, "of_rows")))
        cuts = broadcast_if_small(of_anchors.join(of_rows, "group"))
    else:
        cuts = {"group": F.lit(0)} | {name: F.lit(side.agg(blocks).first()[0]) for side, name in ((anchors, "of_anchors"), (rows, "of_rows"))}

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.withColumn("group", F.col("label")).join(cuts, "group") if same_label else side.withColumns(cuts)
        placed = placed.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return placed.toDF(*placed.columns).groupBy("group", "of_anchors", "of_rows")  # new columns: both sides are from one table

    def run(some: pa.Table, all_rows: pa.Table) -> pa.Table:
        return find(some, all_rows.sort_by("id"))

    return dealt(anchors, "of_anchors", "of_rows").cogroup(dealt(rows, "of_rows", "of_anchors")).applyInArrow(run, schema)


def _best(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    """Merge the tiles' short lists: the `count` best rows for each of `keys`, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows (id, embedding, label).

    `anchor` marks the rows to mine for. Their positives are the best `positives` other rows of their label.
    A positive's negatives are the best `negatives` rows of other labels that score no more than it, and at least
    `least_percent` of it. A score is the inner product of the vectors' components times `scale`, rounded down;
    ties go to the smaller id.

    Rows without an id or a label take no part, nor do null vectors and those with a null or non-finite component.
    Of rows that share an id, the one of the least label and vector counts. Shorter vectors are filled up with
    zeros. A score beyond 64 bits counts as the nearest 64-bit number. Other columns are ignored, and an empty
    table gives no rows.

    Vectors travel once for each block of anchors, so the work grows with anchors times rows.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    one = vectors.filter(F.coalesce(sound, F.lit(False))).groupBy("id").agg(F.min(F.struct("label", x.alias("embedding"))).alias("row"))
    rows = one.select("id", "row.*").checkpoint()
    anchors = rows.filter(anchor)

    def find_positives(some: pa.Table, others: pa.Table) -> pa.Table:
        packed = ranked_scores(whole_numbers(some["embedding"], scale), whole_numbers(others["embedding"], scale))
        n, ids, own = len(others), others["id"].to_numpy(), some["id"].to_numpy()
        kept = min(positives + 1, n)  # an anchor may meet itself
        best = np.sort(np.partition(packed, n - kept, axis=1)[:, n - kept :], axis=1)[:, ::-1].ravel() if n else packed.ravel()
        anchor_id, row = np.repeat(own, kept), ids[(n - 1 - best % max(n, 1)).astype(np.int64)]
        other = anchor_id != row
        return pa.table({"anchor_id": anchor_id[other], "positive_id": row[other], "positive_score": (best // max(n, 1))[other].astype(np.int64)})

    near = _in_tiles(anchors, rows, True, find_positives, "anchor_id long, positive_id long, positive_score long")
    near = _best(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    mined = anchors.join(near, anchors["id"] == near["anchor_id"]).drop("anchor_id").checkpoint()

    def find_negatives(some: pa.Table, others: pa.Table) -> pa.Table:
        packed = ranked_scores(whole_numbers(some["embedding"], scale), whole_numbers(others["embedding"], scale))
        n, ids = len(others), others["id"].to_numpy()
        labels = pa.chunked_array([*some["label"].chunks, *others["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        same = np.equal.outer(labels[: len(some)], labels[len(some) :])
        columns: list[list[int]] = [[], [], [], [], []]
        for row, skip, own, near in zip(packed, same, some["id"].to_pylist(), some["near"].to_pylist(), strict=True):
            row = np.sort(row[~skip])
            for positive in near:
                score = positive["positive_score"]
                end = np.searchsorted(row, (score + 1) * n)
                for value in row[max(0, end - negatives) : end][::-1].tolist():
                    if 100 * (value // n) >= least_percent * score:
                        found = (own, positive["positive_id"], score, int(ids[n - 1 - value % n]), value // n)
                        for column, cell in zip(columns, found, strict=True):
                            column.append(cell)
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _best(_in_tiles(mined, rows, False, find_negatives, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
