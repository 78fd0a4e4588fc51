"""The trie of conversation beginnings: what conversations share, turn by turn.

The trie is peeled from its deepest level: conversations that end there join the nodes that are left, every node
is added up, and its last turn is taken off to group it with its siblings below their parent. Each node is thus
found and added up once.

A node is a path: one record for each turn, a digest of role and text and the text's number of bytes. Below a depth
from which no node has much beneath it, each task peels whole subtrees. The levels above are peeled one by one,
with partial sums in each task, so that a beginning shared by a third of all conversations is no burden.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a turn's record: 16 of digest and 6 of size.
RECORD = 22

#: Bytes of paths that a subtree may hold to be peeled by one task.
SUBTREE_BYTES = 1_000_000

#: A node on its way: what its subtree adds up to, and the least id of the conversations that end at it.
SUMS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ended"]
PEELED = ", ".join(["path binary", "depth int", "parent_conv_id long", *(f"{name} long" for name in SUMS)])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation; those without turns have the empty path."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    said = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    record = F.concat(said, F.lpad(F.hex(F.octet_length(text).cast("long")), 12, "0"))
    records = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.collect_list(F.struct("turn", role.alias("role"), record.alias("record"))).alias("turns"))
    paths = records.select("conv_id", F.unhex(F.array_join(F.sort_array("turns")["record"], "")).alias("path"))
    if conversations is None:
        return paths
    silent = conversations.filter("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left_anti")
    return paths.unionByName(silent.select("conv_id", F.lit(b"").alias("path")))


def digests_of_ends(paths: DataFrame) -> DataFrame:
    """(ended, ends_sha256): for each distinct conversation, its least id and the digest of all its ids in order.

    A digest is read from start to end, so the ids of one conversation's copies pass through one task. Only ids
    travel, sorted, and the task holds a batch of them at a time.
    """
    keyed = paths.select(F.md5("path").alias("key"), "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, digest = None, 0, hashlib.sha256()
        for batch in batches:
            ended, digests = [], []
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if key == last:
                    digest.update(b",%d" % conv_id)
                    continue
                if last is not None:
                    ended.append(first)
                    digests.append(digest.hexdigest())
                last, first, digest = key, conv_id, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_arrays([pa.array(ended, pa.int64()), pa.array(digests, pa.string())], names=["ended", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([digest.hexdigest()])], names=["ended", "ends_sha256"])

    return keyed.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(run, "ended long, ends_sha256 string")


def depth_of(path: str = "path") -> Column:
    return (F.octet_length(path) / RECORD).cast("int")


def subtree_depth(ends: DataFrame) -> int:
    """The depth to peel down to by whole subtrees: 1, 2, 4, 8 and so on, where none holds more than SUBTREE_BYTES."""
    longest = ends.agg(F.max(depth_of())).first()[0] or 0
    steps = F.array(*[F.lit(1 << i) for i in range(longest.bit_length())])
    tried = ends.withColumn("depth", F.explode(steps)).filter(F.col("depth") < depth_of())
    top = F.xxhash64(F.substring("path", F.lit(1), F.col("depth") * RECORD))
    sizes = tried.groupBy("depth", top.alias("top")).agg(F.sum(F.octet_length("path")).alias("held"))
    large = sizes.filter(F.col("held") > SUBTREE_BYTES).agg(F.max("depth")).first()[0]
    return min(longest, 2 * large if large else 1)


def peel_subtree(ends: pa.Table, top: int) -> pa.Table:
    """The nodes beneath one node of depth `top`, each with its parent, and that node itself, with its path."""
    levels: dict[int, dict[bytes, list]] = {}
    for path, conv_id, n_convs in zip(*(ends[name].to_pylist() for name in ("path", "conv_id", "n_convs")), strict=True):
        levels.setdefault(len(path) // RECORD, {})[path] = [conv_id, n_convs, 0, 0, 0, conv_id]
    out = []
    below: dict[bytes, list] = {}  # the level peeled last
    for depth in range(max(levels), top - 1, -1):
        nodes = levels.pop(depth, {})
        for path, (conv_id, n_convs, _, n_leaves, saved, _) in below.items():
            node = nodes.setdefault(path[:-RECORD], [conv_id, 0, 0, 0, 0, None])
            node[:5] = min(node[0], conv_id), node[1] + n_convs, node[2] + 1, node[3] + n_leaves, node[4] + saved
        out += [(None, depth + 1, nodes[path[:-RECORD]][0], *node) for path, node in below.items()]
        for path, node in nodes.items():
            node[3] = node[3] or 1
            node[4] += (node[1] - 1) * int.from_bytes(path[-6:])
        below = nodes
    out += [(path, top, None, *node) for path, node in below.items()]
    types = [pa.binary(), pa.int32(), *[pa.int64()] * (len(SUMS) + 1)]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=["path", "depth", "parent_conv_id", *SUMS])


def peel_level(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes of the next level up: `nodes` without their last turns, and the conversations that end there."""
    stripped = nodes.select(
        F.substring("path", F.lit(1), F.octet_length("path") - RECORD).alias("path"),
        "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).alias("ended"),
    )
    zero = F.lit(0)
    ended = ends.select("path", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"), F.col("conv_id").alias("ended"))
    met = stripped.unionByName(ended).groupBy("path").agg(F.min("conv_id").alias("conv_id"), *[F.sum(n).alias(n) for n in SUMS[1:5]], F.min("ended").alias("ended"))
    size = F.coalesce(F.conv(F.hex(F.substring("path", -6, 6)), 16, 10).cast("long"), zero)
    return met.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))).withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * size)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from turns (conv_id, turn, role, text).

    A node is a sequence of roles and texts; conversations that start with it are its members. Columns: `conv_id`,
    the least member; `depth`, the number of turns; `parent_conv_id`, the parent's `conv_id` (null at the root);
    `n_convs`, members; `n_children`; `n_leaves`, childless nodes in the subtree, the node included; `saved_tokens`,
    what is saved by keeping each text of the subtree once, in bytes; `ends_sha256`, the digest of the ids of the
    members that end here, ascending and joined by commas. `conv_id` and `depth` tell nodes apart.

    Turns are ordered by number, null first, then role and content; repeated rows are turns of their own. A null
    role or text is empty. Rows without a `conv_id` are left out. `conversations` (conv_id) adds conversations that
    may have no turns, which end at the root. Other columns are ignored. No conversations, no nodes.
    """
    paths = conversation_paths(turns, conversations).checkpoint()
    ends = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).checkpoint()
    top = subtree_depth(ends)
    trees = ends.filter(depth_of() >= top).groupBy(F.substring("path", F.lit(1), F.lit(top * RECORD)))
    peeled = trees.applyInArrow(lambda tree: peel_subtree(tree, top), PEELED).checkpoint()
    level = peeled.filter("path is not null").select("path", *SUMS)
    upper = level
    for depth in range(top - 1, -1, -1):
        level = peel_level(level, ends.filter(depth_of() == depth)).checkpoint()
        upper = upper.unionByName(level)
    above = F.when(depth_of() > 0, F.substring("path", F.lit(1), F.octet_length("path") - RECORD))
    parents = upper.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    upper = upper.withColumn("above", above).join(parents, "above", "left").withColumn("depth", depth_of())
    nodes = peeled.filter("path is null").drop("path").unionByName(upper.drop("above", "path"))

    digests = digests_of_ends(paths).select(F.col("ended").alias("conv_id"), F.lit(True).alias("ends"), "ends_sha256")
    known = nodes.withColumn("ends", F.col("ended").isNotNull()).withColumn("key", F.coalesce("ended", "conv_id"))
    known = known.join(digests.withColumnRenamed("conv_id", "key"), ["key", "ends"], "left")
    sums = [F.col(name).cast("long").alias(name) for name in ("depth", "parent_conv_id", *SUMS[1:5])]
    return known.select("conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
