"""Documents whose word shingles overlap by a given Jaccard similarity, with no link lost.

Candidates. Hashes cut a set into parts of several shingles. A link leaves room for few shingles that
only one set has, and each spoils one part, so linked sets have whole parts in common. All parts have one order,
the rarest first by a table of hashed counts, and the first few hold one that both sets have. These are a document's
keys, and only documents that share a key are compared. Unlike texts share single shingles, ever more of them as a
corpus grows, but hardly whole parts.
Comparison. Each document of a key first meets the one of the least id. Where that doesn't connect all
of them, the key's documents meet in tiles of size bands, for one partner each and then for all. Each document
brings a hashed bitmap; bits that differ bound the overlap from above. Pairs that pass are decided by
intersecting the arrays of hashes. Equal sets are compared once, and so are keys with the same documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.common import slices
from monthwise.llm.components import connected
from monthwise.llm.tiles import in_tiles, spread
from monthwise.llm.words import word_hashes
from monthwise.sources.storage import stored

ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a bitmap at most; it has two or more for each shingle up to that.
MOST_BITS = 1 << 16
#: Entries of the table of shingle counts, as a power of two. Any counts give right results; good ones save work.
COUNT_BITS = 18
#: Ids that are sent to every task at most.
MOST_SENT = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one, an empty one none."""
    words = word_hashes((text or "").encode().lower())
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = mixed(out * ODD + words[i : i + len(out)] + np.uint64(width))
    return np.unique(out)


class Rule:
    """What a similarity of `percent` in a hundred means for sizes and differences."""

    def __init__(self, percent: int) -> None:
        if not 80 <= percent <= 99:  # below, the parts would hold less than a shingle or two
            raise ValueError(f"a similarity of 80 to 99 in a hundred is needed, not {percent}")
        self.percent = percent
        self.step = -math.log(percent / 100) * 1.01  # linked sizes are at most one band apart

    def keys(self, found: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """Hashes of the rarest parts of a sorted set, one more than a link may spoil.

        Sets of one size class, up to a power of two, are cut into as many parts. A set that may link with one of the
        next class is cut both ways. Where a set has too few parts with shingles in them, single ones are keys too: two
        such sets have one of these in common.
        """
        size, most = len(found), len(found).bit_length()
        spoiled = size * (100 - self.percent) // self.percent
        rare = rarity[found >> np.uint64(64 - COUNT_BITS)]
        keys, few = [], False
        for bits in (most, most + 1) if 100 * size >= self.percent << most else (most,):
            parts = 1 + (5 * (100 - self.percent) << bits) // (4 * self.percent)
            part = (found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            hashes = np.add.reduceat(mixed(found + np.uint64(bits)), starts)
            keys.append(hashes[np.lexsort((hashes, -np.add.reduceat(rare, starts)))[: spoiled + 1]])
            few |= len(starts) <= spoiled
        if few:
            keys.append(found[np.argsort(-rare, kind="stable")[: spoiled + 1]])
        return np.concatenate(keys)

    def linked(self, shared: np.ndarray | Column, sizes: np.ndarray | Column) -> np.ndarray | Column:
        """Whether sets with these overlaps, and these sums of sizes, link."""
        return 100 * shared >= self.percent * (sizes - shared)


def bitmap(found: np.ndarray) -> bytes:
    """Whether an odd number of shingles fall on each bit, of two to four times as many; a short text has room for more.

    Shingles of both sets leave no difference, so that bits which differ are never more than the shingles that do.
    """
    bits = min(MOST_BITS, 1 << max(9, (2 * len(found)).bit_length()))
    fallen = np.bincount(((found >> np.uint64(8)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(fallen.astype(np.uint8) & 1, bitorder="little").tobytes()


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents' shingles fall on each entry of the table.

    Each task adds up its own first, and hands the table on in blocks that are summed apart.
    """
    block = 1 << COUNT_BITS - 6

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for whole in batches:
            for batch in slices(whole, _text_bytes(whole, 0)):
                found = [shingles(text, width) for text in batch.column(0).to_pylist()]
                counts += np.bincount((np.concatenate(found) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
        if counts.any():
            yield blocks({i: counts[i * block : (i + 1) * block] for i in range(len(counts) // block)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts, np.int64)
        yield blocks(sums)

    def blocks(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([*found], pa.int32()), pa.array([x.tobytes() for x in found.values()], pa.binary())], names=["block", "counts"])

    schema = "block int, counts binary"
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for i, held in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        counts[i * block : (i + 1) * block] = np.frombuffer(held, np.int64)
    return counts


def rarities(counts: np.ndarray) -> np.ndarray:
    """How much a shingle on each entry of the table tells, in sixteenths of a bit; whole numbers, so that sums are exact."""
    return np.rint(16 * (1 + np.log2((counts.max() + 1) / (counts + 1)))).astype(np.int64)


def _text_bytes(batch: pa.RecordBatch, column: int) -> list[int]:
    return pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).view(np.int64)))


def _sets(docs: DataFrame, width: int, rule: Rule) -> DataFrame:
    """(id, n_shingles, set_hash, held, keys) of every document; `held` is its bitmap."""
    rarity = docs.sparkSession.sparkContext.broadcast(rarities(shingle_counts(docs, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, _text_bytes(whole, 1)):
                found = [shingles(text, width) for text in batch.column(1).to_pylist()]
                hashes = [mixed(x).sum().tobytes() + mixed(x ^ ODD).sum().tobytes() for x in found]
                keys = _lists([rule.keys(x, rarity.value) if len(x) else x for x in found])
                made = [pa.array([*map(len, found)], pa.int64()), pa.array(hashes, pa.binary()), pa.array([*map(bitmap, found)], pa.binary()), keys]
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["id", "n_shingles", "set_hash", "held", "keys"])

    return docs.select("id", "text").mapInArrow(run, "id long, n_shingles long, set_hash binary, held binary, keys array<long>")


def _arrays(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the documents with these ids. Few ids are sent to the texts, so that those stay where they lie."""
    ids = stored(ids.select("id").distinct(), "ids")
    if ids.count() <= MOST_SENT:
        ids = F.broadcast(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, _text_bytes(whole, 1)):
                found = _lists([shingles(text, width) for text in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "shingles"])

    return docs.select("id", "text").join(ids, "id", "left_semi").mapInArrow(run, "id long, shingles array<long>")


def _differing(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Bits that differ: as many shingles at least are in one set only."""
    return np.bitwise_count(one ^ others).sum(axis=-1, dtype=np.int64)


def _possible(rule: Rule, every: bool):
    """Pairs of a tile that the bitmaps let pass, but for those known to be connected.

    Unless `every`, one partner a document: the one that seems most alike.
    """

    def compare(rows: dict, second: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        ids, sizes, known = (rows[n].to_numpy() for n in ("id", "n_shingles", "component"))
        packed = [np.frombuffer(b, np.uint64) for b in rows["held"].to_pylist()]
        least = min(map(len, packed))
        bits = np.array([_folded(b, least) for b in packed])
        found = [np.empty((3, 0), np.int64)]
        for i in range(len(ids)):
            others = np.flatnonzero(known != known[i])
            others = others[others > i] if second is None else others[second[others] & ~second[i]]
            if len(others):
                both, differing = sizes[i] + sizes[others], _differing(bits[i], bits[others])
                passed = rule.linked((both - differing) // 2, both)
                # By size, as a few differences mean more between short texts.
                unlike = (differing[passed] << 20) // both[passed]
                found.append(np.array([np.full(len(unlike), i), others[passed], unlike]))
        a, b, unlike = np.concatenate(found, axis=1)
        if not every:
            ends, partners = np.concatenate([a, b]), np.concatenate([b, a])
            order = np.lexsort((partners, np.concatenate([unlike, unlike]), ends))
            a, first = np.unique(ends[order], return_index=True)
            b = partners[order][first]
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(ids[a], ids[b])), pa.array(np.minimum(ids[a], ids[b]))], names=["a", "b"])

    return compare


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap for fewer bits: positions are taken modulo the number of bits."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def _with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (a, b) with the columns of `rows` (id, ...) for both ids, named a_ and b_."""
    for end in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in rows.columns if c != "id"]), end)
    return pairs


def _may_link(pairs: DataFrame, members: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) that their bitmaps let pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for x, y, m, n in zip(batch.column(2), batch.column(3), batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                least = min(len(x), len(y))
                passed.append(bool(rule.linked((m + n - _differing(_folded(x, least), _folded(y, least))) // 2, m + n)))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    both = _with_both(pairs, members.select("id", "held", "n_shingles"))
    return both.select("a", "b", "a_held", "b_held", "a_n_shingles", "b_n_shingles").mapInArrow(run, "a long, b long")


def _shared_keys(members: DataFrame) -> DataFrame:
    """(key, id, n, least) for keys of two documents or more; of keys with the same documents, one is left."""
    of_key = Window.partitionBy("key")
    held = [F.bit_xor(F.xxhash64("id", F.lit(i))).over(of_key).alias(f"held{i}") for i in (0, 1)]  # tell sets of documents apart
    keys = members.select("id", F.explode("keys").alias("key"))
    groups = keys.select("id", F.count(F.lit(1)).over(of_key).alias("n"), F.min("id").over(of_key).alias("least"), *held).filter("n > 1")
    return stored(groups.select(F.xxhash64("n", "least", "held0", "held1").alias("key"), "id", "n", "least").distinct(), "shared-keys")


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component) for rows (id, text).

    Texts are cut at ASCII white space with A-Z lowered. Two documents link when their sets of
    distinct shingles of `width` words have `percent` in a hundred of their union in common; a text
    of fewer words is one shingle. `component` is the smallest id reachable by links. Null, empty
    and blank texts have no shingles and link with nothing. Ids must be whole numbers.
    """
    rule = Rule(percent)
    sets = stored(_sets(docs, width, rule), "sets")
    copies = sets.filter("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("id").alias("first"))
    members = stored(sets.join(copies.select(F.col("first").alias("id")), "id", "left_semi"), "members")
    grouped = _shared_keys(members)
    members = members.select("id", "n_shingles", "held")

    def decided(pairs: DataFrame) -> DataFrame:
        """The distinct pairs whose sets overlap enough."""
        pairs = stored(pairs.distinct(), "pairs")
        arrays = _arrays(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), width)
        shared, sizes = F.size(F.array_intersect("a_shingles", "b_shingles")), F.size("a_shingles") + F.size("b_shingles")
        return _with_both(pairs, arrays).filter(rule.linked(shared, sizes)).select("a", "b")

    stars = grouped.filter("id > least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    classes = connected(decided(_may_link(stars, members, rule)))
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / rule.step).alias("size")
    of_key, of_id = Window.partitionBy("key"), Window.partitionBy("id")
    shared = grouped.filter("n > 2")  # two documents have met already
    widest = shared.withColumn("widest", F.max(F.struct("n", "key")).over(of_id)).filter("key = widest.key")
    # One partner each, under the key that most share, connects most of what is alike. The rest meets under every key.
    for every, met in ((False, widest), (True, shared)):
        known = met.select("key", "id").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
        apart = known.withColumn("apart", F.min("component").over(of_key) < F.max("component").over(of_key)).filter("apart")
        left = stored(apart.join(members, "id").select("key", "id", "n_shingles", "held", "component", band), "apart")
        if not left.isEmpty():
            pairs = in_tiles(spread(left, "key", band="size"), _possible(rule, every), "a long, b long")
            classes = connected(decided(pairs).unionByName(classes.toDF("a", "b")))
    classes = copies.join(classes, F.col("first") == F.col("id"), "left").select("set_hash", "n_shingles", F.coalesce("component", "first").alias("component"))
    return sets.select("id", "n_shingles", "set_hash").join(classes, ["set_hash", "n_shingles"], "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
