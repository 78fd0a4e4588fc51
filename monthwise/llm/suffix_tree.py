"""Language model of texts: a probabilistic suffix tree over words.

A context is the one or more words before a word. It is kept when it was seen more than once and the
words after it diverge significantly from those after the context without its oldest word. Its
distribution is smoothed by that shorter context's, and so on down to the plain word counts, so a
kept context always has all its suffixes. Each word is scored by the longest kept context before it.

The tree is as large as the corpus makes it and never lies in one place. Texts are stored in blocks.
A block sends the sorted hashes of its word sequences to shards, each with a share of all hashes; a
shard adds up what blocks say about a sequence and answers each block in the order of its hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.words import word_hashes
from monthwise.sources.storage import new_job_folder

#: Longest context, in words.
DEPTH = 2
#: Nats that a context must gain for each different word after it: chi-square of one degree at 5%, halved.
SIGNIFICANT = 1.92
#: The shorter context's distribution weighs as much as this power of the context's occurrences, which is
#: about how the number of different words after it grows.
VARIETY = 0.9
#: Parts of a nat that gains are counted in.
UNIT = 64
#: Bytes of text in a block.
BLOCK_BYTES = 8_000_000
#: Most buckets of a Spark table.
MOST_BUCKETS = 100_000
END = np.uint64(0x5851F42D4C957F2D)
#: Bits of a longer sequence's hash that stay zero. A single word has all 64, so that plain word counts are exact.
UNUSED = np.uint64(0xFF)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and where each key is among them.

    Keys are sorted with their places in the low bits, much faster than places alone can be. Keys that
    differ only in those bits are put in order afterwards.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    mixed = np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64))
    order = (mixed & low).astype(np.int64)
    found = keys[order]
    for top in np.unique(found[1:][found[1:] < found[:-1]] & ~low):
        a, b = np.searchsorted(mixed, top), np.searchsorted(mixed, top | low, side="right")
        order[a:b] = order[a:b][np.argsort(found[a:b])]
        found[a:b] = keys[order[a:b]]
    opens = np.append(True, found[1:] != found[:-1])
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(opens) - 1
    return found[opens], at


class Sequences:
    """The word sequences of some texts, each text followed by an end."""

    def __init__(self, texts: list[str | None]) -> None:
        words = []
        for text in texts:
            words += [word_hashes((text or "").encode().lower()), np.array([END])]
        word = np.concatenate(words) | np.uint64(1)  # odd: single words; even: longer sequences
        self.sizes = np.array([len(w) + 1 for w in words[::2]])
        self.first = np.append(0, np.cumsum(self.sizes)[:-1])
        place = np.arange(len(word)) - np.repeat(self.first, self.sizes)
        runs = [word]
        for _ in range(DEPTH):
            before = np.append(END | np.uint64(1), runs[-1][:-1])  # a text begins after an end
            x = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
            runs.append((x ^ (x >> np.uint64(32))) & ~UNUSED)
        #: Whether a text has a context of each length before each word.
        self.has = [place >= length - 1 for length in range(DEPTH + 1)]
        self.keys, at = distinct(np.concatenate([r[h] for r, h in zip(runs, self.has, strict=True)]))
        #: For each length of context, where `keys` has it together with the word; -1 without such a context.
        self.at = []
        for has in self.has:
            self.at.append(np.full(len(word), -1, np.int64))
            self.at[-1][has], at = at[: has.sum()], at[has.sum() :]
        self.end = int(np.searchsorted(self.keys, END | np.uint64(1)))

    def context(self, length: int) -> np.ndarray:
        """Where `keys` has the context of this length before each word."""
        return np.append(self.end, self.at[length - 1][:-1])

    def chances(self, counts: np.ndarray, kinds: int, total: int) -> list[np.ndarray]:
        """Probability of each word after its context of each length, all smoothed by the shorter one."""
        out = [(counts[self.at[0]] + 0.5) / (total + 0.5 * (kinds + 1))]
        for length in range(1, DEPTH + 1):
            seen = np.where(self.has[length], counts[self.context(length)], 0)
            both = np.where(self.has[length], counts[self.at[length]], 0)
            weight = np.maximum(1, seen**VARIETY)
            out.append((both + weight * out[-1]) / (seen + weight))
        return out

    def divergence(self, counts: np.ndarray, kinds: int, total: int, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, gain): contexts seen more than once, and what these texts' learned words add to their test.

        Over all texts, a context's gains add up to the nats by which it predicts its next words better
        than the shorter context does, less SIGNIFICANT for each different one. Gains are whole numbers of
        1 / UNIT nats, so that sums don't depend on their order.
        """
        chances, gain, asked = self.chances(counts, kinds, total), np.zeros(len(self.keys)), np.zeros(len(self.keys), bool)
        for length in range(1, DEPTH + 1):
            context = self.context(length)
            able = self.has[length] & (counts[context] > 1)
            asked[context[able]] = True
            able &= learned
            nats = np.log(chances[length][able] / chances[length - 1][able]) - SIGNIFICANT / counts[self.at[length][able]]
            gain += np.bincount(context[able], nats, len(gain))
        index = np.flatnonzero(asked)
        return index, np.round(gain[index] * UNIT)

    def scores(self, counts: np.ndarray, kinds: int, total: int, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each text by plain word counts, and by the longest kept contexts."""
        chances = self.chances(counts, kinds, total)
        best = chances[0]
        for length in range(1, DEPTH + 1):
            best = np.where(self.has[length] & kept[self.context(length)], chances[length], best)
        return np.add.reduceat(np.log10(chances[0]), self.first), np.add.reduceat(np.log10(best), self.first)


def _squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _released(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in the smallest type that holds them, all first bytes before all second ones, as most of the latter are alike."""
    kind = np.result_type(np.min_scalar_type(int(values.min())), np.min_scalar_type(int(values.max())), np.int8)
    return kind.char.encode() + _squeezed(values.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes())


def _unpacked(values: list[bytes]) -> np.ndarray:
    out = [np.empty(0)]
    for value in values:
        kind = np.dtype(chr(value[0]))
        planes = np.frombuffer(_released(value[1:]), np.uint8).reshape(kind.itemsize, -1)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
    return np.concatenate(out)


def _packed_keys(keys: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys without their last byte, as differences: the four bytes that are random; and the rest with the last bytes, mostly zero."""
    planes = np.diff(keys >> np.uint64(8), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return planes[:4].tobytes(), _squeezed(planes[4:7].tobytes() + keys.astype(np.uint8).tobytes())


def _unpacked_keys(middle: bytes, outer: bytes) -> np.ndarray:
    read = np.frombuffer(middle + _released(outer), np.uint8).reshape(8, -1)
    planes = np.zeros((read.shape[1], 8), np.uint8)
    planes[:, :7] = read[:7].T
    return np.cumsum(planes.view(np.uint64).ravel(), dtype=np.uint64) << np.uint64(8) | read[7]


def _letters(block: int, keys: np.ndarray, values: np.ndarray, shards: int) -> pa.Table:
    """What a block tells each shard; `keys` are sorted, and a shard has a range of them."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.diff(shard, prepend=-1))
    ends = np.append(edges, len(keys))[1:]
    packed = [_packed_keys(keys[a:b]) for a, b in zip(edges, ends, strict=True)]
    return pa.table(
        {
            "shard": pa.array(shard[edges]),
            "block": pa.array(np.full(len(edges), block)),
            "middle": pa.array([middle for middle, _ in packed], pa.binary()),
            "outer": pa.array([outer for _, outer in packed], pa.binary()),
            "said": pa.array([_packed(values[a:b]) for a, b in zip(edges, ends, strict=True)], pa.binary()),
        }
    )


def _answers(letters: pa.Table, *, signs: bool = False) -> pa.Table:
    """The sum of what all blocks said about each key, or only whether it is positive, to each block; and the words counted, in one row."""
    keys = list(map(_unpacked_keys, letters["middle"].to_pylist(), letters["outer"].to_pylist()))
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, _unpacked(letters["said"].to_pylist()), len(key))
    words = total[(key & np.uint64(1) == 1) & (total > 0)]
    sums = np.split((total > 0 if signs else total)[at], np.cumsum([len(k) for k in keys])[:-1])
    once = np.arange(len(keys)) == 0
    return pa.table(
        {
            "shard": letters["shard"],
            "block": letters["block"],
            "sums": pa.array([_packed(s) for s in sums], pa.binary()),
            "kinds": pa.array(once * len(words)),
            "total": pa.array(once * int(words.sum())),
        }
    )


LETTER = "shard long, block long, middle binary, outer binary, said binary"
ANSWER = "shard long, block long, sums binary, kinds long, total long"


def _read(answers: pa.Table) -> np.ndarray:
    """A block's answers in the order of its keys."""
    rows = sorted(zip(answers["shard"].to_pylist(), answers["sums"].to_pylist(), strict=True))
    return _unpacked([sums for _, sums in rows])


def _stored(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """The texts in blocks, in a table bucketed by block so that no later step moves them; and the number of shards."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 0
        for batch in batches:
            sizes = np.array([len(t or "") for t in batch.column(1).to_pylist()], np.int64)
            part = (size + np.cumsum(sizes) - sizes) // block_bytes
            size += int(sizes.sum())
            blocks = pa.array(np.asarray(batch.column(3)) * (1 << 32) + part)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], blocks], names=["id", "text", "train", "block"])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // block_bytes + 1
    rows = docs.select("id", "text", F.coalesce("train", F.lit(False)).alias("train"), F.spark_partition_id().cast("long").alias("task"))
    name = f"texts_{uuid.uuid4().hex}"
    rows = rows.mapInArrow(place, "id long, text string, train boolean, block long")
    rows.write.bucketBy(min(2 * shards, MOST_BUCKETS), "block").options(path=new_job_folder(docs.sparkSession, "texts"), compression="zstd").saveAsTable(name, format="parquet")
    return docs.sparkSession.table(name), shards


def score_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, train, n_tokens, n_known, train_tokens, base_score, score) for rows (id, text, train).

    The tree learns from rows where `train` is true. `score` is its log10 probability of the text.
    `base_score` is that of the text's words and end drawn one by one with their frequency, plus a
    half, in those rows. A-Z are lowered. Null texts count as empty, a null `train` as false; ids may
    be null or repeat. Without learned rows both scores make all words equally likely.
    """
    spark = docs.sparkSession
    texts, shards = _stored(docs, block_bytes)
    blocks = texts.groupBy("block")

    def stored(answers: DataFrame, name: str) -> DataFrame:
        place = new_job_folder(spark, name)
        answers.write.parquet(place)
        return spark.read.parquet(place)

    def ask(rows: pa.Table) -> pa.Table:
        found = Sequences(rows["text"].to_pylist())
        learned = np.repeat(np.asarray(rows["train"]), found.sizes)
        n = sum(np.bincount(at[learned & has], minlength=len(found.keys)) for at, has in zip(found.at, found.has, strict=True))
        return _letters(rows["block"][0].as_py(), found.keys, n, shards)

    counts = stored(blocks.applyInArrow(ask, LETTER).groupBy("shard").applyInArrow(_answers, ANSWER), "word-sequences")
    kinds, total = counts.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    def test(rows: pa.Table, counts: pa.Table) -> pa.Table:
        found = Sequences(rows["text"].to_pylist())
        index, gain = found.divergence(_read(counts), kinds, total, np.repeat(np.asarray(rows["train"]), found.sizes))
        return _letters(rows["block"][0].as_py(), found.keys[index], gain, shards)

    def judge(letters: pa.Table) -> pa.Table:
        return _answers(letters, signs=True)

    tested = blocks.cogroup(counts.groupBy("block")).applyInArrow(test, LETTER).groupBy("shard").applyInArrow(judge, ANSWER)
    both = counts.withColumn("test", F.lit(False)).unionByName(tested.withColumn("test", F.lit(True)))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = Sequences(rows["text"].to_pylist())
        is_test = answers["test"].combine_chunks()
        n = _read(answers.filter(pc.invert(is_test)))
        index, _ = found.divergence(n, kinds, total, np.zeros(found.sizes.sum(), bool))
        kept = np.zeros(len(found.keys), bool)
        kept[index] = _read(answers.filter(is_test)) > 0
        base, tree = found.scores(n, kinds, total, kept)
        known = np.add.reduceat((n[found.at[0]] > 0).astype(np.int64), found.first)
        return pa.table(
            {"id": rows["id"], "train": rows["train"], "n_tokens": found.sizes, "n_known": known, "train_tokens": np.full(len(base), total), "base_score": base, "score": tree}
        )

    schema = "id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.cogroup(both.groupBy("block")).applyInArrow(score, schema)
