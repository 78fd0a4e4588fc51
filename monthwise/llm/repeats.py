"""Removal of long byte strings that occurred before, by suffix arrays.

Equal strings have equal least hashes of the short strings in them. That hash deals every
position's string to a shard, so that equal ones meet; neighbours mostly share it and travel as one
stretch of text. Stretches whose hash occurs once can't repeat and stay behind.
A shard is read in order of document and position. For each portion of it a suffix array is made by
prefix doubling of the groups not yet sorted, and neighbours' common prefixes show which strings are
equal. Strings of a hash that goes on from portion to portion are looked up by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.common import slices

LENGTH = 100
#: Bytes of the short strings that are hashed.
SHORT = 24
#: Bytes of a shard that get a suffix array at once.
PORTION = 6_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, the first as the highest; zeros follow the end."""
    a = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        a = a[:-width] << np.uint64(8 * width) | a[width:]
    return a


def _over_window(x: np.ndarray, window: int, best: np.ufunc) -> np.ndarray:
    """The least or most of each `window` values."""
    width = 1
    while 2 * width <= window:
        x = best(x[:-width], x[width:])
        width *= 2
    return best(x[: width - window], x[window - width :]) if width < window else x


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end, times) of runs of positions whose strings have the same least hash.

    `end` is the last position; `times` counts the short strings behind the hash in the whole text.
    """
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    a = _eights(data)
    n = len(data) - SHORT + 1
    short = np.zeros(n, np.uint64)
    for i in range(0, SHORT, 8):
        short = (short ^ a[i : i + n]) * ODD
        short ^= short >> np.uint64(32)
    window = LENGTH - SHORT + 1
    least = _over_window(short, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    chosen = short[short == _over_window(np.concatenate([edge, least, edge]), window, np.maximum)]
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    value, times = np.unique(chosen, return_counts=True)
    times = times[np.searchsorted(value, least[starts])]
    return least[starts].view(np.int64), starts, np.append(starts[1:], len(least)) - 1, times


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first `depth` bytes at least, and the inverse."""
    key = _eights(data)
    order = np.argsort(key, kind="stable")
    key = key[order]
    opens = np.append(True, key[1:] != key[:-1])
    rank = np.empty(len(data), np.int64)
    sorted_ = 8
    while True:
        group = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
        rank[order] = group
        single = opens & np.append(opens[1:], True)
        at = np.flatnonzero(~single)
        if sorted_ >= depth or not len(at):
            return order, rank
        suffix = order[at]
        later = suffix + sorted_
        then = np.where(later < len(data), rank[np.minimum(later, len(data) - 1)] + 1, 0)
        pair = group[at].astype(np.uint64) << np.uint64(32) | then.astype(np.uint64)
        by = np.argsort(pair, kind="stable")
        order[at], pair = suffix[by], pair[by]
        opens[at] = np.append(True, pair[1:] != pair[:-1])
        sorted_ *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, the bytes it shares with the one before it in order, up to `most`.

    A suffix shares at least one byte less than the suffix one position before did, as long as
    what that one shared them with, moved on too, still comes earlier in order. All pieces of text
    (`starts`, `sizes`) are walked side by side, so each step extends many at once.
    """
    place = np.empty(len(data) + 1, np.int64)
    place[order], place[-1] = np.arange(len(order)), len(data)
    before = np.empty(len(data), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = _eights(data)
    shared, held = np.zeros(len(data), np.int16), np.zeros(len(starts), np.int64)
    last = np.full(len(starts), len(data) - 1)
    by = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by], sizes[by]
    for step in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes, -step))
        at = starts[:live] + step
        other = before[at]
        known = np.where(place[last[:live] + 1] < place[at], np.maximum(held[:live] - 1, 0), 0)
        going = np.flatnonzero((other >= 0) & (known < most))
        while len(going):
            a, b = at[going] + known[going], other[going] + known[going]
            inside = np.maximum(a, b) < len(data)
            going, a, b = going[inside], a[inside], b[inside]
            whole = eights[a] == eights[b]
            same = padded[a] == padded[b]
            known[going] += np.where(whole, np.minimum(8, len(data) - np.maximum(a, b)), same)
            going = going[same & (known[going] < most)]
        known[other < 0] = 0
        held[:live], last[:live] = known, other
        shared[at] = np.minimum(known, most)
    return shared


class Shard:
    """Finds repeated strings in rows (hash, document, start, text), which come in order."""

    def __init__(self) -> None:
        self.hash: int | None = None
        self.seen = np.empty(0, f"S{LENGTH + 1}")  # of the hash that the last portion ended with

    def repeated(self, hashes: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, start, end) of the runs of strings that occurred before.

        A row equal to an earlier one repeats as a whole; only the first of its kind is searched.
        """
        known: dict[bytes, int] = {}
        origin = np.array([known.setdefault(t, i) for i, t in enumerate(texts)])
        fresh = np.flatnonzero(origin == np.arange(len(texts)))
        copies = np.flatnonzero(origin != np.arange(len(texts)))
        row, start, end = self._search(hashes[fresh], [texts[i] for i in fresh])
        whole = np.array([len(texts[i]) for i in copies], np.int64) - LENGTH + 1
        return np.append(fresh[row], copies), np.append(start, np.zeros_like(whole)), np.append(end, whole)

    def _search(self, hashes: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for rows that all differ."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        starts = np.append(0, np.cumsum(sizes)[:-1])
        order, _ = suffix_array(data, LENGTH)
        shared = common_prefixes(data, order, starts, sizes, LENGTH)
        complete = np.arange(len(data)) - np.repeat(starts, sizes) <= np.repeat(sizes, sizes) - LENGTH
        # Classes of equal strings; one that runs over its row's end belongs to no class.
        class_ = np.cumsum(shared[order] < LENGTH)
        inside = complete[order]
        at, class_ = order[inside], class_[inside]
        first = np.full(class_[-1] + 1 if len(class_) else 1, len(data))
        np.minimum.at(first, class_, at)
        again = np.zeros(len(data), bool)
        again[at] = at > first[class_]
        self._merge(hashes, data, starts, sizes, again, complete)
        # A row's last positions have no complete string, so no run goes on into the next row.
        edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
        row = np.searchsorted(starts, edges[::2], side="right") - 1
        return row, edges[::2] - starts[row], edges[1::2] - starts[row]

    def _merge(self, hashes, data, starts, sizes, again, complete) -> None:
        """Look up strings of the first hash among those seen; remember those of the last."""

        def strings(value: int) -> tuple[np.ndarray, np.ndarray]:
            rows = np.repeat(hashes == value, sizes)
            at = np.flatnonzero(rows & complete & ~again)
            text = np.empty((len(at), LENGTH + 1), np.uint8)
            text[:, :LENGTH] = data[at[:, None] + np.arange(LENGTH)]
            text[:, LENGTH] = 1  # numpy drops zeros at the end
            return at, text.view(f"S{LENGTH + 1}").ravel()

        if self.hash == hashes[0] and len(self.seen):
            at, text = strings(hashes[0])
            place = np.minimum(np.searchsorted(self.seen, text), len(self.seen) - 1)
            again[at] = self.seen[place] == text
        seen = self.seen if self.hash == hashes[-1] else self.seen[:0]
        self.hash = hashes[-1]
        self.seen = np.sort(np.concatenate([seen, strings(hashes[-1])[1]]))


def find_repeats(docs: DataFrame) -> DataFrame:
    """(id, starts): for rows (id, text), spans [start, end) of bytes that occurred before.

    A byte is in a span if a string of LENGTH bytes around it also starts earlier: in a smaller id,
    or before in the same text. Spans may touch or overlap. Strings never cross texts.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = stretches(np.frombuffer((text.as_py() or "").encode(), np.uint8))
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(np.full(len(found[0]), i)), *(pa.array(x, pa.int32()) for x in found[1:])], names=["hash", "id", "a", "b", "times"])

    met = docs.select("id", "text").mapInArrow(anchors, "hash long, id long, a int, b int, times int")
    times = F.sum("times").over(Window.partitionBy("hash"))
    often = met.withColumn("times", times).filter("times > 1")
    wanted = often.groupBy("id").agg(F.collect_list(F.struct("hash", "a", "b")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, [4 * len(x or "") for x in whole.column(1).to_pylist()]):
                out = [[], [], [], []]
                for i, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    data = text.encode() if runs else b""
                    for r in runs or ():
                        for x, v in zip(out, (r["hash"], i, r["a"], data[r["a"] : r["b"] + LENGTH]), strict=True):
                            x.append(v)
                yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int32()), pa.array(out[3], pa.binary())], names=["hash", "id", "a", "part"])

    # Joined as in remove_repeats, so that Spark deals out the texts once.
    parts = docs.select("id", "text").join(wanted, "id", "left").select("id", "text", "runs").mapInArrow(cut, "hash long, id long, a int, part binary")
    dealt = parts.repartition("hash").sortWithinPartitions("hash", "id", "a")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()
        for whole in batches:
            for batch in _portions(whole):
                hashes, ids, a = (batch.column(i).to_numpy() for i in range(3))
                row, start, end = shard.repeated(hashes, batch.column(3).to_pylist())
                spans = (pa.array((a[row] + x).astype(np.int32)) for x in (start, end - 1 + LENGTH))
                yield pa.RecordBatch.from_arrays([pa.array(ids[row]), *spans], names=["id", "start", "end"])

    return dealt.mapInArrow(search, "id long, start int, end int")


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch.column(3)).to_numpy())
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + PORTION)))
        yield batch.slice(a, b - a)
        a = b


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept, kept_sha256) for rows (id, text) with unique ids.

    `kept` holds the bytes that no earlier string of LENGTH bytes covers. Null texts are empty.
    """
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    spans = find_repeats(docs).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, [len(x) for x in whole.column(1).to_pylist()]):
                rows = []
                for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                    data = np.frombuffer(text.encode(), np.uint8)
                    change = np.zeros(len(data) + 1, np.int32)
                    for s in found or ():
                        change[s["start"]] += 1
                        change[s["end"]] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    kept = data[~gone].tobytes()
                    runs = np.count_nonzero(np.diff(gone, prepend=False) & gone)
                    rows.append((len(data), int(gone.sum()), int(runs), kept, hashlib.sha256(kept).hexdigest()))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    joined = docs.join(spans, "id", "left").select("id", "text", "spans")
    return joined.mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
