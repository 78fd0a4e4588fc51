"""Benchmark passages in texts, with a few edits allowed.

A passage of n bytes that was changed in at most k places still shares n - q + 1 - k * q of its
q-grams with the text, all on neighbouring diagonals. Shared q-grams are counted in bands of
diagonals that overlap, regions with enough of them stay, and an alignment within the band decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.llm.common import add_columns

Q = 8
#: Bytes for each edit allowed.
PER_EDIT = 12
#: Passages are looked for in parts of at most this many bytes.
PART = 160
#: An excerpt is found if it has half the bytes of its passage, but at least the first number; the second
#: always suffices. Shorter ones are everyday phrases.
EXCERPT = 64, 80
#: Bytes of passages compared at once; more go through in further passes.
BLOCK_BYTES = 2_000_000
BITS = 22


def normal(text: str | None) -> bytes:
    """Lower case, with one space for any white space."""
    return " ".join((text or "").lower().split()).encode()


def grams(data: bytes) -> np.ndarray:
    """The 8 bytes from each position as one number."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    a = np.frombuffer(data, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        a = a[:-width] | a[width:] << np.uint64(8 * width)
    return a


def _hashed(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)


def edits_within(part: bytes, text: bytes, most: int) -> bool:
    """Whether `part` aligns with some stretch of `text` in at most `most` edits.

    `text` begins up to 2 * most bytes before the stretch; only that band is computed.
    """
    if part in text:
        return True
    width = 4 * most + 1
    data = np.full(len(part) + width + 1, 256, np.int16)
    data[: min(len(data), len(text))] = np.frombuffer(text[: len(data)], np.uint8)
    steps = np.arange(width)
    cost = np.zeros(width, np.int32)
    for i, byte in enumerate(part):  # cost[j]: part[:i] against text that ends at i + j
        swap = cost + (data[i : i + width] != byte)
        skip = np.append(cost[1:], len(part)) + 1
        cost = np.minimum(swap, skip)
        cost = np.minimum.accumulate(cost - steps) + steps  # bytes that only the text has
        if cost.min() > most:
            return False
    return True


def cut(data: bytes) -> list[bytes]:
    """A passage in parts side by side, and in windows so close that each excerpt to be found holds one whole."""
    n = max(1, -(-len(data) // PART))
    parts = [data[i * len(data) // n : (i + 1) * len(data) // n] for i in range(n)]
    least = min(max(EXCERPT[0], len(data) // 2), EXCERPT[1])
    if len(data) > least:
        step = least // 4
        width = least - step
        parts += [data[i : i + width] for i in (*range(0, len(data) - width, step), len(data) - width)]
    return [part for part in parts if len(part) >= Q]


class Passages:
    """An index of benchmark passages."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        self.parts: list[bytes] = []
        self.items: list[int] = []
        for item, text in items:
            parts = cut(normal(text))
            self.parts += parts
            self.items += [item] * len(parts)
        sizes = np.array([len(p) for p in self.parts], np.int64)
        self.edits = np.minimum(sizes // PER_EDIT, (sizes - Q) // Q)
        self.least = sizes - Q + 1 - self.edits * Q
        codes = [grams(p) for p in self.parts]
        code = np.concatenate(codes) if codes else np.empty(0, np.uint64)
        part = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes]) if codes else part
        order = np.argsort(code, kind="stable")
        self.part, self.place = part[order].astype(np.int32), place[order].astype(np.int32)
        self.codes, self.first, self.count = np.unique(code[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << BITS, bool)
        self.known[_hashed(code)] = True

    def find(self, text: str | None) -> list[int]:
        """Ids of the items with a part in the text, sorted."""
        data = normal(text)
        codes = grams(data)
        at = np.flatnonzero(self.known[_hashed(codes)])
        if not len(at):
            return []
        slot = np.searchsorted(self.codes, codes[at])
        slot[slot == len(self.codes)] = 0
        same = self.codes[slot] == codes[at]
        at, slot = at[same], slot[same]
        n = self.count[slot]
        if not len(at) or n.sum() < self.least.min():
            return []
        entry = np.repeat(self.first[slot] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        part = self.part[entry].astype(np.int64)
        diagonal = np.repeat(at, n) - self.place[entry] + PART
        half = np.maximum(1, self.edits[part])
        found = set()
        band = diagonal // half  # each q-gram counts in its own band and the one before
        key = np.concatenate([part * (1 << 40) + band + 1, part * (1 << 40) + band])
        key, shared = np.unique(key, return_counts=True)
        enough = shared >= self.least[key >> 40]
        for k in key[enough].tolist():
            p, band = k >> 40, (k & ((1 << 40) - 1)) - 1
            if self.items[p] not in found:
                edits = int(self.edits[p])
                start = band * max(1, edits) - PART - edits
                end = max(0, start) + len(self.parts[p]) + 5 * edits + 2
                if edits_within(self.parts[p], data[max(0, start) : end], edits):
                    found.add(self.items[p])
        return sorted(found)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", found: str = "benchmark_items") -> DataFrame:
    """Add the sorted ids of benchmark items (item_id, text) that each whole text holds a part of.

    A part is the whole item or an excerpt as long as EXCERPT says, with at most about one in PER_EDIT
    of its bytes changed. The benchmark is sent to the
    tasks in blocks of bounded size. Items under 8 bytes, null items and null texts match nothing.
    """
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = docs.withColumn(found, F.array().cast("array<long>"))
    for i in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i)
        shared = docs.sparkSession.sparkContext.broadcast(Passages([tuple(r) for r in block.toLocalIterator()]))
        if shared.value.parts:
            more = f"{found}_more"
            out = add_columns(
                out, text, [T.StructField(more, T.ArrayType(T.LongType()))], lambda s=shared: lambda texts: [list(map(s.value.find, texts))]
            )
            out = out.withColumn(found, F.array_sort(F.array_union(found, more))).drop(more)
    return out
