"""Words of UTF-8 texts as numbers, many at a time."""

from __future__ import annotations

import numpy as np

#: ASCII white space: the space and the bytes 9 to 13.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after it."""
    inside = np.concatenate([[False], ~WHITE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    inner = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
    place = (inner - np.repeat(starts, sizes)).astype(np.uint64)
    x = (data[inner].astype(np.uint64) + np.uint64(1) + (place << np.uint64(8))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return np.add.reduceat(x, np.append(0, np.cumsum(sizes)[:-1]))
