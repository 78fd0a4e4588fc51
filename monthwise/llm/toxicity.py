"""Toxicity of texts by a small bidirectional gated recurrent network with attention.

Each word enters as evidence: how much likelier the word, and the strongest of its character
sequences, are in toxic than in other training texts. The network reads windows of words that
overlap by half, so that a word counts in its surroundings; a text scores as its worst window.
Everything is learned here with numpy from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.llm.common import add_columns, slices

#: Labelled rows to learn from at most, chosen by a hash of the id.
TRAINING_ROWS = 20_000
#: Words a window moves by; it is twice as long.
STEP = 12
#: Hash buckets for each kind of evidence: words, and character sequences of the two lengths.
BUCKETS = 1 << 18
LENGTHS = (4, 5)
INPUTS = 2 + len(LENGTHS)
HIDDEN = 8
#: Documents that a word or sequence must be in, and the weight of the average against them.
LEAST_SEEN, SHRINK = 3, 4.0
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_buckets(text: bytes) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of a text's words and character sequences.

    Returns a bucket per word, a bucket per byte for each length (-1 where a sequence
    would leave its word), the first byte of each word and each word's length. `text` starts
    with white space, which stands for a word's beginning in its first sequences.
    """
    data = np.frombuffer(text, np.uint8)
    white = WHITE[data]
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    ends = np.flatnonzero(~white & np.append(white[1:], True)) + 1
    inner = np.arange(len(data), dtype=np.uint64)
    place = np.zeros(len(data), np.uint64)
    place[starts] = np.diff(starts, prepend=0).astype(np.uint64)
    place = inner - np.cumsum(place)  # within the word
    mixed = (data + np.uint64(1)) * (np.uint64(0x9E3779B97F4A7C15) ^ (place * np.uint64(0xC2B2AE3D27D4EB4F)))
    mixed ^= mixed >> np.uint64(29)
    mixed[white] = 0
    words = np.add.reduceat(mixed, starts) if len(starts) else np.empty(0, np.uint64)
    words = (words * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)
    codes = np.where(white, np.uint64(1), data.astype(np.uint64))
    broken = np.cumsum(white)
    grams = []
    for n in LENGTHS:
        code = np.zeros(max(0, len(data) - n + 1), np.uint64)
        for i in range(n):
            code = code << np.uint64(8) | codes[i : i + len(code)]
        code = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
        whole = broken[n - 1 :] == broken[: len(code)]  # only the first byte may be white
        padded = np.full(len(data), -1, np.int64)
        padded[: len(code)] = np.where(whole, code.astype(np.int64), -1)
        grams.append(padded)
    return words.astype(np.int64), grams, starts, ends - starts


def word_inputs(text: bytes, evidence: np.ndarray) -> np.ndarray:
    """One row of inputs per word: its own evidence, the most of its sequences, its length."""
    words, grams, starts, sizes = word_buckets(text)
    out = np.zeros((len(words), INPUTS), np.float32)
    if len(words):
        out[:, 0] = evidence[0][words]
        for k, gram in enumerate(grams, 1):
            found = np.where(gram >= 0, evidence[k][gram], np.float32(-9))
            # A word's sequences begin with the white byte before it.
            peak = np.maximum.reduceat(found, starts - 1)
            out[:, k] = np.where(peak > -9, peak, 0)
        out[:, -1] = np.minimum(np.log1p(sizes), 4) / 4
    return out


def in_steps(inputs: np.ndarray) -> np.ndarray:
    """Inputs as (steps + 1, STEP, INPUTS), filled up with zeros; windows are pairs of steps."""
    steps = max(1, -(-len(inputs) // STEP)) + 1
    out = np.zeros((steps * STEP, INPUTS), np.float32)
    out[: len(inputs)] = inputs
    return out.reshape(steps, STEP, INPUTS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The recurrent network; weights of both directions, attention and output."""

    def __init__(self, seed: int = 7) -> None:
        rng, h = np.random.default_rng(seed), HIDDEN
        self.w = {
            f"{name}{d}": (rng.standard_normal(shape) * scale).astype(np.float32)
            for d in "fb"
            for name, shape, scale in (("W", (3 * h, INPUTS), 0.5), ("U", (3 * h, h), 0.3), ("b", (3 * h, 1), 0.0), ("a", (1, h), 0.3), ("o", (1, h), 0.3))
        }
        self.w["c"] = np.zeros((1, 1), np.float32)

    def _run(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, HIDDEN, windows) of one direction over x (time, INPUTS, windows)."""
        h, w = HIDDEN, self.w
        state = np.zeros((h, x.shape[2]), np.float32)
        states, kept = np.empty((len(x), h, x.shape[2]), np.float32), []
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            fed, back = w["W" + d] @ x[t] + w["b" + d], w["U" + d] @ state
            gates = _sigmoid(fed[: 2 * h] + back[: 2 * h])
            new = np.tanh(fed[2 * h :] + gates[h:] * back[2 * h :])
            kept.append((t, state, gates, new, back[2 * h :]))
            state = new + gates[:h] * (state - new)
            states[t] = state
        return states, kept

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of windows, and what the gradient needs."""
        w = self.w
        runs = {d: self._run(x, d) for d in "fb"}
        focus = sum((w["a" + d] @ runs[d][0])[:, 0] for d in "fb")  # time, windows
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = {d: (runs[d][0] * focus[:, None]).sum(axis=0) for d in "fb"}
        return (sum(w["o" + d] @ pooled[d] for d in "fb") + w["c"])[0], (runs, focus, pooled)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Mean gradient of the logistic loss."""
        h, w = HIDDEN, self.w
        logit, (runs, focus, pooled) = self.forward(x)
        off = ((_sigmoid(logit) - y) / len(y)).astype(np.float32)[None]
        grad = {"c": off.sum(keepdims=True)}
        value = sum((w["o" + d] @ runs[d][0])[:, 0] for d in "fb")
        on_focus = focus * (value - (focus * value).sum(axis=0)) * off
        for d in "fb":
            states, kept = runs[d]
            grad["o" + d] = off @ pooled[d].T
            grad["a" + d] = np.einsum("tw,thw->h", on_focus, states)[None]
            for name in "WUb":
                grad[name + d] = np.zeros_like(w[name + d])
            later = np.zeros_like(states[0])
            for t, before, gates, new, back in reversed(kept):
                here = later + w["o" + d].T * (focus[t] * off) + w["a" + d].T * on_focus[t]
                z, r = gates[:h], gates[h:]
                on_new = here * (1 - z) * (1 - new * new)
                on_gates = np.concatenate([here * (before - new), on_new * back]) * gates * (1 - gates)
                fed = np.concatenate([on_gates, on_new])
                fed_back = np.concatenate([on_gates, on_new * r])
                grad["W" + d] += fed @ x[t].T
                grad["b" + d] += fed.sum(axis=1, keepdims=True)
                grad["U" + d] += fed_back @ before.T
                later = here * z + w["U" + d].T @ fed_back
        return grad

    def train(self, x: np.ndarray, y: np.ndarray, passes: int = 20, size: int = 256, rate: float = 0.01) -> None:
        """Adam with decaying weights over random batches of x (windows, time, INPUTS)."""
        rounds = 100 + passes * min(len(y), TRAINING_ROWS) // size
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for i in range(1, rounds + 1):
            rows = rng.integers(0, len(y), size)
            step = rate * min(1.0, 2 * (1 - i / (rounds + 1)))
            for k, g in self.gradient(np.ascontiguousarray(x[rows].transpose(1, 2, 0)), y[rows]).items():
                g = g + 1e-3 * self.w[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.w[k] -= (step * mean[k] / (1 - 0.9**i) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-6)).astype(np.float32)

    def score(self, steps: np.ndarray, block: int = 2048) -> np.ndarray:
        """Probability of each window, made of each step and the next."""
        out = []
        for a in range(0, len(steps) - 1, block):
            part = np.ascontiguousarray(steps[a : a + block + 1].transpose(1, 2, 0))
            out.append(_sigmoid(self.forward(np.concatenate([part[..., :-1], part[..., 1:]]))[0]))
        return np.concatenate(out)


def _lowered(text: str | None) -> bytes:
    return b" " + (text or "").lower().encode()


def _counts(labelled: DataFrame) -> DataFrame:
    """For each bucket, the documents of either label that have it, by half of the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in slices(batch, [len(t or "") for t in texts]):
                keys = []
                for text, toxic, half in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    words, grams, *_ = word_buckets(_lowered(text))
                    kinds = [np.unique(b[b >= 0]) + k * BUCKETS for k, b in enumerate([words, *grams])]
                    keys.append(np.concatenate(kinds) * 4 + half * 2 + toxic)
                key, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key // 4), pa.array(key % 4), pa.array(n)], names=["bucket", "part", "n"])

    counted = labelled.select("text", "toxic", "half").mapInArrow(run, "bucket long, part long, n long")
    sums = [F.sum(F.when(F.col("part") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(4)]
    return counted.groupBy("bucket").agg(*sums, F.sum("n").alias("seen")).filter(F.col("seen") >= LEAST_SEEN)


def _evidence(bucket: np.ndarray, toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    share = n_toxic / max(1, n_toxic + n_other)
    odds = np.log((toxic + SHRINK * share) / (other + SHRINK * (1 - share)) * (1 - share) / share)
    table = np.zeros((1 + len(LENGTHS)) * BUCKETS, np.float32)
    table[bucket] = odds
    return table.reshape(-1, BUCKETS)


class Model:
    """Evidence tables and the trained network."""

    def __init__(self, evidence: np.ndarray, network: Network) -> None:
        self.evidence, self.network = evidence, network

    def score(self, texts: list[str | None]) -> list[float]:
        """The probability of each text's worst window."""
        steps = [in_steps(word_inputs(_lowered(t), self.evidence)) for t in texts]
        ends = np.cumsum([len(s) for s in steps])
        windows = self.network.score(np.concatenate(steps))
        windows = np.append(windows, 0.0)
        windows[ends - 1] = 0.0  # a text's last step and the next text's first
        return np.maximum.reduceat(windows, np.append(0, ends[:-1])).astype(float).tolist()


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from texts (id, text) with labels (id, toxic); None where either label is missing.

    At most about TRAINING_ROWS labels are used, chosen by a hash of the id, so they are sent to
    the texts, and the texts found are stored once. Null labels are left out. Evidence for one half
    of them comes from the other half while the network trains, so that it learns how far evidence
    holds for unseen texts.
    """
    known = labels.filter("toxic is not null and id is not null").select("id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    total = F.lit(max(1, known.count()))
    half = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)).cast("int").alias("half")
    chosen = known.filter(F.pmod(F.xxhash64("id"), total) < TRAINING_ROWS).select("id", "toxic", half)
    rows = docs.select("id", "text").join(F.broadcast(chosen), "id").drop("id").checkpoint()
    held = {(r["half"], r["toxic"]): r["count"] for r in rows.groupBy("half", "toxic").count().collect()}
    by = [[held.get((half, label), 0) for label in (0, 1)] for half in (0, 1)]
    if min(map(min, by)) == 0:
        return None
    counts = _counts(rows).toPandas()
    bucket, n = counts["bucket"].to_numpy(), [counts[f"n{i}"].to_numpy() for i in range(4)]
    crossed = [_evidence(bucket, n[2 * o + 1], n[2 * o], by[o][1], by[o][0]) for o in (1, 0)]
    evidence = _evidence(bucket, n[1] + n[3], n[0] + n[2], by[0][1] + by[1][1], by[0][0] + by[1][0])
    tables = docs.sparkSession.sparkContext.broadcast(crossed)

    def hardest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, half in zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True):
                steps = in_steps(word_inputs(_lowered(text), tables.value[half]))
                peak = steps[..., : INPUTS - 1].max(axis=2).max(axis=1)
                at = int(np.argmax(np.maximum(peak[:-1], peak[1:])))
                out.append(steps[at : at + 2].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), batch.column(2)], names=["window", "toxic"])

    windows = rows.select("text", "half", "toxic").mapInArrow(hardest, "window binary, toxic int").toPandas()
    x = np.frombuffer(b"".join(windows["window"]), np.float32).reshape(-1, 2 * STEP, INPUTS)
    network = Network()
    network.train(x, windows["toxic"].to_numpy(np.float32))
    tables.unpersist()
    return Model(evidence, network)


def score_toxicity(docs: DataFrame, model: Model | None, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the toxicity of each whole text, 0 to 1. Without a model it is 0.

    Null and empty texts score as a window without words. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: [shared.value.score(texts) if shared.value and texts else [0.0] * len(texts)]

    return add_columns(docs, text, [T.StructField(score, T.DoubleType())], make)
