"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one token that can end its encoding: the token
whose pairing with the last token of what precedes it survives merging. One array of those
last tokens therefore holds the encoding of every prefix. Appending bytes only extends the
array, and after an edit it is recomputed until it agrees with the old one again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Collection, Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.llm.common import add_columns

#: Texts are cut by this pattern first; tokens never cross its matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of remembered words and other pieces together, and pairs of tokens, per worker. Beyond them only the words
#: of the last texts are kept, and no pairs. Results don't change.
REMEMBERED, PAIRS = 48_000_000, 400_000
#: Bytes of text encoded at once.
SLICE = 2_000_000
#: Above every rank.
NONE = 1 << 40


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, from lines of a base64 token and its rank; ranks run from 0 without gaps."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}


class PrefixCoder:
    """Encodes single pieces with the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=0)
        self._starts = {t[:i] for t in ranks for i in range(len(t) + 1)}
        self._states: dict[bytes, dict] = {}
        self._pairs: dict[int, bool] = {}
        self._built: dict[bytes, tuple[list[bytes], list[bytes]]] = {}

    @classmethod
    def from_rank_file(cls, content: bytes) -> PrefixCoder:
        return cls(read_ranks(content))

    def _edges(self, token: bytes) -> tuple[list[bytes], list[bytes]]:
        """What stands first, and what stands last, in a token while merging builds it up.

        Both are empty for a token that merging never makes.
        """
        known = self._built.get(token)
        if known is None:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:  # the lowest rank first, leftmost among equals
                ranked = [self.ranks.get(a + b, NONE) for a, b in zip(parts, parts[1:], strict=False)]
                i = min(range(len(ranked)), key=ranked.__getitem__)
                if ranked[i] == NONE:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            first, last = self._edges(parts[0])[0] if len(parts) == 2 else [], self._edges(parts[-1])[1] if len(parts) == 2 else []
            known = ([*first, token], [*last, token]) if len(parts) < 3 else ([], [])
            self._built[token] = known
        return known

    def _follows(self, first: int, second: int) -> bool:
        """Whether merging leaves these two tokens side by side; first is -1 at the start.

        Merges run by rank. The tokens stay apart if, at each point of their making, what
        touches at the border is taken up on its own side before it could merge across.
        """
        if len(self._pairs) > PAIRS:
            self._pairs.clear()
        right = self._edges(self.tokens[second])[0]
        left = self._edges(self.tokens[first])[1] if first >= 0 else [b""]
        i = j = 0
        apart = bool(left and right)
        while apart and first >= 0:
            taken_left = self.ranks[left[i + 1]] if i + 1 < len(left) else NONE
            taken_right = self.ranks[right[j + 1]] if j + 1 < len(right) else NONE
            across = self.ranks.get(left[i] + right[j], NONE)
            apart = across == NONE or not (across < taken_left and across <= taken_right)
            if taken_left == taken_right == NONE:
                break
            i, j = (i + 1, j) if taken_left <= taken_right else (i, j + 1)
        self._pairs[first << 32 | second] = apart
        return apart

    def _state(self, data: bytes) -> dict:
        """What matching needs to know of a prefix: its longest ending that begins a token.

        Holds the tokens that end there under -1, and the states after further bytes.
        """
        while data not in self._starts:
            data = data[1:]
        if data not in self._states:
            ends = [(self.ranks[data[i:]], len(data) - i) for i in range(len(data)) if data[i:] in self.ranks]
            self._states[data] = {-1: ends, -2: data}
        return self._states[data]

    def start(self) -> Prefixes:
        """The state of the empty string."""
        return Prefixes(bytearray(), [-1], [self._state(b"")])

    def append(self, known: Prefixes, more: bytes) -> Prefixes:
        """Extend `known` in place by further bytes; nothing before them is looked at again."""
        data, last, states = known.data, known.last, known.states
        state, pairs = states[-1], self._pairs
        for byte in more:
            after = state.get(byte)
            if after is None:
                after = state[byte] = self._state(state[-2] + bytes((byte,)))
            state = after
            for token, size in state[-1]:
                first = last[-size]
                follows = pairs.get(first << 32 | token)
                if follows or follows is None and self._follows(first, token):
                    last.append(token)
                    states.append(state)
                    data.append(byte)
                    break
            else:
                raise ValueError(f"the vocabulary can't spell byte {byte}")
        return known

    def edit(self, old: Prefixes, start: int, stop: int, new: bytes) -> Prefixes:
        """The state after replacing bytes start to stop by `new`; only what is near is encoded again."""
        rest, shift = old.data[stop:], len(new) - (stop - start)
        known, same = old.cut(start), 0
        self.append(known, new)
        for i, byte in enumerate(rest, stop + 1):
            self.append(known, bytes((byte,)))
            same = same + 1 if known.last[i + shift] == old.last[i] and known.states[-1] is old.states[i] else 0
            if same >= self.longest:  # no later token reaches back beyond these
                known.data += old.data[i:]
                known.last += old.last[i + 1 :]
                known.states += old.states[i + 1 :]
                break
        return known

    def read(self, known: Prefixes) -> tuple[int, ...]:
        """The tokens of the whole string, walked from its end."""
        ids, end, last, tokens = [], len(known.data), known.last, self.tokens
        while end:
            token = last[end]
            ids.append(token)
            end -= len(tokens[token])
        return tuple(ids[::-1])

    def encode(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, tuple[int, ...]]]:
        """Each piece with its tokens. In sorted order, so that a piece extends what it shares with the last.

        A piece that is a token itself stays whole.
        """
        known = self.start()
        for piece in sorted(pieces):
            if piece in self.ranks:
                yield piece, (self.ranks[piece],)
                continue
            shared = 0
            for a, b in zip(piece, known.data, strict=False):
                if a != b:
                    break
                shared += 1
            known.keep(shared)
            yield piece, self.read(self.append(known, piece[shared:]))


class Prefixes:
    """A byte string with the last token, and the matching state, of each of its prefixes."""

    __slots__ = ("data", "last", "states")

    def __init__(self, data: bytearray, last: list[int], states: list[dict]) -> None:
        self.data, self.last, self.states = data, last, states

    def keep(self, length: int) -> None:
        """Drop all after the first `length` bytes."""
        del self.data[length:], self.last[length + 1 :], self.states[length + 1 :]

    def cut(self, length: int) -> Prefixes:
        """A copy of the first `length` bytes."""
        return Prefixes(self.data[:length], self.last[: length + 1], self.states[: length + 1])


class TextCoder(dict):
    """Encodes whole texts; remembers the encodings of words after a space.

    A word with the one space before it is encoded alike wherever it stands, unless that
    space has white space on both sides. Such texts are split as a whole. A piece that
    begins with a space is remembered once, as the word after it.
    """

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self.coder = PrefixCoder.from_rank_file(content)
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.held = {"words": 0, "pieces": 0}
        self.recent: set[str] = set()
        self.split = regex.compile(SPLIT_PATTERN).findall

    def _cut(self, word: str) -> list[str]:
        """The pieces of a word after a space; letters, perhaps with one mark, need no pattern."""
        if word.isalpha():
            return [" " + word]
        if word[-1:] in MARKS and word[:-1].isalpha():
            return [" " + word[:-1], word[-1]]
        return self.split(" " + word)

    def _forget(self) -> None:
        """Keep the words of the last texts only, as most of what comes next is among them."""
        kept = {w: self[w] for w in self.recent if w in self}
        self.clear()
        self.update(kept)
        self.pieces = {}
        self.held = {"words": _memory(kept), "pieces": 0}

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces not known yet."""
        new = sorted(p for p in pieces if (p[1:] not in self if p[0] == " " else p not in self.pieces))
        self.held["pieces"] += _memory(new)
        for piece, (_, ids) in zip(new, self.coder.encode(map(str.encode, new)), strict=True):  # UTF-8 sorts alike
            if piece[0] == " ":
                self[piece[1:]] = ids
            else:
                self.pieces[piece] = ids

    def _ids(self, pieces: Iterable[str]) -> Iterator[int]:
        """The tokens of known pieces."""
        return chain.from_iterable([self[p[1:]] if p[0] == " " else self.pieces[p] for p in pieces])

    def encode(self, texts: list[str]) -> Iterator[Iterator[int]]:
        """Ids of each text, word by word where that gives the same."""
        whole = {i: self.split(t) for i, t in enumerate(texts) if t[-2:].isspace() or LONE_SPACE.search(t)}
        firsts, words = {}, {}
        for i, text in enumerate(texts):
            if i not in whole:
                first, *words[i] = text.split(" ")
                firsts[i] = self.split(first)
        if sum(self.held.values()) > REMEMBERED:
            self._forget()
        self.recent = set(chain.from_iterable(words.values()))
        cuts = {w: self._cut(w) for w in self.recent if w not in self}
        self._learn(set(chain.from_iterable(chain(whole.values(), firsts.values(), cuts.values()))))
        joined = {w: tuple(self._ids(cut)) for w, cut in cuts.items() if len(cut) > 1}
        self.held["words"] += _memory(joined)
        self.update(joined)
        for i in range(len(texts)):
            start = self._ids(whole[i] if i in whole else firsts[i])
            yield chain(start, chain.from_iterable(map(self.__getitem__, words.get(i, ()))))


def _memory(words: Collection[str | bytes]) -> int:
    """About the bytes that words take up with their ids."""
    return 150 * len(words) + 12 * sum(map(len, words))


#: Marks that are a piece of their own after letters.
MARKS = frozenset("""!"#$%&()*+,-./:;<=>?@[]^`{|}~""")
#: A space within a run of three or more white-space characters.
LONE_SPACE = re.compile(r"\s \s")


def text_coder(content: bytes) -> TextCoder:
    """A coder for the vocabulary of a rank file."""
    return TextCoder(content)


class Vocabulary:
    """A rank file's content, to be broadcast. Each worker process makes one coder of it.

    The coder lives as long as the worker holds the broadcast, so its memory is free once other tasks come.
    """

    def __init__(self, content: bytes) -> None:
        self.content = content

    @cached_property
    def coder(self) -> TextCoder:
        return text_coder(self.content)


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each whole text as an array and, if named, the bytes that these ids spell.

    `rank_file` (about a megabyte, fixed) is read once and sent to the tasks. Null and
    empty texts have no tokens. Columns that already have a new column's name are replaced.
    """
    with open(rank_file, "rb") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary(file.read()))

    def make():
        coder = vocabulary.value.coder

        def encode(texts: list) -> list:
            found = [np.fromiter(ids, np.int32) for ids in coder.encode([x or "" for x in texts])]
            ends = np.cumsum([0, *map(len, found)])
            flat = np.concatenate(found) if found else np.empty(0, np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
            return [ids, spelled(ids, coder.coder.tokens)] if decoded else [ids]

        return encode

    fields = [T.StructField(tokens, T.ArrayType(T.IntegerType()))]
    if decoded:
        fields.append(T.StructField(decoded, T.BinaryType()))
    return add_columns(df, text, fields, make, SLICE)


def spelled(ids: pa.ListArray, table: list[bytes]) -> pa.Array:
    """The bytes of each array of token ids."""
    flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist()
    return pa.array([b"".join(map(table.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:], strict=False)], pa.binary())


def decode_tokens(df: DataFrame, rank_file: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids spells; a null array gives no bytes."""
    with open(rank_file, "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())
    packed = df.withColumn(decoded, F.col(tokens))

    def run(batches):
        table = [token for token, _ in sorted(read_ranks(content.value).items(), key=lambda t: t[1])]
        for batch in batches:
            columns = [spelled(x, table) if name == decoded else x for name, x in zip(batch.schema.names, batch.columns, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    schema = T.StructType([T.StructField(decoded, T.BinaryType()) if f.name == decoded else f for f in packed.schema])
    return packed.mapInArrow(run, schema)
