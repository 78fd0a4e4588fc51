"""Personal data in plain and disguised writing, as spans of the source text.

Plain identifiers are found in the text itself. Disguised ones are found after rewriting:
look-alike letters and wide digits become plain ones, and in the result spelled digits become
digits and "at" / "dot" become their signs. Each rewriting keeps, for every character it writes, the
source characters it stands for, so what is found maps back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.llm.common import add_columns

KINDS = ("email", "ip", "card", "phone")
SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("disguised", T.BooleanType()),
    ]
)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters of other scripts that look like these Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "һ": "h", "ӏ": "l", "ո": "n", "α": "a", "ε": "e",
    "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Digits by name, in English, German, French and Spanish.
SPELLED = {
    "0": "zero null zéro cero", "1": "one eins un uno", "2": "two zwei deux dos", "3": "three drei trois tres",
    "4": "four vier quatre cuatro", "5": "five fünf cinq cinco", "6": "six sechs seis", "7": "seven sieben sept siete",
    "8": "eight acht huit ocho", "9": "nine neun neuf nueve",
}
DIGIT_OF = {name: digit for digit, names in SPELLED.items() for name in names.split()}
_NAMES = "|".join(sorted(DIGIT_OF, key=len, reverse=True))

#: A run of at least four spelled digits, perhaps mixed with plain ones and a leading plus.
SPELLED_RUN = re.compile(rf"(?i)(?:\bplus[ -]+)?\b(?:{_NAMES})(?:[ ,.-]{{1,2}}(?:{_NAMES}|[0-9]+|dot|point|punkt|punto))+\b")
SPELLED_PART = re.compile(rf"(?i)(?P<digit>{_NAMES})|(?P<plus>plus[ -]+)|(?P<dot>[ ]?(?:dot|point|punkt|punto)[ ]?)|(?P<gap>[ ,.-]+)|(?P<plain>[0-9])")
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s?", r"\s?[\])}>]\s{0,3}"
_AT = rf"(?:{_OPEN}(?:at|@|arroba|arobase|ät){_CLOSE}|\s(?:at|arroba|arobase)\s|\s?@\s?)"
_DOT = rf"(?:{_OPEN}(?:dot|\.|punkt|point|punto){_CLOSE}|\s(?:dot|punkt|punto)\s|\.)"
#: name at host dot com, in brackets or bare.
DISGUISED_EMAIL = re.compile(
    rf"(?i)(?<![a-z0-9._%+-])[a-z0-9_%+-]{{1,64}}(?:{_DOT}[a-z0-9_%+-]{{1,64}}){{0,3}}{_AT}[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{2,63}}){{1,4}}(?![a-z0-9-])"
)
SIGN_PART = re.compile(rf"(?i)(?P<at>{_AT})|(?P<dot>{_DOT})")
#: Words that stand for the signs. A bare "at" counts only where the dot is a word too.
AT_WORDS, DOT_WORDS = frozenset("at arroba arobase ät".split()), frozenset("dot punkt punto point".split())
#: Last parts of host names; an address written in bare words ends with one of these.
ENDINGS = frozenset("com org net edu gov info biz io co de fr es uk eu us ch at it nl mx ar".split())
#: Digit names that are no articles or other everyday words; a spelled number has one at least.
RARE_NAMES = frozenset(DIGIT_OF) - {"un", "uno", "null"}
SPLIT = re.compile(r"[\s,.()\[\]{}<>;:-]+")
BRACKETED = re.compile(r"[\[({<]\s?(?:at|@|arroba|arobase|ät)\s?[\])}>]|\s@|@\s")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
            end = match.end()
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of kind, end) of the identifiers written plainly, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in ADDRESS.finditer(text) if "." in text else ():
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class Rewritten:
    """A rewritten piece of text with the source span behind each of its characters."""

    def __init__(self, base: int) -> None:
        self.base, self.text, self.spans = base, [], []

    def put(self, written: str, start: int, end: int) -> None:
        for c in written:
            self.text.append(c)
            self.spans.append((self.base + start, self.base + end))

    def found(self) -> Iterator[tuple[int, int, int]]:
        for a, kind, b in plain_spans("".join(self.text)):
            yield self.spans[a][0], kind, self.spans[b - 1][1]


INVISIBLE = frozenset("\u200b\u200c\u200d\u2060\ufeff\u00ad")


def _plain_letter(c: str) -> str:
    if c < "\x80":
        return c
    if (known := LOOKALIKES.get(c.lower())) is not None:
        return known
    if c in INVISIBLE:
        return ""
    if unicodedata.category(c) == "Nd":
        return str(unicodedata.digit(c))
    plain = unicodedata.normalize("NFKC", c)
    return plain if len(plain) == 1 and plain < "\x80" else c


class PlainLetters(dict):
    """Code points and the plain characters they look like, filled as they are met."""

    def __missing__(self, code: int) -> str:
        self[code] = _plain_letter(chr(code))
        return self[code]


PLAIN = PlainLetters()
#: Characters that a disguise may use: invisible ones, Greek to Armenian, other digits, wide forms.
ODD = re.compile(r"[­Ͱ-֏٠-٩۰-۹०-९​-‍⁠﻿！-～\U0001d400-\U0001d7ff]")
FIELD = re.compile(r"[^\n]+")


def _worded_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Identifiers whose signs or digits are written as words."""
    lower = text.lower()
    words = set(SPLIT.split(lower))
    worded = not words.isdisjoint(AT_WORDS) and not words.isdisjoint(DOT_WORDS)
    if worded or ("@" in text or not words.isdisjoint(AT_WORDS)) and BRACKETED.search(lower):
        for m in DISGUISED_EMAIL.finditer(text):
            if not BRACKETED.search(m[0].lower()) and "@" not in m[0] and re.split(r"\W+", m[0].lower())[-1] not in ENDINGS:
                continue
            out, done = Rewritten(m.start()), 0
            for part in SIGN_PART.finditer(m[0]):
                for i in range(done, part.start()):
                    out.put(m[0][i], i, i + 1)
                out.put("@" if part["at"] else ".", part.start(), part.end())
                done = part.end()
            for i in range(done, len(m[0])):
                out.put(m[0][i], i, i + 1)
            yield from out.found()
    for m in SPELLED_RUN.finditer(text) if not words.isdisjoint(RARE_NAMES) else ():
        out = Rewritten(m.start())
        for part in SPELLED_PART.finditer(m[0]):
            kind = part.lastgroup
            written = {"digit": DIGIT_OF.get(part[0].lower(), ""), "plus": "+", "dot": ".", "gap": "", "plain": part[0]}[kind]
            out.put(written, part.start(), part.end())
        yield from out.found()


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Identifiers that show only after rewriting, as (start, index of kind, end) in the source.

    Words for signs and digits are looked for in the source and again once its letters are plain.
    """
    found = list(_worded_spans(text))
    if not text.isascii() and ODD.search(text):
        plain = FIELD.sub(lambda line: line[0].translate(PLAIN) if ODD.search(line[0]) else line[0], text)
        source = range(len(text)) if len(plain) == len(text) else [i for i, c in enumerate(text) if c not in INVISIBLE]
        found += [(source[a], kind, source[b - 1] + 1) for a, kind, b in (*plain_spans(plain), *_worded_spans(plain))]
    return found


def find_all(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans by start, then kind; a disguised one never lies within another of its kind, but may hold or overlap it."""
    spans = [(a, k, b, False) for a, k, b in plain_spans(text)]
    for a, k, b in sorted(set(disguised_spans(text)), key=lambda s: (s[0] - s[2], s)):
        if not any(k == kk and aa <= a and b <= bb for aa, kk, bb, _ in spans):
            spans.append((a, k, b, True))
    return [(KINDS[k], a, b, hidden) for a, k, b, hidden in sorted(spans)]


def find_personal_data(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add an array of (kind, start, end, disguised) to each whole text.

    Positions count code points, the end is exclusive. Null and empty texts have an
    empty array. A column already called `spans` is replaced.
    """

    def make():
        return lambda texts: [[[dict(zip(SPAN.names, s, strict=True)) for s in find_all(x or "")] for x in texts]]

    return add_columns(df, text, [T.StructField(spans, T.ArrayType(SPAN))], make)


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every identifier in a text by its kind in brackets; a null text stays null."""

    def clean(value: str | None) -> str | None:
        if not value:
            return value
        out, done = [], 0
        for kind, a, b, _ in find_all(value):
            if b > done:
                out += [value[done : max(a, done)], f"[{kind.upper()}]" if a >= done else ""]
                done = b
        return "".join(out) + value[done:]

    order = df.columns
    return add_columns(df, text, [T.StructField(text, T.StringType())], lambda: lambda texts: [list(map(clean, texts))]).select(
        *[F.col(f"`{c}`") for c in order]
    )
