"""Name matching for multi-value selections and for merging report labels.

A selection is what a report client sends: several names joined by ``|``.
The matching rules are those of the report:

* a selection that is null, empty or only spaces selects everything;
* otherwise it is cut at every ``|`` (empty pieces kept) and every piece is
  trimmed of spaces (U+0020 only, never no-break spaces);
* a stored name matches a piece when they are equal after dropping the name's
  trailing spaces, ignoring case unless matching is case-sensitive. Leading
  spaces and accents in the stored name are significant; null names never match.

Labels merge under the same comparison: two names are "the same label" when
their keys are equal. The keys are plain built-in expressions, so filters on
them stay JVM-side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def name_key(col: Column | str, case_sensitive: bool = False) -> Column:
    """Comparison key of a stored name: trailing spaces dropped, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.rtrim(c)
    return key if case_sensitive else F.lower(key)


def token_key(col: Column | str, case_sensitive: bool = False) -> Column:
    """Comparison key of a selection piece: spaces trimmed on both sides."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.trim(c)
    return key if case_sensitive else F.lower(key)


def is_blank(selection: str | None) -> bool:
    """True when a selection string selects everything."""
    return selection is None or selection.strip(" ") == ""


def split_selection(selection: str | Iterable[str] | None) -> list[str] | None:
    """Trimmed pieces of a selection, or None when it selects everything.

    A string is cut at every separator, keeping empty pieces (a trailing ``|``
    gives a last empty piece, a lone ``|`` gives two). A list or tuple is taken
    as pieces that are already split; an empty list selects everything.
    """
    if selection is None:
        return None
    if isinstance(selection, str):
        if is_blank(selection):
            return None
        return [piece.strip(" ") for piece in selection.split(SEPARATOR)]
    pieces = [p.strip(" ") for p in selection]
    return pieces or None


def piece_keys(pieces: Iterable[str], case_sensitive: bool = False) -> list[str]:
    """Distinct comparison keys of already trimmed pieces, in a stable order."""
    keys = {p if case_sensitive else p.lower() for p in pieces}
    return sorted(keys)


def selection_pieces(col: Column | str) -> Column:
    """Array of trimmed pieces of a selection column; null when it selects all."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.transform(F.split(c, r"\|", -1), lambda piece: F.trim(piece))
    return F.when(c.isNull() | (F.trim(c) == F.lit("")), F.lit(None)).otherwise(pieces)
