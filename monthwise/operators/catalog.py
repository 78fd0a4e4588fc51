"""The two-level catalog: active procedures in active blocks, and name selections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.names import name_key, piece_keys, split_selection, token_key
from monthwise.operators.filters import active_rows


def active_catalog(
    procedures: DataFrame,
    blocks: DataFrame,
    key: str = "block_id",
    flag: str = "active",
    block_columns: tuple[str, ...] = ("block_name", "block_order"),
) -> DataFrame:
    """Each active procedure joined to its active block.

    Procedures whose block is missing, null or inactive are dropped, and so are
    blocks without procedures (inner equi-join). The block side is a dimension;
    Spark broadcasts it when its estimated size is under the broadcast
    threshold and falls back to a shuffled join otherwise, so no size is assumed.
    Columns: the procedure's own columns (without the flag) then ``block_columns``.
    """
    procs = active_rows(procedures, flag).drop(flag)
    blks = active_rows(blocks, flag).select(key, *block_columns)
    return procs.join(blks, key, "inner").select(*procs.columns, *block_columns)


def select_names(
    df: DataFrame,
    column: str,
    selection: str | Iterable[str] | DataFrame | None,
    case_sensitive: bool = False,
    piece_column: str = "piece",
) -> DataFrame:
    """Keep rows whose ``column`` matches a multi-value selection.

    ``selection`` may be the raw string a report client sends (pieces joined by
    ``|``), a list of pieces, or a DataFrame with one piece per row in
    ``piece_column``. A null, empty or all-space string, or an empty list,
    keeps every row. See ``monthwise.functions.names`` for the matching rules.

    A string or list is a small parameter: it becomes an ``IN`` list on the
    name key, with no join at all. A DataFrame selection is matched with a
    left-semi join on the key, so it can be as large as the data.
    """
    if isinstance(selection, DataFrame):
        pieces = selection.select(token_key(F.col(piece_column), case_sensitive).alias("_piece_key"))
        return df.join(
            pieces, name_key(F.col(column), case_sensitive) == F.col("_piece_key"), "left_semi"
        )
    pieces = split_selection(selection)
    if pieces is None:
        return df
    keys = piece_keys(pieces, case_sensitive)
    return df.where(name_key(F.col(column), case_sensitive).isin(keys))
