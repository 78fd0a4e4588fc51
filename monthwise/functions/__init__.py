"""Column expressions shared by the operators: calendar and name matching."""

from monthwise.functions.calendar import (
    MONTH_COLUMNS,
    MONTH_HEADINGS_ES,
    date_lit,
    day_start,
    first_of_month,
    last_of_month,
    month_end,
    month_index,
    month_start,
    months_spanned,
    next_day_start,
    timestamp_ntz_lit,
)
from monthwise.functions.names import (
    is_blank,
    name_key,
    piece_keys,
    selection_pieces,
    split_selection,
    token_key,
)

__all__ = [
    "MONTH_COLUMNS",
    "MONTH_HEADINGS_ES",
    "date_lit",
    "day_start",
    "first_of_month",
    "is_blank",
    "last_of_month",
    "month_end",
    "month_index",
    "month_start",
    "months_spanned",
    "name_key",
    "next_day_start",
    "piece_keys",
    "selection_pieces",
    "split_selection",
    "timestamp_ntz_lit",
    "token_key",
]
