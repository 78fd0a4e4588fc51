"""Reading physical plans in tests."""

from __future__ import annotations

import contextlib
import io


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain('formatted')`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
