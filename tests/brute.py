"""A row-by-row Python statement of the monthly history report, for tests only.

It walks every selected procedure and every month of the period, exactly as
the report is defined, with no Spark at all. Tests compare the Spark plans
with it on small tables.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _key(name, case_sensitive):
    if name is None:
        return None
    k = name.rstrip(" ")
    return k if case_sensitive else k.lower()


def _pieces(selection, case_sensitive):
    if selection is None or selection.strip(" ") == "":
        return None
    return {(p.strip(" ") if case_sensitive else p.strip(" ").lower()) for p in selection.split("|")}


def _last_day(day):
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def brute_report(blocks, procedures, filings, start=None, end=None, block_names=None,
                 procedure_names=None, case_sensitive=False):
    """Rows of the report as tuples, or the error code string."""
    active_tx = [f for f in filings if f[4] is True and f[2] is not None]
    if start is None and end is not None:
        return "start_missing"
    if start is not None and end is None:
        return "end_missing"
    if start is None and end is None:
        if not active_tx:
            return "no_active_history"
        start = min(f[2] for f in active_tx).date().replace(day=1)
        end = _last_day(max(f[2] for f in active_tx).date())
    if start > end:
        return "start_after_end"
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    counts = defaultdict(int)
    for f in active_tx:
        if lo <= f[2] < hi:
            counts[(f[1], f[2].year, f[2].month)] += 1
    block_by_id = {b[0]: b for b in blocks if b[3] is True}
    bsel = _pieces(block_names, case_sensitive)
    psel = _pieces(procedure_names, case_sensitive)
    months = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    groups = {}
    for p in procedures:
        pid, bid, pname, porder, enabled, active = p
        if active is not True or bid not in block_by_id:
            continue
        _, bname, border, _ = block_by_id[bid]
        if bsel is not None and _key(bname, case_sensitive) not in bsel:
            continue
        if psel is not None and _key(pname, case_sensitive) not in psel:
            continue
        for (yy, mm) in months:
            g = (border, _key(bname, case_sensitive), porder, _key(pname, case_sensitive), yy)
            row = groups.setdefault(g, {"bname": [], "pname": [], "cells": {}, "total": 0})
            row["bname"].append(bname)
            row["pname"].append(pname)
            n = counts.get((pid, yy, mm), 0)
            hidden = enabled is not None and _last_day(dt.date(yy, mm, 1)) < enabled
            cell = "ST" if hidden else str(n)
            row["total"] += 0 if hidden else n
            old = row["cells"].get(mm)
            row["cells"][mm] = cell if old is None or cell > old else old
    out = []
    for (border, _, porder, _, yy), row in groups.items():
        bn = [x for x in row["bname"] if x is not None]
        pn = [x for x in row["pname"] if x is not None]
        out.append((border, min(bn) if bn else None, porder, min(pn) if pn else None, yy,
                    *[row["cells"].get(i + 1) for i in range(12)], row["total"]))
    return out
