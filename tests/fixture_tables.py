"""A small hand-made catalog and transaction table covering every cell rule.

All rows are invented for the tests. Block 3 is inactive, block 4 has no
procedures, procedure 12 is inactive, procedure 40 points to an unknown block,
and procedures 10 and 20 share the name 'License' in different blocks.
"""

from __future__ import annotations

import datetime as dt

from monthwise.sources.tables import BLOCKS, FILINGS, PROCEDURES

D = dt.date
T = dt.datetime

BLOCK_ROWS = [
    (1, "Permits", 1, True),
    (2, "Health", 2, True),
    (3, "Retired", 3, False),
    (4, "Empty", 4, True),
]

PROCEDURE_ROWS = [
    (10, 1, "License", 1, None, True),
    (11, 1, "Renewal", 2, D(2024, 2, 15), True),
    (12, 1, "Legacy", 3, None, False),
    (20, 2, "License", 1, D(2024, 1, 31), True),
    (21, 2, "Inspección", 2, D(2025, 1, 1), True),
    (30, 3, "Archive", 1, None, True),
    (40, 99, "Orphan", 1, None, True),
]

# (procedure_id, occurred_at, active); txn ids and recorded_at are added below.
TRANSACTION_ROWS = [
    (10, T(2023, 12, 5, 9), True),
    (10, T(2023, 12, 31, 23, 59, 59), True),
    (10, T(2024, 2, 29, 12), True),
    (10, T(2024, 2, 10, 8), False),
    (11, T(2024, 1, 20, 10), True),
    (11, T(2024, 2, 1, 0), True),
    (11, T(2024, 2, 20, 15, 30), True),
    (20, T(2024, 1, 31, 18), True),
    (20, T(2024, 3, 1, 0), True),
    (12, T(2023, 11, 15, 11), True),
    (30, T(2024, 1, 10, 10), True),
    (10, T(2024, 6, 1, 10), False),
    (10, None, True),
    (None, T(2024, 1, 5, 10), True),
    (10, T(2024, 1, 15, 10), None),
]


def filing_rows(rows=TRANSACTION_ROWS):
    out = []
    for i, (pid, occurred, active) in enumerate(rows):
        recorded = (occurred or T(2024, 1, 1)) + dt.timedelta(hours=1)
        out.append((1000 + i, pid, occurred, recorded, active))
    return out


def tables(spark, blocks=BLOCK_ROWS, procedures=PROCEDURE_ROWS, transactions=TRANSACTION_ROWS):
    return (
        spark.createDataFrame(blocks, BLOCKS),
        spark.createDataFrame(procedures, PROCEDURES),
        spark.createDataFrame(filing_rows(transactions), FILINGS),
    )
