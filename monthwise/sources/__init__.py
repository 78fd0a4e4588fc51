"""Table sources with declared schemas, for batch and streaming reads."""

from monthwise.sources.tables import (
    BLOCKS,
    FILINGS,
    PROCEDURES,
    REQUESTS,
    SCHEMAS,
    read_blocks,
    read_filings,
    read_filings_stream,
    read_procedures,
    read_requests,
    read_table,
    stream_source_path,
    table_path,
)

__all__ = [
    "BLOCKS",
    "FILINGS",
    "PROCEDURES",
    "REQUESTS",
    "SCHEMAS",
    "read_blocks",
    "read_filings",
    "read_filings_stream",
    "read_procedures",
    "read_requests",
    "read_table",
    "stream_source_path",
    "table_path",
]
