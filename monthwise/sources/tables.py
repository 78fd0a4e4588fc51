"""Readers for the reporting tables, always with their declared column types.

Declaring the schema up front (instead of letting Spark infer it) keeps every
job stable when a file is rewritten with a slightly different physical type, and
lets Parquet column pruning and filter pushdown start from known columns.
Times are ``timestamp_ntz``: a stored time is a local wall-clock time and must
never be shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BLOCKS = T.StructType(
    [
        T.StructField("block_id", T.LongType()),
        T.StructField("block_name", T.StringType()),
        T.StructField("block_order", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
    ]
)

PROCEDURES = T.StructType(
    [
        T.StructField("procedure_id", T.LongType()),
        T.StructField("block_id", T.LongType()),
        T.StructField("procedure_name", T.StringType()),
        T.StructField("procedure_order", T.IntegerType()),
        T.StructField("enabled_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
    ]
)

FILINGS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("procedure_id", T.LongType()),
        T.StructField("occurred_at", T.TimestampNTZType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("active", T.BooleanType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("block_names", T.StringType()),
        T.StructField("procedure_names", T.StringType()),
    ]
)

SCHEMAS = {
    "catalog_blocks": BLOCKS,
    "catalog_procedures": PROCEDURES,
    "filings": FILINGS,
    "report_requests": REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the reporting tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_blocks")


def read_procedures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_procedures")


def read_filings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "filings")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_requests")


def stream_source_path(folder: str, name: str) -> str:
    """Path for a file stream over ``<folder>/<name>.parquet``.

    The file stream source needs a folder or a glob. A table stored as a single
    file is addressed with a one-character class (``[f]ilings.parquet``), a glob
    that matches exactly that file; a table stored as a folder is used as is.
    """
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_filings_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read filings as a stream of Parquet files, in the order they were stored."""
    reader = spark.readStream.schema(FILINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
