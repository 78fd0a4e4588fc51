"""Shared pieces: table reading and Arrow-batched column functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text handed to a column function at once, so that memory follows this, not the row count.
SLICE_BYTES = 8_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder; the folder may be in any store that Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """`df` without the columns called so, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def unused(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` is called so."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def slices(batch: pa.RecordBatch, sizes: Sequence[int], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `most` bytes; a longer row stands alone."""
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def add_columns(
    df: DataFrame,
    source: str,
    fields: Sequence[T.StructField],
    make: Callable[[], Callable[[list], list[Sequence]]],
    most: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from the column `source` in Arrow batches.

    `make` runs once per task and returns a function from a list of values, of about `most`
    bytes together, to one sequence per new column. Columns of `df` that have a new column's name are replaced.
    """
    names = [f.name for f in fields]
    kept = without(df, [n for n in names if n.lower() != source.lower()])
    replaced = source.lower() in {n.lower() for n in names}
    passed = [f for f in kept.schema.fields if not (replaced and f.name.lower() == source.lower())]
    schema = T.StructType([*passed, *fields])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            at = next(i for i, n in enumerate(batch.schema.names) if n.lower() == source.lower())
            sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_pylist()
            for part in slices(batch, sizes, most):
                made = function(part.column(at).to_pylist())
                columns = [part.column(i) for i, f in enumerate(part.schema) if not (replaced and i == at)]
                columns += [
                    x if isinstance(x, pa.Array) else pa.array(x, types.field(len(passed) + i).type)
                    for i, x in enumerate(made)
                ]
                yield pa.RecordBatch.from_arrays(columns, names=types.names)

    return kept.mapInArrow(run, schema)
