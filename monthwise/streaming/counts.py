"""Monthly counts kept current from a stream of filings, late rows included.

The stream is aggregated by Structured Streaming into one running count per
procedure and month. There is no watermark on purpose: a row is never dropped
for arriving late, however late, and the state stays bounded anyway because
its keys are procedure-months (a function of the catalog and the calendar,
not of the number of rows).

Each micro-batch emits only the procedure-months it changed (update mode).
They are appended to a changelog table partitioned by ``batch_id``; the
partition of a batch is overwritten as a whole, so a batch that Spark replays
after a failure rewrites the same rows instead of adding them twice. With the
query's checkpoint, a restart resumes where the last committed batch ended:
no row is lost or counted twice. ``read_counts`` gives the current table: for
each key, the value of its latest batch. Every few batches the current counts
are written as a snapshot, so readers never scan more than one snapshot and
the changelog partitions written since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from monthwise.operators.counts import monthly_counts
from monthwise.operators.filters import active_rows

KEYS = ("procedure_id", "month_start")
CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("procedure_id", T.LongType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def running_counts(filings_stream: DataFrame) -> DataFrame:
    """The streaming aggregation: active, dated rows per procedure and month."""
    return monthly_counts(active_rows(filings_stream))


def write_changes(changes: DataFrame, batch_id: int, table: str) -> None:
    """Store one micro-batch's changed counts as the ``batch_id`` partition."""
    (
        changes.select(*KEYS, F.col("n").cast("bigint").alias("n"))
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table)
    )


SNAPSHOT_SCHEMA = T.StructType([*CHANGELOG_SCHEMA.fields[:3], T.StructField("through", T.LongType())])


def snapshot_folder(table: str) -> str:
    """Where compacted snapshots of a changelog table are kept (a sibling folder)."""
    return f"{table.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, table: str, upto: int | None) -> int | None:
    try:
        snaps = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_folder(table))
        if upto is not None:
            snaps = snaps.where(F.col("through") <= upto)
        return snaps.agg(F.max("through")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def read_changelog(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The changes stored up to batch ``upto`` (all when None), as ``latest_counts`` needs them.

    When a snapshot exists, its rows stand for every batch it covers (stamped
    with the last of them), and only later changelog partitions are read: the
    partition filter prunes the older ones, so reads stay bounded however many
    batches the stream has run.
    """
    log = spark.read.schema(CHANGELOG_SCHEMA).parquet(table)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    through = _latest_snapshot(spark, table, upto)
    if through is None:
        return log
    snap = (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .parquet(snapshot_folder(table))
        .where(F.col("through") == through)
        .select(*KEYS, "n", F.col("through").alias("batch_id"))
    )
    return snap.unionByName(log.where(F.col("batch_id") > through))


def compact(spark: SparkSession, table: str, through: int) -> None:
    """Write the counts as of batch ``through`` as one snapshot partition.

    Nothing is deleted; readers simply stop reading changelog partitions the
    snapshot covers. Rewriting the same snapshot (a replayed batch) is
    idempotent: its partition is overwritten as a whole.
    """
    current = latest_counts(read_changelog(spark, table, through))
    (
        current.withColumn("through", F.lit(through).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("through")
        .parquet(snapshot_folder(table))
    )


def latest_counts(changelog: DataFrame) -> DataFrame:
    """Current value per key: the count written by the key's latest batch."""
    return changelog.groupBy(*KEYS).agg(F.max_by("n", "batch_id").alias("n"))


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current monthly counts held by a changelog table."""
    return latest_counts(read_changelog(spark, table))


def start_monthly_counts(
    filings_stream: DataFrame,
    table: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    query_name: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start the streaming count into ``table``; ``checkpoint`` makes restarts exact.

    ``on_batch`` runs after each micro-batch has been stored (for example to
    refresh a report from the new counts). With ``available_now`` the query
    processes what has arrived and stops; otherwise it keeps running. Every
    ``compact_every`` batches the counts are compacted into a snapshot.
    """

    def store(changes: DataFrame, batch_id: int) -> None:
        write_changes(changes, batch_id, table)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(changes.sparkSession, table, batch_id)
        if on_batch is not None:
            on_batch(changes, batch_id)

    writer = (
        running_counts(filings_stream)
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
