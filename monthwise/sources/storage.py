"""Where jobs keep the tables they maintain: the cluster's shared checkpoint folder.

Jobs that write state (incremental count tables, streaming checkpoints and
their output tables) put it under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage that every executor reaches. It is
read from the running session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when none is configured."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared storage"
        )
    return folder.rstrip("/")


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The checkpoint folder, making a scratch one only for a local-mode session.

    A session running with a ``local`` master (one machine, as in tests and
    trials) that has no checkpoint folder gets a fresh temporary one. Any
    other session must name shared storage in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    if not (sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        if not sc.master.startswith("local"):
            return shared_folder(spark)
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthwise-checkpoints-"))
    return shared_folder(spark)


def new_job_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{ensure_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """`df` written once to a fresh job folder and read from there, so that later steps don't compute it again."""
    place = new_job_folder(df.sparkSession, prefix)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
