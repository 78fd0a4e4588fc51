"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last keep the columns of
`documents`. `run` writes each stage's result to the checkpoint folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import bpe, decontamination, jobs, pii, shingle_join, toxicity
from monthwise.llm.common import read_table, unused, without
from monthwise.sources.storage import new_job_folder

#: Documents that score this or more are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold; a null text is an empty one."""
    score = unused(docs, "toxicity")
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, folder), score=score)
    return scored.filter(F.col(score) < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group with near-equal five-word shingles.

    Rows are told apart by a stored number, as ids may be null or repeated; a null id comes last.
    """
    place, row = new_job_folder(spark, "numbered"), unused(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(place)
    numbered = spark.read.parquet(place)
    classes = shingle_join.link_documents(numbered.select(F.col(row).alias("id"), "text"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    kept = numbered.select(F.col(row).alias("id"), order.alias("order")).join(classes, "id").groupBy("component").agg(F.min("order").alias("first"))
    return numbered.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark; a null text holds none."""
    items = unused(docs, "items")
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"), found=items)
    return found.filter(F.size(items) == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with personal data replaced by its kind; n_chars follows the new text."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, in place of the text; a null text has none."""
    encoded = bpe.encode_texts(docs, jobs.rank_file())
    return without(encoded, ["text"]).withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs, place = read_table(spark, folder, "documents"), new_job_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{i}")
        docs = spark.read.parquet(f"{place}/{i}")
    return docs
