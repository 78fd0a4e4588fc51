"""Jobs over a folder of tables; each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import bpe, chat, decontamination, html_text, near_vectors, pii, repeats, shingle_join, suffix_tree, token_counts, toxicity
from monthwise.llm.common import read_table
from monthwise.sources.storage import new_job_folder


def rank_file() -> str:
    """Rank file of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def sha256(value: Column) -> Column:
    """Lower-case hex digest of a string's UTF-8 bytes, or of bytes."""
    return F.sha2(value.cast("binary"), 256)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document's token ids and of the bytes they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, rank_file(), decoded="decoded").select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("tokens").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in each document; counts and digest are those of plain writing."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs).select("doc_id", "spans")
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, pii.KINDS),
        sha256(listed(plain)).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    text = html_text.extract_main_text(pages)
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted windows of each conversation say and teach."""
    windows = chat.chat_windows(turns)
    own = F.expr("substring(text, own_from + 1)")
    read = windows.select(
        "conv_id",
        "window",
        F.length("text").cast("long").alias("chars"),
        F.transform(chat.read_turns(own), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))).alias("turns"),
        F.array_join(chat.read_targets(F.col("text"), F.col("targets")), "").alias("learned"),
    )
    rows = F.sort_array(F.collect_list(F.struct("window", "turns", "learned")))
    read = read.groupBy("conv_id").agg(rows.alias("rows"), F.sum("chars").alias("formatted_chars"))
    learned = F.array_join(F.col("rows.learned"), "")
    return read.select(
        "conv_id",
        F.size(F.flatten("rows.turns")).cast("long").alias("n_turns"),
        sha256(F.array_join(F.flatten("rows.turns"), "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        sha256(learned).alias("loss_sha256"),
        "formatted_chars",
    )


def held_out(parts: int) -> Column:
    """Whether a document is kept from learning: the checksum of its id leaves 1."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model | None:
    """The toxicity model, learned from labelled documents that aren't held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out(3)).select(F.col("doc_id").alias("id"), "toxic")
    return toxicity.fit(read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder), score="score")
    return scored.select("doc_id", held_out(3).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that each document holds a passage of."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of each document by near-equal sets of three-word shingles."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    linked = shingle_join.link_documents(docs, width=3, percent=90)
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of each vector, among those of its label."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "embedding", "label")
    linked = near_vectors.link_vectors(rows)
    return linked.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of those that aren't held out."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", (~held_out(5)).alias("train"))
    scored = suffix_tree.score_texts(docs)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occurred before."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return repeats.remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Number of tokens of each document, and whether it exceeds a context of 4,096.

    `cache` keeps counts for later runs; by default it is a new folder under the session's checkpoint folder.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(docs, tokenizer, cache or new_job_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))
