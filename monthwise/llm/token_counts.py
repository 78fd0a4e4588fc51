"""Token counts that are kept: a text is encoded once for each tokenizer, however often it returns.

The cache holds a Parquet table of content digests and counts for each tokenizer, named by a digest of its file,
so that another version starts afresh and never sees older counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.llm.common import add_columns, without

COUNTS = "digest binary, n_tokens long"

#: What sentencepiece writes for a space within its pieces; a text may use it for one as well.
SPACE_SIGN = "\u2581"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer's file."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def normalised(text: Column, tokenizer: str) -> Column:
    """A text as the tokenizer tells it apart from others: null is empty, and either sign for a space is one."""
    text = F.coalesce(text, F.lit(""))
    return F.translate(text, SPACE_SIGN, " ") if tokenizer.endswith(".model") else text


def load_counter(tokenizer: str) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to a column of their numbers of tokens, without begin, end or added special tokens."""
    if tokenizer.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer)
        return lambda texts: [[len(pieces.encode(text)) for text in texts]]
    import tokenizers

    known = tokenizers.Tokenizer.from_file(tokenizer)
    known.no_truncation()
    known.no_padding()
    return lambda texts: [[len(known.encode(text, add_special_tokens=False)) for text in texts]]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` of the whole `text` of each row; a null text is empty.

    `tokenizer` is a sentencepiece model (.model) or a file of the tokenizers library (.json), at the same path on
    every machine. `cache` is a folder that all of them share; it is made if absent.

    Texts that the cache lacks are encoded once each and appended to it before counts are read, so a run that dies
    loses only what it hadn't appended. Runs may share a cache: an entry written twice counts once. Equal texts
    meet within each task before they are shuffled, so one that fills a third of the table arrives as a row a task.

    All rows and columns are kept, repeated rows and null ids included; columns called `n_bytes` or `n_tokens`, in
    whatever case, are replaced. An empty table gives no rows.
    """
    spark, stored = docs.sparkSession, f"{cache}/{tokenizer_version(tokenizer)}"
    spark.createDataFrame([], COUNTS).write.mode("ignore").parquet(stored)
    content = normalised(F.col(text), tokenizer)
    digest = F.unhex(F.sha2(content.cast("binary"), 256)).alias("_digest")

    def counts() -> DataFrame:
        table = spark.read.schema(COUNTS).parquet(stored)
        return table.groupBy(F.col("digest").alias("_digest")).agg(F.min("n_tokens").alias("n_tokens"))

    distinct = docs.select(digest, content.alias("text")).dropDuplicates(["_digest"])
    missing = distinct.join(counts(), "_digest", "left").filter("n_tokens is null").select("_digest", "text")
    encoded = add_columns(missing, "text", [T.StructField("n_tokens", T.LongType())], lambda: load_counter(tokenizer))
    encoded.select(F.col("_digest").alias("digest"), "n_tokens").write.mode("append").parquet(stored)

    rows = without(docs, ["n_bytes", "n_tokens"])
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    return rows.select("*", n_bytes, digest).join(counts(), "_digest").drop("_digest")
