"""Chat transcripts as training windows, with column functions only.

A turn is written as <|turn|>role<|text|>text<|end|>. Control strings inside a role or text
get a backslash after their first character, one more than they had, which undoes exactly.
Running token sums cut a conversation into windows between turns. Each window repeats the
opening system turn and a few turns before it, and only its own assistant texts are targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string, of this template and common others.
_REST = r"(?=\|[A-Za-z0-9_]*\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings in a text."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _REST, "$1")


def chat_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 2,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per window: conversation, window, text, own_from and targets.

    `budget` counts words and marks of a window's own turns; turns are never cut, so a window
    runs over by one turn at most. `history` turns before it are repeated, as is the system
    turn that opens the conversation. `own_from` is where the window's own turns begin, and
    `targets` holds (start, end) of each assistant text to learn, each once over all windows.
    Null roles and texts count as empty; turns of equal number go by role and text.
    """
    order = Window.partitionBy("conversation").orderBy("turn", "role", "body")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("body"),
    )
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = (
        rows.withColumn("head", head)
        .withColumn("written", escape(F.col("body")))
        .withColumn("piece", F.concat("head", "written", F.lit(END)))
        .withColumn("place", F.row_number().over(order))
        .withColumn("tokens", F.sum(F.regexp_count("body", F.lit(r"\w+|[^\w\s]")) + 3).over(so_far))
        .withColumn("until", F.sum(F.length("piece").cast("long")).over(so_far))
        .withColumn("cut", F.floor(F.col("tokens") / budget))
        .withColumn("opens", F.coalesce(F.col("cut") != F.lag("cut").over(order), F.lit(True)))
        .withColumn("window", F.sum(F.col("opens").cast("int")).over(so_far))
        .withColumn("system", F.first(F.when((F.col("place") == 1) & (F.col("role") == "system"), F.col("piece"))).over(so_far))
        .withColumn("later", F.array(*[F.lead("window", i).over(order) for i in range(1, history + 1)]) if history else F.array().cast("array<int>"))
    )
    shown = F.array_union(F.array("window"), F.filter("later", lambda w: w.isNotNull()))
    turn_row = F.struct(
        "place",
        (F.col("until") - F.length("piece")).alias("at"),
        (F.col("shown") == F.col("window")).alias("own"),
        (F.col("role") == "assistant").alias("target"),
        F.length("head").alias("head"),
        F.length("written").alias("size"),
        "piece",
    )
    windows = (
        rows.withColumn("shown", F.explode(shown))
        .groupBy("conversation", F.col("shown").alias("window"))
        .agg(
            F.sort_array(F.collect_list(turn_row)).alias("rows"),
            F.max(F.when((F.col("shown") == F.col("window")) & F.col("opens"), F.col("system"))).alias("system"),
        )
        .withColumn("before", F.when(F.col("rows")[0]["place"] > 1, F.coalesce("system", F.lit(""))).otherwise(F.lit("")))
        .withColumn("shift", F.length("before") - F.col("rows")[0]["at"])
        .withColumn("own", F.filter("rows", lambda r: r["own"]))
    )
    def start(r: Column) -> Column:
        return F.col("shift") + r["at"] + r["head"]

    return windows.select(
        F.col("conversation").alias(conversation),
        "window",
        F.concat("before", F.array_join(F.col("rows.piece"), "")).alias("text"),
        (F.col("shift") + F.col("own")[0]["at"]).cast("int").alias("own_from"),
        F.transform(
            F.filter("own", lambda r: r["target"]),
            lambda r: F.struct(start(r).cast("int").alias("start"), (start(r) + r["size"]).cast("int").alias("end")),
        ).alias("targets"),
    )


def read_turns(text: Column) -> Column:
    """The turns written in a text, as an array of (role, text)."""
    return F.transform(
        F.filter(F.split(text, r"<\|end\|>"), lambda t: t != ""),
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, F.lit(len(TURN) + 1), F.length(t)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(t, TEXT, -1)).alias("text"),
        ),
    )


def read_targets(text: Column, targets: Column) -> Column:
    """The texts under the loss mask, as an array."""
    return F.transform(targets, lambda s: unescape(F.substring(text, s["start"] + 1, s["end"] - s["start"])))
