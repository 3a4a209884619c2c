"""Conversations as training examples: one for each reply, with all turns before it as context.

A turn reads ``<|start|>role<|message|>text<|end|>``.  Inside roles and texts a backslash is
doubled and put behind the first character of every control string, so that no text can open or
close a turn, and taking the backslashes away gives back the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
"""Strings that mark turns here or in other common templates."""


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Training examples of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (from 1), is_last, text, loss_start and loss_length: only that part of
    the text, one reply, is to be learned (in characters, from 1).  Turns behind the last reply are in a
    last example of their own, with all turns before them and nothing to learn.

    A null role or text is an empty one; turns of equal number are ordered by role and text.
    Conversations without id are one conversation.
    """
    part = F.struct(
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    marked = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE), escape(t["text"]), F.lit(END))
    talks = (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(part)).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: t["role"] == reply_role).alias("is_reply"), F.transform("turns", marked).alias("parts"))
    )
    ends = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda i: F.get("is_reply", i - 1) | (i == F.size("parts")))
    examples = talks.select("conv_id", "parts", "is_reply", F.posexplode(ends).alias("example", "end"))
    last = F.get("parts", F.col("end") - 1)
    length = F.when(F.get("is_reply", F.col("end") - 1), F.length(last) - F.instr(last, MESSAGE) + 1 - len(MESSAGE) - len(END)).otherwise(0)
    return examples.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        (F.col("end") == F.size("parts")).alias("is_last"),
        F.array_join(F.slice("parts", 1, F.col("end")), "").alias("text"),
        length.alias("loss_length"),
    ).select("conv_id", "example", "is_last", "text", (F.length("text") - len(END) - F.col("loss_length") + 1).alias("loss_start"), "loss_length")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of an example's text."""
    parts = F.split(text, r"<\|end\|>")
    body = lambda part: F.split(F.substr(part, F.lit(len(START) + 1)), r"<\|message\|>")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(unescape(F.get(body(p), F.lit(0))).alias("role"), unescape(F.get(body(p), F.lit(1))).alias("text")),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row for each conversation with digests of what its training examples hold.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256`` all
    that is to be learned; both are read back from the examples.
    """
    read = reply_examples(turns).select(
        "conv_id",
        "example",
        F.length("text").alias("chars"),
        unescape(F.substr("text", F.col("loss_start"), F.col("loss_length"))).alias("loss"),
        # Only the last example has all turns.
        F.when(F.col("is_last"), read_turns(F.col("text"))).alias("turns"),
    )
    read = read.withColumn("turns_sha256", F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256))
    loss = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda e: e["loss"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max(F.size("turns")).cast("bigint").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            loss.alias("loss"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
    )
