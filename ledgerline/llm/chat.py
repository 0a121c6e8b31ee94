"""Conversations as training text, formatted and read back with Spark expressions only.

A speaker's neighbouring turns share one header:

    <|turn:user|>first text<|more|>second text<|end|><|turn:assistant|>answer<|end|>

Control strings of this and other common chat templates that occur inside a text get a
backslash after their first character, and backslashes are doubled, so every text can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"([<\[])(?=\||/?s>|/?INST\])"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("|>"), F.lit("|\\>"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its segments (array of text and loss).

    The segments put together are the formatted conversation; those with `loss` are the
    texts to train on. Turns follow `turn`, then role and text where it ties or is null.
    Null roles and texts are empty; repeated rows are repeated turns; every row without a
    conv_id is a conversation of its own. Other columns are ignored.
    """
    nobodys = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.select("conv_id", nobodys.alias("nobodys"), turn.alias("said")).groupBy("conv_id", "nobodys").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def segments(item: Column, at: Column) -> Column:
        before, after = F.get("turns", at - 1)["role"], F.get("turns", at + 1)["role"]
        head = F.when(before.eqNullSafe(item["role"]), "").otherwise(F.concat(F.lit("<|turn:"), escape_role(item["role"]), F.lit("|>")))
        tail = F.when(after.eqNullSafe(item["role"]), "<|more|>").otherwise("<|end|>")
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(item["text"]).alias("text"), (item["role"] == TRAINED_ROLE).alias("loss")),
            F.struct(tail.alias("text"), F.lit(False).alias("loss")),
        )

    return ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    return F.array_join(F.col(segments)["text"], "")


def read_turns(text: str) -> Column:
    """The turns (role, text) of a formatted conversation."""
    runs = F.split(text, r"<\|end\|>")

    def run(item: Column) -> Column:
        role = unescape(F.regexp_extract(item, r"(?s)^<\|turn:(.*?)\|>", 1))
        texts = F.split(F.regexp_replace(item, r"(?s)^<\|turn:.*?\|>", ""), r"<\|more\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(runs, 1, F.size(runs) - 1), run))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reading them back gives.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (the texts to train on, put together), formatted_chars.
    """
    chats = format_chats(turns).withColumn("formatted", formatted()).withColumn("turns", read_turns("formatted"))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    chats = chats.withColumn("trained", F.array_join(trained, ""))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
