"""Conversations as one training text each, with Spark expressions only.

A block opens with ``### role: `` and holds all neighbouring turns of that
role; each turn ends with ``</turn>``.  Inside roles and texts a backslash goes
before whatever could be read as markup, so texts come back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "### ", "</turn>"
MARKUP = r"[\\#]|(?<=<)/(?=turn>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARKUP, r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id, formatted and segments of every conversation.

    ``segments`` is the formatted text in parts, each marked with whether the
    loss counts there: on the texts of ``learned_role``, not on markup.

    Turns are sorted by turn, then role, then text; repeated rows are turns of
    their own.  Null roles and texts are empty ones, a null turn comes first.
    Roles and texts may have any length; no turns give no conversations.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", text("role").alias("role"), text("text").alias("text")).alias("row"))
    sorted_rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def segments(row: Column, i: Column) -> Column:
        # A turn after one of the same role goes on in its block.
        same = F.coalesce(F.get("rows", i - 1)["role"] == row["role"], F.lit(False))
        role = F.regexp_replace(escaped(row["role"]), ":", r"\\:")
        opening = F.when(same, "").otherwise(F.concat(F.when(i > 0, "\n").otherwise(""), F.lit(HEADER), role, F.lit(": ")))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(opening, F.lit(False)), part(escaped(row["text"]), row["role"] == learned_role), part(F.lit(END), F.lit(False)))

    parts = sorted_rows.select("conv_id", F.flatten(F.transform("rows", segments)).alias("segments"))
    return parts.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""

    def of_block(block: Column) -> Column:
        # The first colon without a backslash before it ends the role; pairs of a backslash and what it guards are hidden first.
        role = F.substr(block, F.lit(1), F.instr(F.regexp_replace(block, r"(?s)\\.", "__"), ":") - 1)
        texts = F.split(F.substr(block, F.length(role) + 3), END)
        return F.transform(F.slice(texts, 1, F.size(texts) - 1), lambda text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, HEADER)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), of_block))


def learned_text(segments: Column) -> Column:
    """All text that the loss counts on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def digests(formatted: DataFrame) -> DataFrame:
    """For every formatted conversation, read back from it: number of turns, digests and lengths of turns and learned text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
