"""Conversations as training text that can be read back turn by turn.

A turn is written as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
Every turn is parsed again as written. Where role or text holds a control string, or they do
not come back identical, the turn is written again in escaped form: a backslash goes into
each control string after its ``<``, and an escaped string gains one more, so that reading
takes exactly one away. So the only control strings left are those that delimit turns. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|newline|>"
_CONTROL = r"\\*\|(?:im_start|im_end|newline)\|>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, f"<({_CONTROL})", r"<\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\({_CONTROL})", "<$1")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def segments(formatted: Column) -> Column:
    """The turns of a formatted text as written, without their ends."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.slice(parts, 1, F.size(parts) - 1)


def parsed_turns(formatted: Column) -> Column:
    """Read a formatted text back: an array of ``role, text``."""
    def turn(segment: Column) -> Column:
        body = F.substring(segment, len(START) + 1, 2**31 - 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substring_index(F.substr(body, F.length(role) + 2), START, 1)
        return F.struct(_unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), _unescaped(text).alias("text"))

    return F.transform(segments(formatted), turn)


def loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.arrays_zip(segments(formatted).alias("segment"), loss_mask.alias("mask")), lambda x: _unescaped(
        F.substr(x["segment"], x["mask"]["start"] + 1, x["mask"]["length"]))), "")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    Takes ``conv_id, turn, role, text``, a row per turn; other columns are ignored. Returns
    ``conv_id, formatted, loss_mask``. The mask has an entry per turn: where the text to learn
    starts within the turn as written, and its length, 0 for roles other than
    ``trained_role``. Turns are in order of ``turn``, ties and repeated rows by role and text. A
    null role or text is empty, null turns come first, and rows without a conv_id form one
    conversation. An empty table gives no rows. A conversation is one value and must fit a row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _rendered(F.col("role"), F.col("text"))
    returns = (parsed_turns(plain) == F.array(F.struct("role", "text"))) & ~F.concat_ws("\n", "role", "text").rlike(f"<{_CONTROL}")
    safe = source.withColumn("returns", returns).select(
        "conv_id", "turn", (F.col("role") == trained_role).alias("trained"),
        F.when(F.col("returns"), F.col("role")).otherwise(F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit(BREAK))).alias("role"),
        F.when(F.col("returns"), F.col("text")).otherwise(_escaped(F.col("text"))).alias("text"))
    written = safe.select("conv_id", F.struct(
        "turn", _rendered(F.col("role"), F.col("text")).alias("segment"),
        F.struct((F.length("role") + len(START) + 1).alias("start"),
                 F.when(F.col("trained"), F.length("text")).otherwise(0).alias("length")).alias("mask")).alias("t"))
    return written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.array_join("t.segment", "").alias("formatted"), F.col("t.mask").alias("loss_mask"))


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what is read back: digests of all turns and of the text to learn."""
    back = format_conversations(turns).select(
        "conv_id", parsed_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("long").alias("formatted_chars"),
        loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
