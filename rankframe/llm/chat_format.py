"""Conversations as training strings, built from turns with Spark expressions only.

Each block of adjacent turns of one role is written as

    <|im_start|>role<|im_sep|>text<|im_sep|>next text of the same role<|im_end|>

Control strings inside roles and texts are escaped with a word joiner (U+2060) after their
first character, so that no text can open or close a turn and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_JOINER = "\u2060"
#: Control strings of this and of other common chat templates, without their first character.
_CONTROL_TAILS = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>"


def escape(text: Column) -> Column:
    """``text`` with one more word joiner inside every control string."""
    return F.regexp_replace(text, rf"([<\[])({_JOINER}*)(?={_CONTROL_TAILS})", f"$1$2{_JOINER}")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[]{_JOINER}*){_JOINER}(?={_CONTROL_TAILS})", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training string per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, ``formatted`` and ``segments``: consecutive pieces of ``formatted``
    with ``loss``, true for the assistant's texts.

    Turns are ordered by ``turn``, then role and text; a null turn comes first.  A null role
    or text counts as empty, a repeated row is a turn of its own, and rows with a null
    ``conv_id`` form one conversation.  No rows give no conversations.
    """
    role = lambda t: F.coalesce(t["role"], F.lit(""))
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (role(F.get("turns", i)) != role(F.get("turns", i - 1))),
    )

    def block(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        return F.struct(
            role(F.get("turns", start)).alias("role"),
            F.transform(
                F.slice("turns", start + 1, end - start), lambda t: escape(F.coalesce(t["text"], F.lit("")))
            ).alias("texts"),
        )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(b: Column) -> Column:
        loss = b["role"] == "assistant"
        texts = F.flatten(
            F.transform(
                b["texts"],
                lambda t, i: F.array(
                    segment(F.when(i == 0, F.lit("")).otherwise(F.lit(SEP)), F.lit(False)), segment(t, loss)
                ),
            )
        )
        opening = F.concat(F.lit(START), escape(b["role"]), F.lit(SEP))
        return F.concat(
            F.array(segment(opening, F.lit(False))), texts, F.array(segment(F.lit(END), F.lit(False)))
        )

    return (
        ordered.withColumn("starts", starts)
        .withColumn("blocks", F.transform("starts", block))
        .select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted string holds, as an array of structs."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>|<\|im_end\|>", -1), lambda b: b != "")
    fields = F.transform(blocks, lambda b: F.split(b, r"<\|im_sep\|>", -1))
    return F.flatten(
        F.transform(
            fields,
            lambda f: F.transform(
                F.slice(f, 2, F.size(f) - 1),
                lambda text: F.struct(unescape(F.get(f, F.lit(0))).alias("role"), unescape(text).alias("text")),
            ),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from the formatted conversations.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask.  Comparing them with
    digests of the source rows shows that formatting lost and added nothing.
    """
    turn_text = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    loss_text = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
    )
    return (
        format_conversations(turns)
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text.alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(turn_text, 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2(F.col("loss"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
