"""Chat transcripts as one text per conversation, proved by reading them back.

A turn is written as ``<|turn ROLE|>TEXT<|end|>`` and a line break. Texts are
first written as they are. The written turn is read back with the same parser
that reads whole transcripts; where it does not return the source, the text
holds something that looks like a mark, and it is written again with a
backslash inside each such place. The parser takes those backslashes out, and
the finished transcript has to give back every turn, or the job fails.

All steps are Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.text import column

TURN, HEAD_END, END = "<|turn ", "|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """A backslash after each ``<`` or ``|`` that a mark or a backslash could follow."""
    return F.regexp_replace(text, r"([<|])(?=[\\|>])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<|])\\(?=[\\|>])", "$1")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(HEAD_END), text, F.lit(END))


def parsed(transcript: Column) -> Column:
    """The turns of a transcript as an array of (role, text)."""
    parts = F.split(transcript, r"<\|end\|>\n", -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    head = len(TURN)

    def turn(part: Column) -> Column:
        end = F.instr(part, HEAD_END)
        return F.struct(
            unescaped(F.substring(part, F.lit(head + 1), end - head - 1)).alias("role"),
            unescaped(F.substring(part, end + len(HEAD_END), F.length(part))).alias("text"),
        )

    return F.transform(turns, turn)


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = LEARNED_ROLE,
) -> DataFrame:
    """One row per conversation: ``conv_col``, ``n_turns``, ``transcript`` and ``loss_spans``.

    Turns are put in the order of ``turn_col``, those with equal numbers by
    role and text; repeated rows are turns of their own. Null roles and texts
    count as empty. Rows with a null id form one conversation. ``loss_spans``
    lists where the texts of ``learned_role`` stand in the transcript, as
    (start, chars) in code points from 0. Other columns are ignored. A
    conversation has to fit into one string.
    """
    role = F.coalesce(column(role_col), F.lit(""))
    text = F.coalesce(column(text_col), F.lit(""))
    rows = turns.select(
        column(conv_col).alias("conv"), column(turn_col).alias("turn"), role.alias("role"), text.alias("text")
    )
    source = F.array(F.struct("role", "text"))
    written = (
        rows.withColumn("safe_role", escaped(F.col("role")))
        .withColumn("plain_holds", parsed(rendered(F.col("safe_role"), F.col("text"))) == source)
        .withColumn("safe_text", F.when(F.col("plain_holds"), F.col("text")).otherwise(escaped(F.col("text"))))
        .withColumn("piece", rendered(F.col("safe_role"), F.col("safe_text")))
    )
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    head = F.length("safe_role") + len(TURN) + len(HEAD_END)
    placed = (
        written.withColumn("place", F.row_number().over(in_order))
        .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + head)
    )
    span = F.struct("place", F.col("start").cast("long").alias("start"), F.length("safe_text").cast("long").alias("chars"))
    whole = placed.groupBy("conv").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("place", "piece", "role", "text"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("spans"),
    )
    transcript = F.array_join("turns.piece", "")
    back = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return whole.withColumn("transcript", transcript).select(
        F.col("conv").alias(conv_col),
        "n_turns",
        F.when(parsed(F.col("transcript")) == back, F.col("transcript"))
        .otherwise(F.raise_error(F.lit("a transcript does not give back its turns"))).alias("transcript"),
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["chars"].alias("chars"))).alias("loss_spans"),
    )


def text_under_mask(transcript: Column, spans: Column) -> Column:
    """The texts that ``spans`` mark in a transcript, without their escapes, joined."""
    return F.array_join(
        F.transform(spans, lambda s: unescaped(F.substring(transcript, s["start"].cast("int") + 1, s["chars"].cast("int")))), ""
    )
