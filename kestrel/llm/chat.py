"""Conversations as training text, checked by reading them back.

A turn is rendered as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break.  A small parser recovers the turns from rendered text.  Where it does not give
back exactly what went in, because a text holds control strings itself, the text is
escaped: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on, which the parser
undoes.  A turn that still differs then stops the job.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def rendered(role: Column, text: Column) -> Column:
    """A turn as text.  Roles are percent-encoded, which leaves plain names as they are."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END + "\n"))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of rendered text.

    A turn reaches from one start mark to the next; its role ends at the first line break
    and its text at the first end mark after it.
    """
    turns = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        rest = F.substr(part, F.length(role) + F.lit(2))
        return F.struct(F.url_decode(role).alias("role"),
                        unescaped(F.substring_index(rest, END, 1)).alias("text"))

    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans, the (start, length)
    in code points of every assistant text within ``formatted``, in order.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn, then role and text,
    nulls first; repeated rows are turns like any other, null roles and texts are empty, and the
    rows without a conv_id form one conversation.  A conversation is one row and has to
    fit into memory.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))

    def same(text: Column) -> Column:
        return parsed(rendered(F.col("role"), text)) == F.array(F.struct("role", "text"))

    body = F.when(same(F.col("text")), F.col("text")).otherwise(escaped(F.col("text")))
    checked = source.withColumn("body", body).withColumn("part", F.when(
        same(F.col("body")), rendered(F.col("role"), F.col("body"))).otherwise(
        F.raise_error(F.lit("a turn cannot be read back from its rendered text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = checked.select(
        "conv_id", "role", "part", F.length("body").alias("length"), F.row_number().over(order).alias("place"),
        (F.sum(F.length("part")).over(order.rowsBetween(Window.unboundedPreceding, 0))
         - F.length("body") - F.lit(len(END) + 1)).alias("start"))
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct("start", "length"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "part"))), lambda t: t["part"]), "")
        .alias("formatted"), F.array_sort(F.collect_list(span)).alias("loss_spans"))
