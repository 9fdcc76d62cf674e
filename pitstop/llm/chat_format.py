"""Rendering of conversations as training text, with the spans to learn from.

Each turn becomes ``<s>[INST]role[/INST]text</s>``.  A turn is rendered as it
is, read back by the parser and compared with its source.  Where the result
differs, because the text holds control strings of the template, those are
escaped and the turn is rendered anew.  Rendered turns are therefore always
read back as they were, and texts without conflicts are never changed.

A null text or role counts as empty.  Turns are ordered by number, then role
and text; repeated rows are repeated turns.  A conversation with a null id is
one conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN_START, ROLE_END, TURN_END = "<s>[INST]", "[/INST]", "</s>"


def _escape(text: Column) -> Column:
    """Break up control strings; ``~`` marks what was changed."""
    text = F.replace(text, F.lit("~"), F.lit("~0"))
    text = F.regexp_replace(text, r"<(?=/?s>)", "~1")
    return F.regexp_replace(text, r"\[(?=/?INST\])", "~2")


def unescape(text: Column) -> Column:
    """Restore a text as it was before it was rendered."""
    text = F.replace(F.replace(text, F.lit("~2"), F.lit("[")), F.lit("~1"), F.lit("<"))
    return F.replace(text, F.lit("~0"), F.lit("~"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit(ROLE_END), text, F.lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """Read rendered text back: an array of structs ``role`` and ``text``."""
    pieces = F.split(formatted, TURN_END)

    def turn(piece: Column) -> Column:
        inner = F.substring(piece, len(TURN_START) + 1, 2**31 - 1)
        role = F.substring_index(inner, ROLE_END, 1)
        text = F.substring(inner, F.length(role) + len(ROLE_END) + 1, F.length(inner))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, id_column: str = "conv_id", learn_from: str = "assistant") -> DataFrame:
    """Return one row per conversation: ``id_column``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists start (from 0) and length, in characters of
    ``formatted``, of the texts of all turns whose role is ``learn_from``.
    """
    rows = turns.select(
        F.col(id_column).alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    as_is, escaped = _render(F.col("role"), F.col("text")), _render(_escape(F.col("role")), _escape(F.col("text")))
    identical = F.to_json(parse_turns(as_is)) == F.to_json(source)
    rows = rows.withColumn("rendered", F.when(identical, as_is).otherwise(escaped))
    in_order = Window.partitionBy("id").orderBy("turn", "role", "text")
    rows = rows.withColumn("end", F.sum(F.length("rendered")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    text_length = F.length("rendered") - F.instr("rendered", ROLE_END) + 1 - len(ROLE_END) - len(TURN_END)
    span = F.struct((F.col("end") - len(TURN_END) - text_length).alias("start"), text_length.cast("long").alias("length"))
    return rows.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("end", "rendered"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss_spans"),
    ).select(F.col("id").alias(id_column), F.array_join("turns.rendered", "").alias("formatted"), "loss_spans")


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, one after the other."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")
