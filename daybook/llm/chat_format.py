"""Chat transcripts as single training strings, with a loss mask, and back.

A transcript looks like

    <|turn|>user<|text|>first<|more|>second<|end|><|turn|>assistant<|text|>reply<|end|>

Adjacent turns of one role share a block, with ``<|more|>`` between their
texts. Control strings inside roles and texts are escaped by a backslash after
the ``<``, which ``unescape`` takes away again, so a text can say anything and
no text can pose as a turn. Everything here is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.exprs import let

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``: each gets a backslash in between, as does one that has some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Take back ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _marked(turns: Column) -> Column:
    """Each turn's text with what stands before it: a separator inside a block, or the start of a new block."""

    def one(turn: Column, i: Column) -> Column:
        before = F.get(turns, i - 1)
        new = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        return F.struct(
            F.when((i > 0) & (before["role"] == turn["role"]), F.lit(MORE)).otherwise(new).alias("lead"),
            escape(turn["text"]).alias("text"),
            (turn["role"] == "assistant").alias("learnt"),
        )

    return F.transform(turns, one)


def _spans(parts: Column) -> Column:
    """Start and end, in characters of the transcript, of each text to learn."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<low: int, high: int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        low = state["at"] + F.length(part["lead"])
        high = low + F.length(part["text"])
        span = F.array(F.struct(low.alias("low"), high.alias("high")))
        return F.struct(
            high.alias("at"), F.when(part["learnt"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    return F.aggregate(parts, zero, step, lambda s: s["spans"])


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans`` over the assistant's texts.

    Turns are ordered by turn number, then role, then text; a null number comes
    first, null roles and texts count as empty. Equal rows are separate turns.
    Conversations with a null id form one. Other columns of ``turns`` are not
    read. An empty table gives an empty result.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    chats = turns.select(F.col(conv_col).alias("id"), turn.alias("t")).groupBy("id").agg(F.collect_list("t").alias("turns"))
    parts = chats.select("id", let(F.sort_array("turns"), _marked).alias("parts"))
    out = let(
        F.col("parts"),
        lambda p: F.struct(
            F.concat(F.array_join(F.transform(p, lambda x: F.concat(x["lead"], x["text"])), ""), F.lit(END)).alias("formatted"),
            _spans(p).alias("loss_spans"),
        ),
    )
    return parts.select("id", out.alias("out")).select(F.col("id").alias(conv_col), "out.formatted", "out.loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, as an array of structs of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != "")

    def block(text: Column) -> Column:
        role = unescape(F.substring_index(text, TEXT, 1))
        texts = F.split(F.regexp_replace(text, r"(?s)^.*?<\|text\|>|<\|end\|>\z", ""), r"<\|more\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, block))


def learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, s["low"] + 1, s["high"] - s["low"]))), ""
    )
