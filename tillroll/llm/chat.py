"""Chat formatting from event logs.

A log holds what happened to each message: streamed ``delta`` pieces, an
``edit`` that replaces the text so far, and a ``regenerate`` that discards it
before new pieces stream in.  The log is partitioned by conversation, sorted by
sequence number and folded into final messages, which are then rendered.

Rendered form of a message: ``<|im_start|>role``, a line feed, the text,
``<|im_end|>`` and a line feed.  Inside texts, ``<|`` gets a backslash between
its two characters (and ``<\\|`` one more), which ``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Makes control strings in a text harmless, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of an event log.

    ``events`` needs conv_id, seq, message, kind, role, text; other columns are
    ignored.  Events of equal seq apply by kind, then text.  An event repeated
    with the same seq, kind and text counts once.  Null text is empty, a null
    or unknown kind changes nothing, and a message without a role is from
    ``unknown``.  Messages appear in the order of their numbers."""
    log = events.select("conv_id", "message", "role", F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")).alias("event"))
    folded = F.aggregate(
        F.array_sort(F.collect_set("event")), F.lit(""),
        lambda text, e: F.when(e["kind"] == "delta", F.concat(text, e["text"]))
        .when(e["kind"] == "edit", e["text"]).when(e["kind"] == "regenerate", F.lit("")).otherwise(text))
    return (log.repartition("conv_id").groupBy("conv_id", "message")
            .agg(F.coalesce(F.min("role"), F.lit("unknown")).alias("role"), folded.alias("text")))


def render_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists (start, length) in code points of each assistant text
    inside ``formatted``, where a training loss applies.  White space in a role
    becomes ``_``.  A conversation's text is one value, so it must fit a row."""
    role = F.regexp_replace("role", r"\s", "_")
    turns = fold_messages(events).withColumn("body", escape(F.col("text"))).select(
        "conv_id", F.struct("message", role.alias("role"), "body",
                            F.concat(F.lit(START), role, F.lit("\n"), "body", F.lit(END + "\n")).alias("turn")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(done: Column, t: Column) -> Column:
        head = done["at"] + F.length(t["role"]) + len(START) + 1
        span = F.array(F.struct(head.alias("start"), F.length(t["body"]).alias("length")))
        return F.struct((done["at"] + F.length(t["turn"])).alias("at"),
                        F.when(t["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return grouped.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.aggregate("turns", nothing, place, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Reads (role, text) pairs back from a rendered conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda piece: piece != "")
    role = lambda piece: F.substring_index(piece, "\n", 1)
    body = lambda piece: piece.substr(F.length(role(piece)) + 2, F.length(piece) - F.length(role(piece)) - len(END) - 2)
    return F.transform(pieces, lambda piece: F.struct(role(piece).alias("role"), unescape(body(piece)).alias("text")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The original text under the loss mask: all assistant texts, joined without separators."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(formatted.substr(s["start"] + 1, s["length"]))), "")
