"""Rebuild conversations from their event logs and format them for training.

A log has one row for each event of a message: ``message`` starts it, ``delta``
appends streamed text, ``edit`` replaces what there is, ``regenerate`` drops it to
start anew. Events are folded by message, so a long conversation is spread over
tasks until its text is put together. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that mark turns. In a text, each gets a backslash in front.
_CONTROL = r"</?s>|\[/?INST\]"
_START, _ASK, _ASKED, _ANSWERED = "<s>", "[INST] ", " [/INST]", " </s>"
_TURN = r"(?s)\[INST\] .*? \[/INST\]| .*? </s>"
#: Order of events with the same sequence number.
_ORDER = {"message": 0, "regenerate": 1, "edit": 2, "delta": 3}


def escape(text: Column) -> Column:
    """The text with its control strings made harmless; ``unescape`` gives it back."""
    return F.regexp_replace(text, f"({_CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\({_CONTROL})", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, message, seq, kind, role, text) to one row for each message.

    Messages keep the role that their last ``message`` event names. A null text is
    empty, a null sequence number comes first, and an event of another kind
    changes nothing. Deltas before any other event are kept.
    """
    rank = F.create_map(*[F.lit(x) for pair in _ORDER.items() for x in pair])[F.col("kind")]
    known = events.select(
        "conv_id", "message", "role", F.struct(F.col("seq"), rank.alias("rank")).alias("at"), F.coalesce("text", F.lit("")).alias("text")
    ).where(F.col("at")["rank"].isNotNull())
    folded = known.groupBy("conv_id", "message").agg(
        F.max_by("role", F.when(F.col("at")["rank"] == 0, F.col("at"))).alias("role"),
        F.max(F.when(F.col("at")["rank"] < 3, F.col("at"))).alias("since"),
        F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"),
    )
    current = F.filter("parts", lambda p: F.col("since").isNull() | (p["at"] >= F.col("since")))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(current, lambda p: p["text"]), "").alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``segments`` of (text, learn), whose texts make up the prompt.

    Only the segments to ``learn`` count for the loss: the assistant's texts. Any
    order of roles is kept. A null role is empty.
    """
    text = escape(F.coalesce("text", F.lit("")))
    role = F.coalesce("role", F.lit(""))

    def segment(value: Column, learn: bool) -> Column:
        return F.struct(value.alias("text"), F.lit(learn).alias("learn"))

    answer = F.array(segment(F.lit(" "), False), segment(text, True), segment(F.lit(_ANSWERED), False))
    ask = F.array(segment(F.concat(F.lit(_ASK), escape(role), F.lit("\n"), text, F.lit(_ASKED)), False))
    turns = messages.select("conv_id", F.struct("message", F.when(role == "assistant", answer).otherwise(ask).alias("turn")).alias("m"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("m"))
    start = F.array(segment(F.lit(_START), False))
    return whole.select("conv_id", F.concat(start, F.flatten(F.transform("m", lambda m: m["turn"]))).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole prompt."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted prompt."""

    def turn(t: Column) -> Column:
        asked = t.startswith(_ASK)
        body = F.substring(t, len(_ASK) + 1, F.length(t) - len(_ASK) - len(_ASKED))
        role = F.substring_index(body, "\n", 1)
        text = F.when(asked, F.substring(body, F.length(role) + 2, F.length(body))).otherwise(
            F.substring(t, 2, F.length(t) - 1 - len(_ANSWERED))
        )
        return F.struct(F.when(asked, unescape(role)).otherwise("assistant").alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)
