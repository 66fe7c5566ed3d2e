"""Formatting conversations as training text, with a mask of what to learn, so that nothing is lost.

A conversation becomes blocks, one for each run of turns of the same role:

    <|role|>user<|text|>first turn<|text|>second turn<|end|>

In roles and texts every ``<|`` gets a backslash in between, and ``<\\|`` one
more, so that no text can pass for a mark and ``turns_of`` gets every turn back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_chats(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str,
                 learn: str = "assistant") -> DataFrame:
    """``id`` and ``segments`` of every conversation; the segments' texts, joined, are the formatted text.

    A segment is ``{label, text}``; ``label`` says that a model should learn to
    write it, which holds for the texts of the role ``learn``, each a segment of
    its own.  Turns are ordered by ``turn_col``, null first, equal ones by role
    and text.  A null role or text is empty.  Rows whose id is null form one
    conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column, at: Column) -> Column:
        """The mark before a turn, its text, and the end mark if the next turn is another's."""
        begins = (at == 0) | (F.get("turns", at - 1)["role"] != turn["role"])
        ends = (at == F.size("turns") - 1) | (F.get("turns", at + 1)["role"] != turn["role"])
        mark = F.when(begins, F.concat(F.lit(ROLE), escaped(turn["role"]), F.lit(TEXT))).otherwise(TEXT)
        return F.array(F.struct(F.lit(False).alias("label"), mark.alias("text")),
                       F.struct((turn["role"] == learn).alias("label"), escaped(turn["text"]).alias("text")),
                       F.struct(F.lit(False).alias("label"), F.when(ends, END).otherwise("").alias("text")))

    parts = F.filter(F.flatten(F.transform("turns", segments)), lambda s: s["label"] | (s["text"] != ""))
    return chats.select("id", parts.alias("segments"))


def text_of(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """What the mask lets a model learn, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["label"]), lambda s: unescaped(s["text"])), "")


def turns_of(text: Column) -> Column:
    """The turns (``role``, ``text``) in a formatted text, in order."""
    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>", -1)
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.struct(
            unescaped(parts[0]).alias("role"), unescaped(part).alias("text")))

    blocks = F.split(text, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: turns(
        F.substr(b, F.lit(len(ROLE) + 1)))))
