"""Preference pairs as one prompt and two completions.

A chosen and a rejected conversation usually begin alike.  Their longest common
run of opening turns is rendered once as the prompt; what follows in each is a
completion.  Only the assistant's words in a completion should be learnt, so each
completion comes with the character spans of these; all else is masked.

Defined cases: missing text is empty, a missing role is ``unknown``; turns with
the same number follow the order of role and text; conversations without a key
or without a partner form no pair; where both are equal the last turn stays out
of the prompt, so that both completions hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<turn:long,role:string,text:string>"


def conversations(turns: DataFrame, key: str) -> DataFrame:
    """One row per conversation with its turns in order."""
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


CLOSING = "<|end|>\n"


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSING))), "")


def learnt_spans(turns: Column, role: str) -> Column:
    """Where the words of ``role`` and the end of its turn stand in the rendered text."""

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_opening(turn))
        end = start + F.length(turn["text"]) + len(CLOSING)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id", role: str = "assistant") -> DataFrame:
    """One row per key found in both tables of turns (``key``, ``turn``, ``role``,
    ``text``): ``prompt_turns``, ``prompt``, and for each side the completion and
    the spans in it to learn."""
    sides = [conversations(turns, key).select(key, F.col("turns").alias(side)) for side, turns in (("chosen", chosen), ("rejected", rejected))]
    said = lambda turns: F.transform(turns, lambda t: F.struct(t["role"], t["text"]))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice(said("chosen"), 1, shorter), F.slice(said("rejected"), 1, shorter), lambda a, b: a == b)
    differs = F.array_position(same, F.lit(False)).cast("int")
    pairs = sides[0].join(sides[1], key).withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.when(F.size("chosen") == F.size("rejected"), shorter - 1).otherwise(shorter)))
    rest = lambda side: F.slice(F.col(side), F.col("prompt_turns") + 1, F.size(side))
    return pairs.select(
        key,
        "prompt_turns",
        render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        *[column for side in ("chosen", "rejected") for column in (render(rest(side)).alias(side), learnt_spans(rest(side), role).alias(f"{side}_spans"))],
    )
