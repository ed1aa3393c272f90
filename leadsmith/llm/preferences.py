"""Preference pairs as one prompt and two masked completions.

The turns that the chosen and the rejected conversation share at their start are
rendered once as the prompt. What follows is each side's completion, with the
spans of the assistant's words: only these count in the loss.

Turns are read in order of their number, then role and text where numbers are
missing or repeat. Null roles and texts are empty. Turns without a conversation's
id can't be told apart and are left out. A conversation that only one side has
gives no pair; equal conversations give two empty completions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
ASSISTANT = "assistant"


def conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, turns): each conversation's turns in order."""
    turn = F.struct(
        F.coalesce("turn", F.lit((1 << 63) - 1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = F.array_sort(F.collect_list(turn))
    return turns.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(head(t), t["text"], F.lit("\n"))), "")


def completion(turns: Column) -> Column:
    """The rendered text, and the spans (start, end) of the assistant's words in it."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.char_length(head(turn))
        end = begin + F.char_length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == ASSISTANT, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.struct(rendered(turns).alias("text"), F.aggregate(turns, start, add, lambda d: d["spans"]).alias("loss_spans"))


def format_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(id, shared_turns, prompt, chosen, rejected) from two tables of (id, turns)."""
    pairs = chosen.select("id", F.col("turns").alias("c")).join(rejected.select("id", F.col("turns").alias("r")), "id")
    equal = F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(equal, False)
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(F.least(F.size("c"), F.size("r"))).cast("int")
    pairs = pairs.withColumn("shared_turns", shared)

    def rest(side: str) -> Column:
        return completion(F.slice(side, F.col("shared_turns") + 1, F.size(side)))

    return pairs.select(
        "id",
        "shared_turns",
        rendered(F.slice("c", 1, F.col("shared_turns"))).alias("prompt"),
        rest("c").alias("chosen"),
        rest("r").alias("rejected"),
    )
