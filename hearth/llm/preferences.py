"""Preference pairs of conversations as a shared prompt and two completions with loss masks.

The longest run of turns that the chosen and the rejected conversation have in common is rendered
once, as the prompt; what follows in each is a completion.  A mask names the characters of a
completion that a model learns from: what the assistant says, with the mark that ends it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _turns(turns: DataFrame, name: str) -> DataFrame:
    """One row per pair with its turns in order; of rows that repeat a turn's number the smallest stays."""
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    single = turns.where("pair_id IS NOT NULL").groupBy("pair_id", "turn").agg(F.min(said).alias("said"))
    return single.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.struct("turn", "said"))).alias("turns")).select("pair_id", F.col("turns.said").alias(name))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _render), "")


def _render(turn: Column) -> Column:
    return F.concat(F.lit(START), turn.role, F.lit("\n"), turn.text, F.lit(END))


def _mask(turns: Column) -> Column:
    """[start, end) of what the assistant says in the rendered turns, in characters."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state.at + len(START) + F.length(turn.role) + 1
        end = start + F.length(turn.text) + len(END)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(turn.role == "assistant", F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    return F.aggregate(turns, begin, add, lambda state: state.spans)


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format pairs of conversations, given as turns: (pair_id, turn, role, text).

    Returns pair_id, prompt, chosen, rejected, chosen_mask and rejected_mask, a row for each pair that
    has turns on both sides.  If one conversation is the beginning of the other, or equals it, its
    completion is empty.  NULL roles and texts are empty; a NULL turn number comes first; other
    columns are ignored."""
    both = _turns(chosen, "better").join(_turns(rejected, "worse"), "pair_id")
    alike = F.transform(F.arrays_zip("better", "worse"), lambda x: x.better.eqNullSafe(x.worse))
    shared = F.coalesce(F.nullif(F.array_position(alike, False), F.lit(0)) - 1, F.size(alike)).cast("int")
    both = both.withColumn("shared", shared)
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.size(side))
    return both.select(
        "pair_id",
        _rendered(F.slice("better", F.lit(1), F.col("shared"))).alias("prompt"),
        _rendered(rest("better")).alias("chosen"),
        _rendered(rest("worse")).alias("rejected"),
        _mask(rest("better")).alias("chosen_mask"),
        _mask(rest("worse")).alias("rejected_mask"),
    )
