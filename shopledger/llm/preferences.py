"""Preference pairs from chosen and rejected conversations.

The longest common prefix of turns is rendered once, as the prompt.  The turns
after it become two completions, each with the character spans on which a
model is trained: what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.joins import join_measured, kept

#: A conversation of more turns continues in further rows.
TURNS_PER_ROW = 256


def _render(turns: Column) -> Column:
    """Text of sorted turns and the spans of the assistant's words with their end mark."""
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        head = F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))
        body = F.concat(turn["text"], F.lit("<|end|>"))
        begin = F.length(done["text"]) + F.length(head)
        span = F.struct(begin.alias("start"), (begin + F.length(body)).alias("stop"))
        return F.struct(F.concat(done["text"], head, body, F.lit("\n")).alias("text"),
                        F.when(turn["role"] == "assistant", F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, add)


def format_pairs(turns: DataFrame, key: str = "pair_id") -> DataFrame:
    """One row per pair: (key, part, prompt, chosen, chosen_spans, rejected, rejected_spans).

    ``turns`` has the columns key, side ('chosen' or 'rejected'), turn, role
    and text.  Spans are character offsets in their completion.  A pair of
    more than TURNS_PER_ROW turns continues in rows with part 1, 2, ..., whose
    texts follow on, so no row or task holds a conversation of unbounded size.

    Marks of the form ``<|`` in a text are broken up, so it can't end its own
    turn.  NULL text is empty and a NULL role is 'user'.  Of rows that repeat
    key, side and turn the smallest counts; rows without key or turn are left
    out.  If both sides are equal, all of it is prompt and the completions are
    empty.
    """
    content = F.struct(F.coalesce("role", F.lit("user")).alias("role"),
                       F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    rows = turns.where(F.col(key).isNotNull() & F.col("turn").isNotNull()) \
        .groupBy(F.col(key).alias("pair"), F.col("turn").alias("turn")).agg(
            F.min(F.when(F.col("side") == "chosen", content)).alias("chosen"),
            F.min(F.when(F.col("side") == "rejected", content)).alias("rejected"))
    rows = rows.where("chosen IS NOT NULL OR rejected IS NOT NULL")
    apart = kept(rows.where(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy("pair").agg(F.min("turn").alias("apart")))
    rows = join_measured(rows, apart, "pair", "left")
    common = F.col("apart").isNull() | (F.col("turn") < F.col("apart"))

    def part(where: Column, side: str) -> Column:
        turn = F.struct("turn", F.col(f"{side}.role").alias("role"), F.col(f"{side}.text").alias("text"))
        return _render(F.array_sort(F.collect_list(F.when(where & F.col(side).isNotNull(), turn))))

    out = rows.groupBy("pair", F.floor(F.col("turn") / TURNS_PER_ROW).alias("part")).agg(
        part(common, "chosen").alias("prompt"), part(~common, "chosen").alias("chosen"),
        part(~common, "rejected").alias("rejected"))
    return out.select(F.col("pair").alias(key), "part", F.col("prompt.text").alias("prompt"),
                      F.col("chosen.text").alias("chosen"), F.col("chosen.spans").alias("chosen_spans"),
                      F.col("rejected.text").alias("rejected"), F.col("rejected.spans").alias("rejected_spans"))
