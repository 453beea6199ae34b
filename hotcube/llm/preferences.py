"""Formatting preference pairs: one prompt, two completions, and what to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Around the text of a turn: before it (with the role) and after it.
OPEN, CLOSE = "<|%s|>\n", "<|end|>\n"
#: The role whose turns a model learns to write.
LEARNED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.format_string(OPEN, turn["role"])


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(CLOSE))), "")


def _learned(turns: Column) -> Column:
    """Character spans (start, end) of the learned role's texts, each with its closing mark."""
    span = "struct<at: long, spans: array<struct<start: long, end: long>>>"

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"]) + F.lit(len(CLOSE))
        mine = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(done["spans"], mine)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans")).cast(span)

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(span), add)["spans"]


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of ``turns(pair_id, chosen, turn, role, text)``; ``chosen`` is false for the rejected side.

    Returns ``pair_id, prompt_turns, prompt, chosen, rejected, chosen_mask,
    rejected_mask``. The prompt holds the turns that both conversations begin
    with, compared by role and text; the completions hold the rest. A mask lists
    the character spans of its completion to train on.

    Turns go by number, then role and text; a row that is repeated exactly counts
    once. A NULL role is ``user``, a NULL text empty, a NULL ``chosen`` rejected; rows
    without a ``pair_id`` or turn number are left out. Equal conversations have
    empty completions, and a pair with one side has an empty prompt. Other columns
    are ignored. A conversation is one training record, so its turns meet in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = F.coalesce("chosen", F.lit(False))
    pairs = (
        turns.where("pair_id is not null and turn is not null")
        .groupBy("pair_id")
        .agg(
            F.array_sort(F.collect_set(F.when(side, turn))).alias("c"),
            F.array_sort(F.collect_set(F.when(~side, turn))).alias("r"),
        )
    )
    same = F.zip_with("c", "r", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first = F.array_position(same, False).cast("int")
    pairs = pairs.withColumn("k", F.when(first > 0, first - 1).otherwise(F.size("c")))
    rest = lambda c: F.slice(c, F.col("k") + 1, F.greatest(F.size(c) - F.col("k"), F.lit(0)))
    pairs = pairs.withColumn("c_rest", rest("c")).withColumn("r_rest", rest("r"))
    return pairs.select(
        "pair_id",
        F.col("k").alias("prompt_turns"),
        _rendered(F.slice("c", F.lit(1), F.col("k"))).alias("prompt"),
        _rendered(F.col("c_rest")).alias("chosen"),
        _rendered(F.col("r_rest")).alias("rejected"),
        _learned(F.col("c_rest")).alias("chosen_mask"),
        _learned(F.col("r_rest")).alias("rejected_mask"),
    )
