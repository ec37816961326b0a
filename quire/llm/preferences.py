"""Preference pairs for training: one prompt, and a chosen and a rejected completion.

Both conversations of a pair usually begin alike.  The longest common prefix of
turns is rendered once as the prompt; what follows it on each side becomes that
side's completion.  Only what the assistant says in a completion is to be
learned, so completions are lists of segments that say whether they count.

All steps are DataFrame expressions.  The prefix comes from a minimum over the
turns that differ, so long conversations are compared turn by turn, in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def _segments(turns: Column) -> Column:
    """Rendered turns as segments: a header that is never learned, then the content."""
    return F.flatten(
        F.transform(
            turns,
            lambda turn: F.array(
                F.struct(F.concat(F.lit("<|"), turn["role"], F.lit("|>\n")).alias("text"), F.lit(False).alias("learned")),
                F.struct(
                    F.concat(turn["text"], F.lit("<|end|>\n")).alias("text"),
                    (turn["role"] == LEARNED_ROLE).alias("learned"),
                ),
            ),
        )
    )


def rendered(segments: Column | str) -> Column:
    """The text of a list of segments."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def format_preferences(
    turns: DataFrame,
    pair_col: str = "pair_id",
    chosen_col: str = "is_chosen",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format pairs of conversations, given as one row for each turn of each side.

    Returns one row per pair: ``pair, n_common_turns, prompt`` and, as lists of
    ``struct<text, learned>``, ``chosen`` and ``rejected``.  A side that has
    nothing after the prefix, or is missing, has an empty completion.  NULL
    texts count as empty, NULL roles as ``user``; equal messages
    under one turn number count once, different ones all stay, by role and text; rows without a pair, side or turn number
    are left out.
    """
    side = F.struct(
        F.coalesce(F.col(role_col), F.lit("user")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    aligned = (
        turns.select(
            F.col(pair_col).alias("pair"), F.col(chosen_col).alias("is_chosen"), F.col(turn_col).alias("turn"), side.alias("said")
        )
        .where("pair IS NOT NULL AND is_chosen IS NOT NULL AND turn IS NOT NULL")
        .groupBy("pair", "turn")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("is_chosen"), F.col("said")))).alias("chosen"),
            F.array_sort(F.collect_set(F.when(~F.col("is_chosen"), F.col("said")))).alias("rejected"),
        )
    )
    differs = F.col("chosen") != F.col("rejected")
    spoken = lambda name: F.transform(name, lambda said: F.struct("turn", said["role"].alias("role"), said["text"].alias("text")))
    listed = aligned.groupBy("pair").agg(
        F.min(F.when(differs, F.col("turn"))).alias("split"),
        *[
            F.array_sort(F.flatten(F.collect_list(spoken(name)))).alias(name)
            for name in ("chosen", "rejected")
        ],
    )
    before = F.filter("chosen", lambda turn: F.col("split").isNull() | (turn["turn"] < F.col("split")))
    after = lambda name: F.filter(name, lambda turn: turn["turn"] >= F.col("split"))
    return listed.select(
        "pair",
        F.size(F.array_distinct(F.transform(before, lambda said: said["turn"]))).alias("n_common_turns"),
        rendered(_segments(before)).alias("prompt"),
        _segments(after("chosen")).alias("chosen"),
        _segments(after("rejected")).alias("rejected"),
    )
