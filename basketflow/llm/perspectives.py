"""Render dialogues for chat training once from the side of every participant.

In each rendering one speaker is the assistant and all others are users with
their names; system turns stay as they are. Only what the chosen speaker says
is marked for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def rotate(turns: DataFrame, context_roles: tuple[str, ...] = ("system",)) -> DataFrame:
    """One row per turn and perspective, to be joined in the order of ``turn``.

    Takes ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``; other
    columns are ignored. Returns ``conv_id``, ``perspective`` (the speaker
    rendered as assistant), ``turn``, ``segment`` (header, text and end mark),
    ``mask_start`` and ``mask_length`` (the characters of the segment to train
    on, counted from 0; length 0 for other speakers). A null role speaks as
    ``unknown`` and a null text is empty; markup inside a text is taken apart
    so that it can't end a turn. Turns without a conversation id are one
    conversation; repeated rows are rendered each on their own; a dialogue of
    context turns alone has no perspective and gives no rows.

    Segments aren't gathered per dialogue, so a dialogue of any length is
    spread over many tasks.
    """
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.trim("role"), F.lit("unknown")).alias("speaker"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |").alias("body"),
    )
    context = F.col("speaker").isin(*context_roles)
    perspectives = said.where(~context).select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    name = F.regexp_replace("speaker", r"[\s<>|]+", "_")
    header = F.concat(
        F.lit(START),
        F.when(context, F.col("speaker")).when(own, F.lit("assistant")).otherwise(F.concat(F.lit("user name="), name)),
        F.lit("\n"),
    )
    return said.join(perspectives, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id",
        "perspective",
        "turn",
        F.concat(header, "body", F.lit(END + "\n")).alias("segment"),
        F.length(header).alias("mask_start"),
        F.when(own, F.length("body") + len(END)).otherwise(0).alias("mask_length"),
    )
