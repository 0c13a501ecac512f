"""Chat rendering with perspective rotation: each participant takes the assistant's seat once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 64


def _plain(text: Column) -> Column:
    """Text in which no mark can open or close a turn: a backslash parts its first two characters."""
    return F.replace(text, F.lit("<|im_"), F.lit("<\\|im_"))


def rotate(turns: DataFrame, fixed: tuple[str, ...] = ("system",), size: int = TURNS) -> DataFrame:
    """Render each dialogue once per participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``role`` names the speaker. Result:
    ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``rendered`` and ``trained``. The speaker's turns are
    written as the assistant's, those of others as a named user's. ``trained`` lists the character
    spans (start, end exclusive) of the speaker's own texts: the tokens a model learns from.

    - Part p holds turns p * ``size`` to (p + 1) * ``size`` - 1, so no dialogue is gathered whole. A part
      in which a speaker of ``fixed`` says nothing opens with that speaker's first turn, if it came before;
      ``n_turns`` counts it too. So each part has the system's instructions.
    - Chat marks inside texts and names are written ``<\\|im_``, so no text can pose as a turn. Line ends in
      names become blanks.
    - Speakers in ``fixed`` keep their role and take no seat. So does a null speaker, who is
      written as the user ``unknown``.
    - Equal turn numbers are ordered by speaker, then text. A turn that is repeated exactly is
      rendered once; a null text is empty, a null turn number comes first, in a part of its own.
    - Turns without ``conv_id`` form one dialogue. One without participants gives no row.
    """
    turns = turns.select("conv_id", "turn", "role", _plain(F.coalesce("text", F.lit(""))).alias("text"),
                         F.floor(F.col("turn") / size).alias("part"))
    spoken = F.col("role").isin(*fixed)
    openings = turns.where(spoken).groupBy("conv_id", "role").agg(F.min(F.struct("turn", "text", "part")).alias("first"))
    parts = turns.groupBy("conv_id", "part").agg(F.collect_set(F.when(spoken, F.col("role"))).alias("heard")).withColumnRenamed("conv_id", "part_conv")
    repeated = openings.join(parts, F.col("conv_id").eqNullSafe(F.col("part_conv")) & (F.col("part") > F.col("first.part"))
                             & ~F.array_contains("heard", F.col("role")))
    turns = turns.unionByName(repeated.select("conv_id", "first.turn", "role", "first.text", "part"))
    seats = (turns.where(F.col("role").isNotNull() & ~F.col("role").isin(*fixed))
             .select(F.col("conv_id").alias("seat_conv"), F.col("role").alias("speaker")).distinct())
    seated = turns.join(seats, F.col("conv_id").eqNullSafe(F.col("seat_conv")))
    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    head = (F.when(own, "assistant").when(F.col("role").isin(*fixed), F.col("role"))
            .otherwise(F.concat(F.lit("user name="), F.translate(_plain(F.coalesce("role", F.lit("unknown"))), "\r\n", "  "))))
    piece = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), "text", own.alias("own"),
                     F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("head"))
    parts = (seated.groupBy("conv_id", "speaker", "part")
             .agg(F.sort_array(F.collect_set(piece)).alias("pieces")))
    spans = """aggregate(pieces, struct(0 as at, cast(array() as array<struct<start: int, end: int>>) as spans),
        (s, p) -> struct(s.at + length(p.head) + length(p.text) + 11 as at,
            if(p.own, array_append(s.spans, struct(s.at + length(p.head) as start,
                s.at + length(p.head) + length(p.text) as end)), s.spans) as spans), s -> s.spans)"""
    return parts.select(
        "conv_id", "speaker", "part", F.size("pieces").cast("long").alias("n_turns"),
        F.expr("array_join(transform(pieces, p -> p.head || p.text || '<|im_end|>\\n'), '')").alias("rendered"),
        F.expr(spans).alias("trained"))
