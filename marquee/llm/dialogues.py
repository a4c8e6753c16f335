"""Training dialogues from every participant's point of view.

For each speaker of a conversation the whole dialogue is rendered once with that
speaker as the assistant and all others as users who carry their names. Only the
assistant's words are learned from, which the mask marks. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 16 << 20
PART_TURNS = 64


def rotate_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    narrator: str = "system",
    part_bytes: int = PART_BYTES,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render each conversation once per speaker, in the order of its turn numbers.

    Returns ``conv_id``, ``perspective`` (the speaker who is the assistant), ``part``,
    ``text`` and ``masks``: one ``(start, end)`` per turn of the assistant, the
    characters of ``text`` to learn from, its end marker included. A turn reads
    ``<|im_start|>assistant\\n...<|im_end|>\\n``; others are headed
    ``user name=...``, and the ``narrator`` (never a perspective) by its own name.

    A conversation comes out whole, as part 0. Only one of more than ``part_bytes`` bytes
    would not fit in one row and is cut at every ``part_turns`` turn numbers; each later
    part then begins with the narrator's first turn again. Exact copies
    of a turn are rendered once, different texts for one turn number in text order.
    A null speaker is the user ``unknown`` and no perspective; a null text is empty;
    rows without conversation or turn number are left out.
    """
    # Copies go first, so a turn delivered many times is one row in all that follows.
    said = (
        turns.select(
            F.col(conversation_column).alias("conv_id"),
            F.col(turn_column).cast("long").alias("turn"),
            F.col(speaker_column).alias("speaker"),
            F.coalesce(text_column, F.lit("")).alias("words"),
        )
        .where("conv_id is not null and turn is not null")
        .distinct()
    )
    speakers = (
        said.where(F.col("speaker") != narrator).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    )
    turn = F.struct("turn", "speaker", "words")
    large = (
        said.groupBy("conv_id")
        .agg(F.sum(F.octet_length("words")).alias("size"), F.min(F.when(F.col("speaker") == narrator, turn)).alias("opening"))
        .where(F.col("size") > part_bytes)
    )
    part_of = lambda number: F.floor(number / part_turns)
    part = F.when(F.col("size").isNull(), F.lit(0).cast("long")).otherwise(part_of(F.col("turn")))
    parts = (
        said.join(large, "conv_id", "left")
        .groupBy("conv_id", part.alias("part"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.first("opening").alias("opening"))
    )
    later = part_of(F.col("opening.turn")) < F.col("part")
    parts = parts.select("conv_id", "part", F.when(later, F.concat(F.array("opening"), "turns")).otherwise(F.col("turns")).alias("turns"))
    own = lambda t: t["speaker"].eqNullSafe(F.col("perspective"))
    head = lambda t: (
        F.when(own(t), F.lit("assistant"))
        .when(t["speaker"] == narrator, F.lit(narrator))
        .otherwise(F.concat(F.lit("user name="), F.coalesce(t["speaker"], F.lit("unknown"))))
    )
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit("<|im_start|>"), head(t), F.lit("\n")).alias("head"),
            F.concat(t["words"], F.lit("<|im_end|>")).alias("body"),
            own(t).alias("learn"),
        ),
    )
    # One pass over the turns adds up lengths and notes where the assistant's words lie.
    state = "struct<at: int, masks: array<struct<start: int, end: int>>>"
    masks = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("masks")).cast(state),
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["head"]) + F.length(p["body"]) + 1).alias("at"),
            F.when(
                p["learn"],
                F.concat(
                    seen["masks"],
                    F.array(
                        F.struct(
                            (seen["at"] + F.length(p["head"])).alias("start"),
                            (seen["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(seen["masks"])
            .alias("masks"),
        ).cast(state),
        lambda seen: seen["masks"],
    )
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return (
        parts.join(speakers, "conv_id")
        .withColumn("pieces", pieces)
        .select("conv_id", "perspective", "part", text.alias("text"), masks.alias("masks"))
    )
