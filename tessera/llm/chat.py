"""Chat training texts from the view of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import keyed_running

PART_TURNS = 64  # turns in one output row; a longer conversation goes on in the next part
START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which no marker of the format can be read."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, speaker, part, text, masks, n_turns, n_own) from rows (conv_id, turn, role, text).

    Each conversation is rendered once for every participant: that speaker's
    turns are the assistant's, the others' come from users by name, and system
    turns stay what they are.  masks are the spans (start, length) of
    characters to learn from, which are the speaker's own words with their end
    marker.  A conversation of over ``PART_TURNS`` turns continues in part 1, 2
    and so on, so no row or task holds a whole long one.  Those parts open with
    the system turns of all parts before, since these still hold; n_turns does
    not count them again.

    Repeated rows count once.  Turns go by number, role and text, nulls first.
    A turn without a role is by the speaker ``unknown``; a null text is an
    empty turn; a conversation of system turns alone has no participant.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), "text").distinct()
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    placed = keyed_running(rows, ["conv_id"], order, row_number="at").withColumn("part", F.floor((F.col("at") - 1) / PART_TURNS).cast("int"))
    later = placed.filter("part > 0").select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part")).distinct()
    system = placed.filter("role = 'system'").join(later, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") < F.col("_part")))
    placed = placed.select("conv_id", "part", "at", "role", "text").union(system.select("conv_id", "_part", "at", "role", "text"))
    said = F.struct("at", "role", F.concat(_plain(F.col("text")), F.lit(END)).alias("said"))
    parts = placed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    speakers = rows.filter("role != 'system'").select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))

    def opening(t: Column) -> Column:
        name = F.concat(F.lit("user name="), _plain(t["role"]))
        return F.concat(F.lit(START), F.when(t["role"] == F.col("speaker"), F.lit("assistant")).when(t["role"] == "system", F.lit("system")).otherwise(name), F.lit("\n"))

    pieces = F.transform("turns", lambda t: F.struct(opening(t).alias("head"), t["said"].alias("said"), (t["role"] == F.col("speaker")).alias("own")))
    new = F.filter("turns", lambda t: t["at"] > F.col("part") * PART_TURNS)
    views = views.select("conv_id", "speaker", "part", pieces.alias("pieces"), F.size(new).alias("n_turns"))
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, length: int>>").alias("masks"))

    def add(state: Column, p: Column) -> Column:
        start = state["end"] + F.length(p["head"])
        mask = F.array(F.struct(start.alias("start"), F.length(p["said"]).alias("length")))
        return F.struct((start + F.length(p["said"]) + 1).alias("end"), F.when(p["own"], F.concat(state["masks"], mask)).otherwise(state["masks"]).alias("masks"))

    return views.select(
        "conv_id", "speaker", "part",
        F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["head"], p["said"], F.lit("\n")))).alias("text"),
        F.aggregate("pieces", nothing, add, lambda state: state["masks"]).alias("masks"),
        "n_turns",
        F.size(F.filter("pieces", lambda p: p["own"])).alias("n_own"),
    )
