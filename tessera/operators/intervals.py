"""Validity-interval lookups (rates, prices, tax lines valid from .. to).

Dimension rows may overlap.  ``resolve_segments`` turns them, per key, into
non-overlapping segments with a single winning row each; the fact table then
needs one equi-join on the key plus a range test with at most one match per
fact row, so no shuffle or per-row tie-breaking over the facts is needed.
The segments come from the dimension alone (at most twice its rows), which is
what makes broadcasting them safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resolve_segments(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    prefer: Sequence[Column],
    carry: Sequence[str],
) -> DataFrame:
    """Non-overlapping segments ``[seg_start, seg_end)`` with the preferred valid row.

    ``end`` is inclusive and null means open; rows whose end precedes their
    start are never valid.  ``prefer`` orders competing valid rows (first wins);
    ``carry`` names the columns kept from the winner.  ``seg_end`` is null for
    the last, open segment.
    """
    keys = list(keys)
    valid = rows.filter(F.col(end).isNull() | (F.col(end) >= F.col(start)))
    points = valid.select(*keys, F.col(start).alias("bp")).unionByName(
        valid.filter(F.col(end).isNotNull()).select(*keys, F.date_add(F.col(end), 1).alias("bp"))
    ).distinct()
    w = Window.partitionBy(*keys).orderBy("bp")
    segments = points.select(*keys, F.col("bp").alias("seg_start"), F.lead("bp").over(w).alias("seg_end"))
    s, v = segments.alias("s"), valid.alias("v")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"s.{k}") == F.col(f"v.{k}"))
    cond = cond & (F.col(f"v.{start}") <= F.col("s.seg_start")) & (
        F.col(f"v.{end}").isNull() | (F.col(f"v.{end}") >= F.col("s.seg_start"))
    )
    cand = s.join(v, cond).select(
        *[F.col(f"s.{k}").alias(k) for k in keys],
        "s.seg_start",
        "s.seg_end",
        *[F.col(f"v.{c}").alias(c) for c in dict.fromkeys(list(carry) + [start])],
    )
    pick = Window.partitionBy(*keys, "seg_start").orderBy(*prefer)
    return (
        cand.withColumn("_r", F.row_number().over(pick))
        .filter("_r = 1")
        .select(*keys, "seg_start", "seg_end", *carry)
    )


def lookup_segment(facts: DataFrame, segments: DataFrame, on: dict[str, Column], at: Column, prefix: str) -> DataFrame:
    """Left-join ``facts`` to the segment valid at ``at``; carried columns get ``prefix``.

    ``on`` maps each segment key to the fact expression it must equal.
    """
    seg = segments.select(
        *[F.col(c).alias(f"{prefix}{c}") for c in segments.columns]
    )
    cond = F.lit(True)
    for k, expr in on.items():
        cond = cond & (F.col(f"{prefix}{k}") == expr)
    cond = cond & (at >= F.col(f"{prefix}seg_start")) & (
        F.col(f"{prefix}seg_end").isNull() | (at < F.col(f"{prefix}seg_end"))
    )
    out = facts.join(F.broadcast(seg), cond, "left")
    return out.drop(*[f"{prefix}{k}" for k in on], f"{prefix}seg_start", f"{prefix}seg_end")


def find_overlaps(rows: DataFrame, keys: Sequence[Column], start: str, end: str) -> DataFrame:
    """Rows whose inclusive period is reversed or overlaps another row of the same key.

    Adds ``reason`` ('reversed' or 'overlaps').  In start order, a row
    overlaps an earlier one when the running maximum end before it reaches its
    start, and a later one when the next start is not after its end; null ends
    are open.  Repeated rows overlap each other.
    """
    far = F.lit("9999-12-31").cast("date")
    keyed = rows.withColumn("_rid", F.monotonically_increasing_id()).select(
        "*", *[k.alias(f"_k{i}") for i, k in enumerate(keys)]
    )
    kcols = [f"_k{i}" for i in range(len(keys))]
    reversed_ = F.col(end).isNotNull() & (F.col(end) < F.col(start))
    valid = keyed.filter(~reversed_)
    w = Window.partitionBy(*kcols).orderBy(F.col(start), F.col("_rid"))
    prev_end = F.max(F.coalesce(F.col(end), far)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(F.col(start)).over(w)
    flagged = valid.withColumn(
        "_ov",
        (prev_end.isNotNull() & (prev_end >= F.col(start)))
        | (next_start.isNotNull() & (next_start <= F.coalesce(F.col(end), far))),
    )
    over = flagged.filter("_ov").drop("_ov").withColumn("reason", F.lit("overlaps"))
    rev = keyed.filter(reversed_).withColumn("reason", F.lit("reversed"))
    return over.unionByName(rev).drop("_rid", *kcols)
