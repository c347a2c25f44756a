"""Ordered windows that stay parallel on hot keys.

``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one task,
and a window with no key at all puts the whole table there.  These helpers
range-partition by ``keys + order`` instead, so a key that holds a third of the
table is spread over many partitions.  The sorted, range-partitioned rows are
checkpointed (fixing the partition of every row), each partition totals its
keys, and a small offsets table - at most one row per key and partition -
carries the totals of earlier partitions.  The final window runs per
(partition, key), whose size is bounded by the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def keyed_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: dict[str, str | Column] | None = None,
    row_number: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Per key, running sums of ``values`` and/or a 1-based row number in ``order``.

    ``values`` maps an output column to the column it accumulates (current row
    included).  Null keys form their own group.  Rows tied in ``keys + order``
    are numbered in arbitrary order.
    """
    values = values or {}
    keys = list(keys)
    vals = {k: (F.col(v) if isinstance(v, str) else v) for k, v in values.items()}
    staged = df.select("*", *[c.alias(f"_v_{k}") for k, c in vals.items()])
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = staged.repartitionByRange(_partitions(df, partitions), *sort).sortWithinPartitions(*sort)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))
    )
    ranged = cut_lineage(ranged)

    per_part = ranged.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(f"_v_{k}").alias(f"_tot_{k}") for k in vals]
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_pid").alias("_opid"),
        *[F.col(k).alias(f"_ok_{k}") for k in keys],
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in vals],
    )
    cond = F.col("_pid") == F.col("_opid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_ok_{k}"))
    joined = ranged.join(offsets, cond, "inner")
    within = Window.partitionBy("_pid", *keys).orderBy("_pos")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for k in vals:
        out = out.withColumn(k, F.col(f"_off_{k}") + F.sum(f"_v_{k}").over(running))
    if row_number:
        out = out.withColumn(row_number, F.col("_off") + F.row_number().over(within))
    drop = ["_mid", "_pid", "_pos", "_opid", "_off"] + [f"_ok_{k}" for k in keys]
    drop += [f"_v_{k}" for k in vals] + [f"_off_{k}" for k in vals]
    return out.drop(*drop)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based position in the total order ``order``."""
    return keyed_running(df, [], order, row_number=name, partitions=partitions)


def global_running_sums(
    df: DataFrame,
    order: Sequence[Column],
    values: dict[str, str | Column],
    row_number: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Running sums of ``values`` over the whole table in ``order``."""
    return keyed_running(df, [], order, values=values, row_number=row_number, partitions=partitions)
