"""First-in-first-out allocation as the overlap of cumulative intervals.

Supply and demand rows of one key are laid end to end in their own orders;
a (supply, demand) pair is allocated the length of the overlap of their
cumulative intervals.  For each demand row, the overlapping supply rows form
an index range found by two running counts over merged event streams, so
pairs come from an equi-join on (key, supply index), never from comparing
all rows of a key.  Every ordered step is skew-safe (``keyed_running``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import keyed_running


def _type_of(df: DataFrame, c: Column) -> str:
    return df.select(c.alias("_t")).schema["_t"].dataType.simpleString()


def overlap_allocation(
    supply: DataFrame,
    demand: DataFrame,
    keys: Sequence[str],
    supply_order: Sequence[Column],
    demand_order: Sequence[Column],
    supply_id: str,
    demand_id: str,
    supply_desc: bool = False,
) -> DataFrame:
    """Pairs ``(demand_id, supply_id, *keys, amount)`` of FIFO allocation.

    Both inputs carry ``keys``, their id column and a positive ``qty``; the
    order arguments are plain expressions, and ``supply_desc`` takes the
    supply in descending order (last in, first out).
    """
    keys = list(keys)
    # one skew-safe pass gives both sides their cumulative ends (side is part of the key);
    # each side sorts on its own columns, which are null (constant) on the other side
    s_cols = [f"_s{i}" for i in range(len(supply_order))]
    d_cols = [f"_d{i}" for i in range(len(demand_order))]
    ords = [F.col(c).desc() if supply_desc else F.col(c) for c in s_cols] + [F.col(c) for c in d_cols]

    def side(df: DataFrame, name: str, idc: str, order: Sequence[Column]) -> DataFrame:
        if name == "s":
            own, other, other_order, other_df = s_cols, d_cols, demand_order, demand
        else:
            own, other, other_order, other_df = d_cols, s_cols, supply_order, supply
        cols = [o.alias(c) for o, c in zip(order, own)]
        cols += [F.lit(None).cast(_type_of(other_df, o)).alias(c) for o, c in zip(other_order, other)]
        return df.select(*keys, F.lit(name).alias("_side"), F.col(idc).cast("string").alias("_id"), F.col("qty"), *cols)

    both = side(supply, "s", supply_id, supply_order).unionByName(side(demand, "d", demand_id, demand_order))
    cum = keyed_running(both, keys + ["_side"], ords, {"_end": "qty"}, row_number="_idx").withColumn("_start", F.col("_end") - F.col("qty"))
    s = cum.filter(F.col("_side") == "s").withColumn("_sid", F.col("_id"))
    d = cum.filter(F.col("_side") == "d").withColumn("_did", F.col("_id"))
    null_id = F.lit(None).cast("string")
    # stream a: supply rows ending at or before a demand row's start (supply first on ties);
    # stream b: supply rows starting before a demand row's end (demand first on ties).
    events = (
        s.select(*keys, F.lit("a").alias("_st"), F.col("_end").alias("_pos"), F.lit(0).alias("_tie"), F.lit(1).alias("_w"), null_id.alias("_dk"))
        .unionByName(d.select(*keys, F.lit("a").alias("_st"), F.col("_start").alias("_pos"), F.lit(1).alias("_tie"), F.lit(0).alias("_w"), F.col("_did").alias("_dk")))
        .unionByName(s.select(*keys, F.lit("b").alias("_st"), F.col("_start").alias("_pos"), F.lit(1).alias("_tie"), F.lit(1).alias("_w"), null_id.alias("_dk")))
        .unionByName(d.select(*keys, F.lit("b").alias("_st"), F.col("_end").alias("_pos"), F.lit(0).alias("_tie"), F.lit(0).alias("_w"), F.col("_did").alias("_dk")))
    )
    counted = keyed_running(events, keys + ["_st"], [F.col("_pos"), F.col("_tie")], {"_n": "_w"}).filter(F.col("_dk").isNotNull())
    bounds = counted.groupBy(*keys, "_dk").agg(
        F.max(F.when(F.col("_st") == "a", F.col("_n"))).alias("_ended"), F.max(F.when(F.col("_st") == "b", F.col("_n"))).alias("_started")
    )
    dd = d.withColumn("_dk", F.col("_did")).join(bounds, [*keys, "_dk"]).filter(F.col("_started") > F.col("_ended"))
    dd = dd.select(
        *keys, "_did", F.col("_start").alias("_ds"), F.col("_end").alias("_de"), F.explode(F.sequence(F.col("_ended") + 1, F.col("_started"))).alias("_idx")
    )
    ss = s.select(*keys, "_idx", "_sid", F.col("_start").alias("_ss"), F.col("_end").alias("_se"))
    cond = [F.col(f"d.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys] + [F.col("d._idx") == F.col("s._idx")]
    pairs = dd.alias("d").join(ss.alias("s"), cond)
    amount = F.least(F.col("d._de"), F.col("s._se")) - F.greatest(F.col("d._ds"), F.col("s._ss"))
    sid_type = dict(supply.dtypes)[supply_id]
    did_type = dict(demand.dtypes)[demand_id]
    return pairs.filter(amount > 0).select(
        F.col("d._did").cast(did_type).alias(demand_id), F.col("s._sid").cast(sid_type).alias(supply_id),
        *[F.col(f"d.{k}").alias(k) for k in keys], amount.alias("amount"),
    )
