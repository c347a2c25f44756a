"""Contracts: periodic billing, usage billing and index revaluation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY
from tessera.operators.ledger import monthly_periods


def bill_contracts(lines: DataFrame, year: int, periods_per_year: int = 12) -> DataFrame:
    """Amount per contract line and monthly period: qty x annual price / 12 x the inclusive-day share.

    A fully covered period has share 1.  The year's periods are a literal
    array exploded per line, so no join is needed.
    """
    periods = monthly_periods([year])
    arr = F.array(*[F.struct(F.lit(c).alias("period"), F.lit(s).alias("p_start"), F.lit(e).alias("p_end")) for c, s, e in periods])
    ex = lines.select("*", F.inline(arr))
    lo, hi = F.greatest("start", "p_start"), F.least("end", "p_end")
    days = F.datediff(hi, lo) + 1
    pdays = F.datediff("p_end", "p_start") + 1
    ex = ex.withColumn("days", days).filter(F.col("days") > 0)
    share = F.when(F.col("days") == pdays, F.lit(1)).otherwise(F.col("days").cast("decimal(10,0)") / pdays.cast("decimal(10,0)"))
    amount = F.round(F.col("qty") * F.col("annual_price") / F.lit(periods_per_year) * share, 2)
    return ex.select(
        "contract_id", "line_id", "period", F.col("days").cast("int"), share.cast("decimal(12,10)").alias("share"), amount.cast(MONEY).alias("amount")
    )


def _in_force(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract line in force for each usage row; rows come sorted by partner, product and date, contract lines first.

    Lines that have started wait on a stack.  One that has ended can be taken
    off for good as soon as it is on top, so each is looked at once.
    """
    key, started = None, []
    for frame in frames:
        found = []
        for partner, product, date, end, contract, line, usage, qty in frame.itertuples(index=False):
            if (partner, product) != key:
                key, started = (partner, product), []
            if pd.isna(usage):
                started.append((end, contract, line))
                continue
            while started and not pd.isna(started[-1][0]) and started[-1][0] < date:
                started.pop()
            contract, line = started[-1][1:] if started else (None, None)
            found.append((contract, line, partner, product, qty))
        yield pd.DataFrame(found, columns=["contract_id", "line_id", "partner_id", "product", "qty"]).astype({"contract_id": "Int64", "line_id": "Int64", "partner_id": "Int64"})


def bill_usage(usage: DataFrame, lines: DataFrame) -> DataFrame:
    """Usage summed on the contract line in force (same partner and product, date within validity).

    With several lines in force the one started last wins.  Unmatched usage
    is returned per (partner, product) with ``matched`` false.  The work for a
    partner and product grows with its rows, however many lines it has.
    """
    columns = ["partner_id", "product", "date", "end", "contract_id", "line_id", "usage_id", "qty"]
    none = F.lit(None).cast("bigint")
    offers = lines.filter("start is not null").select("partner_id", "product", F.col("start").alias("date"), "end", F.col("contract_id").cast("bigint"), F.col("line_id").cast("bigint"), none.alias("usage_id"), F.lit(None).cast("decimal(20,4)").alias("qty"))
    used = usage.dropDuplicates(["usage_id"]).select("partner_id", "product", "date", F.lit(None).cast("date").alias("end"), none.alias("contract_id"), none.alias("line_id"), F.col("usage_id").cast("bigint"), F.col("qty").cast("decimal(20,4)"))
    order = ["partner_id", "product", "date", F.col("usage_id").isNotNull(), "contract_id", "line_id"]
    rows = offers.union(used).select(columns).repartition("partner_id", "product").sortWithinPartitions(*order)
    tagged = rows.mapInPandas(_in_force, "contract_id bigint, line_id bigint, partner_id bigint, product string, qty decimal(20,4)")
    agg = tagged.groupBy("contract_id", "line_id", "partner_id", "product").agg(F.sum("qty").alias("usage_qty"), F.count(F.lit(1)).alias("usage_rows"))
    return agg.withColumn("matched", F.col("contract_id").isNotNull())


def revalue_contracts(lines: DataFrame, index: DataFrame, on: str, formula: str = "price * next / initial") -> DataFrame:
    """New prices from an index formula over the initial, next and prior-year index values.

    ``index``: ``month`` (first day) and ``value``.  ``initial`` is the value
    of the contract's start month, ``next`` that of the revaluation month
    ``on`` and ``prior`` that of twelve months earlier; ``formula`` is a Spark
    SQL expression over them and ``price``.
    """
    m = dt.date.fromisoformat(on).replace(day=1)
    prior = dt.date(m.year - 1, m.month, 1)
    idx = index.select(F.col("month"), F.col("value"))
    base = lines.withColumn("_m", F.trunc("start", "month")).join(idx.withColumnRenamed("month", "_m").withColumnRenamed("value", "initial"), "_m", "left")
    vals = {r[0]: r[1] for r in idx.filter(F.col("month").isin(m, prior)).collect()}
    out = base.withColumn("next", F.lit(vals.get(m))).withColumn("prior", F.lit(vals.get(prior)))
    return out.select("contract_id", "line_id", F.col("price").alias("old_price"), F.round(F.expr(formula), 4).cast("decimal(20,4)").alias("new_price"), "initial", "next", "prior")
