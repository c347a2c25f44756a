"""Lookup joins: currency conversion, rate overlaps, blocked partners, supplier offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY
from tessera.operators.intervals import find_overlaps, lookup_segment, resolve_segments

COMPANY_CURRENCY = "EUR"


def _norm_code(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def rate_segments(rates: DataFrame) -> DataFrame:
    """Non-overlapping rate segments per (from, to) pair: the latest valid_from wins, then the lowest rate."""
    norm = rates.select(
        _norm_code("from_currency").alias("from_c"),
        _norm_code("to_currency").alias("to_c"),
        "valid_from",
        "valid_to",
        "rate",
    )
    return resolve_segments(
        norm, ["from_c", "to_c"], "valid_from", "valid_to", [F.col("valid_from").desc(), F.col("rate").asc()], ["rate"]
    )


def rate_to_company(df: DataFrame, rates: DataFrame, currency: Column, at: Column, target: str = COMPANY_CURRENCY) -> DataFrame:
    """Add ``rate`` (6 places) and ``rate_reason`` for converting ``currency`` into ``target`` at date ``at``.

    The direct rate valid at the date is used, else 1 / the reverse rate
    (8 places).  A missing or zero rate gives a null rate and a reason.
    """
    seg = rate_segments(rates)
    cur = _norm_code(currency)
    direct = seg.filter(F.col("to_c") == target).select(F.col("from_c").alias("cur"), "seg_start", "seg_end", "rate")
    inverse = seg.filter(F.col("from_c") == target).select(F.col("to_c").alias("cur"), "seg_start", "seg_end", "rate")
    j = lookup_segment(df.withColumn("_cur", cur), direct, {"cur": F.col("_cur")}, at, "_d_")
    j = lookup_segment(j, inverse, {"cur": F.col("_cur")}, at, "_i_")
    d, i = F.col("_d_rate"), F.col("_i_rate")
    inv = F.round(F.lit(1).cast("decimal(10,0)") / F.when(i != 0, i), 8)
    rate = (
        F.when(F.col("_cur") == target, F.lit(1))
        .when(d.isNotNull(), F.when(d != 0, F.round(d, 6)))
        .when(i.isNotNull(), F.when(i != 0, F.round(inv, 6)))
    )
    reason = (
        F.when(F.col("_cur") == target, F.lit(None))
        .when(d.isNotNull(), F.when(d == 0, F.lit("zero rate")))
        .when(i.isNotNull(), F.when(i == 0, F.lit("zero rate")))
        .otherwise(F.lit("missing rate"))
    )
    return j.withColumn("rate", rate.cast("decimal(18,6)")).withColumn("rate_reason", reason.cast("string")).drop(
        "_cur", "_d_rate", "_i_rate"
    )


def convert_currency(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each foreign-currency line's amount in the company currency at the rate valid on its date."""
    sel = lines.filter(F.col("currency").isNotNull()).dropDuplicates(["line_id"]).select(
        "line_id", "currency", "currency_amount", "date"
    )
    j = rate_to_company(sel, rates, F.col("currency"), F.col("date"))
    amount = F.when(
        _norm_code("currency") == COMPANY_CURRENCY, F.col("currency_amount")
    ).otherwise(F.round(F.col("currency_amount") * F.col("rate"), 2))
    return j.select(
        "line_id",
        "currency",
        F.col("currency_amount").cast(MONEY).alias("currency_amount"),
        "rate",
        amount.cast(MONEY).alias("amount_eur"),
        F.col("rate_reason").alias("reason"),
    )


def rate_overlaps(rates: DataFrame) -> DataFrame:
    """Rate rows whose period is reversed or overlaps another row of the same currency pair."""
    keys = [_norm_code("from_currency"), _norm_code("to_currency")]
    out = find_overlaps(rates, keys, "valid_from", "valid_to")
    return out.select("from_currency", "to_currency", "valid_from", "valid_to", "rate", "reason")


def exclude_blocked(lines: DataFrame, partners: DataFrame, as_of: str) -> DataFrame:
    """Drop rows of partners blocked on ``as_of`` (``blocked_until`` on or after it)."""
    blocked = partners.filter(F.col("blocked_until") >= F.lit(as_of).cast("date")).select("partner_id")
    return lines.join(blocked, "partner_id", "left_anti")


def pick_supplier_offer(offers: DataFrame) -> DataFrame:
    """Per supplier and product, the latest dated offer; ties to the lowest minimum quantity, then price.

    Input columns: ``partner_id, product, order_date, min_qty, price`` plus
    tie-breakers ``order_id, sequence``.  The winner is a max_by over a struct
    aggregate, which combines partially on each executor (no window).
    """
    key = F.struct(
        F.col("order_date"),
        (-F.col("min_qty")).alias("a"),
        (-F.col("price")).alias("b"),
        (-F.col("order_id")).alias("c"),
        (-F.col("sequence")).alias("d"),
    )
    best = offers.groupBy("partner_id", "product").agg(
        F.max_by(F.struct("order_date", "min_qty", "price"), key).alias("w")
    )
    return best.select("partner_id", "product", "w.order_date", "w.min_qty", "w.price")
