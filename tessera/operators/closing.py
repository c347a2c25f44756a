"""Adjusting entries at the end of a year, and the balances before and after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY
from tessera.operators.ledger import POSTED, distinct_lines, in_years

KINDS = ["depreciation", "accruals", "cut_off"]


def _entries(rows: DataFrame, kind: str, reference: Column, date: Column, debit: Column, credit: Column) -> DataFrame:
    """Each row's ``amount`` moved from the account ``credit`` to the account ``debit``, as two lines; a negative one goes the other way."""
    amount = F.col("amount")
    sides = F.array(F.struct(debit.alias("account"), amount.alias("signed")), F.struct(credit.alias("account"), (-amount).cast(MONEY).alias("signed")))
    lines = rows.select(F.lit(kind).alias("kind"), reference.alias("reference"), "company", date.alias("date"), F.inline(sides))
    signed = F.col("signed")
    return lines.select("kind", "reference", "company", "date", "account", F.greatest(signed, F.lit(0)).cast(MONEY).alias("debit"), F.greatest(-signed, F.lit(0)).cast(MONEY).alias("credit"))


def adjusting_entries(depreciation: DataFrame, accruals: DataFrame, cutoff: DataFrame, year: int) -> DataFrame:
    """Balanced entries, one for each kind and reference, from the depreciation, accrual and cut-off rows of the year.

    Accruals of sales are income still to be invoiced, those of purchases are
    charges still to be received.  Accruals without an amount are left out.
    """
    end, sale = F.lit(f"{year}-12-31").cast("date"), F.col("order_kind") == "sale"
    known = accruals.filter("amount is not null")
    return (
        _entries(depreciation, KINDS[0], F.concat_ws("/", "asset_id", "date"), F.col("date"), F.col("debit_account"), F.col("credit_account"))
        .union(_entries(known, KINDS[1], F.concat_ws("/", "order_id", "sequence"), end, F.when(sale, "418100").otherwise("601000"), F.when(sale, "701000").otherwise("408100")))
        .union(_entries(cutoff, KINDS[2], F.concat_ws("/", "company", "account"), end, F.col("cutoff_account"), F.col("account")))
    )


def reversing_entries(entries: DataFrame, year: int) -> DataFrame:
    """Accruals and cut-offs taken back on the first day of the next year."""
    first = F.lit(f"{year + 1}-01-01").cast("date")
    return entries.filter(F.col("kind").isin(KINDS[1:])).select("kind", "reference", "company", first.alias("date"), "account", F.col("credit").alias("debit"), F.col("debit").alias("credit"))


def adjusted_balances(ledgers: list[DataFrame], entries: DataFrame, year: int) -> DataFrame:
    """Balance of every company and account as booked in ``ledgers``, each kind of adjustment, and their sum."""
    signed = (F.col("debit") - F.col("credit")).alias("amount")
    parts = entries.select("company", "account", "kind", signed)
    for lines in ledgers:
        posted = distinct_lines(lines.filter(in_years("date", year) & F.col("status").isin(POSTED)))
        parts = parts.union(posted.select("company", "account", F.lit("booked"), signed))
    names = ["booked", *KINDS]
    sums = parts.groupBy("company", "account").agg(*[F.sum(F.when(F.col("kind") == k, F.col("amount")).otherwise(0)).cast(MONEY).alias(k) for k in names], F.sum("amount").cast(MONEY).alias("adjusted"))
    return sums.select("company", "account", *names, "adjusted")
