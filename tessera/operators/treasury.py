"""Cash forecast: what open items and open orders will bring to and take from the bank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY
from tessera.operators.ledger import POSTED, distinct_lines, with_accounts
from tessera.operators.orders import invoice_terms
from tessera.session import cut_lineage


def _week(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def order_dues(orders: DataFrame, conditions: DataFrame, as_of: str) -> DataFrame:
    """(company, order_kind, due_date, amount): open orders by their payment terms, as if invoiced on ``as_of``.

    An order whose condition is unknown is due that day.  ``orders`` has order_id, company, order_kind, condition and total.
    """
    day = F.lit(as_of).cast("date")
    invoices = orders.withColumn("invoice_date", day)
    known = F.broadcast(conditions.select(F.trim("condition").alias("condition")).distinct())
    terms = invoice_terms(invoices.select("order_id", "total", "invoice_date", "condition"), conditions)
    terms = terms.join(orders.select("order_id", "company", "order_kind"), "order_id").select("company", "order_kind", "due_date", "amount")
    return terms.union(invoices.join(known, "condition", "left_anti").select("company", "order_kind", "invoice_date", "total"))


def cash_forecast(lines: DataFrame, accounts: DataFrame, dues: DataFrame, as_of: str) -> DataFrame:
    """Receipts, payments and the bank balance at the end of every week, per company.

    The weeks run from that of ``as_of``, which takes all that was due before,
    to the last one in which any company has an amount.  ``dues`` come from
    ``order_dues``.  Everything is summed per company and week before the weeks
    without amounts are filled in, so the running balance sees few rows.
    """
    day, zero = F.lit(as_of).cast("date"), F.lit(0).cast(MONEY)
    dim = accounts.filter(F.col("type").isin("cash", "receivable", "payable"))
    posted = distinct_lines(lines.filter((F.col("date") <= day) & F.col("status").isin(POSTED)))
    items = with_accounts(posted, dim, ["type"]).filter("type is not null")
    left = F.col("amount_remaining")
    items = items.select(
        "company", F.when(F.col("type") == "cash", day).otherwise(F.coalesce("due_date", "date")).alias("due"),
        F.when(F.col("type") == "cash", F.col("debit") - F.col("credit")).otherwise(zero).alias("opening"),
        F.when(F.col("type") == "receivable", left).otherwise(zero).alias("receipts"), F.when(F.col("type") == "payable", -left).otherwise(zero).alias("payments"),
    )
    sale = F.col("order_kind") == "sale"
    orders = dues.select("company", "due_date", zero, F.when(sale, F.col("amount")).otherwise(zero), F.when(sale, zero).otherwise(F.col("amount")))
    week = F.greatest(_week(F.col("due")), _week(day)).alias("week_start")
    amounts = ["opening", "receipts", "payments"]
    sums = cut_lineage(items.union(orders).groupBy("company", week).agg(*[F.sum(c).alias(c) for c in amounts]))
    last = sums.filter("receipts != 0 or payments != 0").agg(F.max("week_start")).first()[0]
    weeks = F.sequence(_week(day), F.coalesce(F.lit(last).cast("date"), _week(day)), F.expr("interval 7 days"))
    filled = sums.select("company").distinct().select("company", F.explode(weeks).alias("week_start")).join(sums, ["company", "week_start"], "left").fillna(0, amounts)
    so_far = F.sum(F.col("opening") + F.col("receipts") - F.col("payments")).over(Window.partitionBy("company").orderBy("week_start"))
    return filled.select("company", "week_start", F.col("receipts").cast(MONEY).alias("receipts"), F.col("payments").cast(MONEY).alias("payments"), so_far.cast(MONEY).alias("balance"))
