"""Year-end adjustments, order deliveries, the cash forecast and the churn backtest, recomputed in plain Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tessera.operators import orders as O
from tessera.operators import treasury
from tessera.plans import closing
from tessera.plans.oracle import compare


@pytest.mark.parametrize("job, sql", [(closing.cash_forecast, closing.CASH_FORECAST_SQL)])
def test_against_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        ok, message = compare(job(spark, folder), sql, folder)
        assert ok, message


def test_open_orders_without_condition_or_rate(spark):
    columns = "order_id long, sequence int, order_kind string, company string, currency string, order_date date, status string, line_type string, payment_condition string, qty decimal(20,4), invoiced_qty decimal(20,4), price decimal(20,4), discount_type string, discount decimal(20,2), tax_rate decimal(6,4)"
    d = dt.date(2024, 5, 1)

    def line(order, seq, kind="sale", currency="EUR", condition=None, qty=10, invoiced=None, price=1, of="normal"):
        return (order, seq, kind, "C", currency, d, "confirmed", of, condition, Decimal(qty), invoiced and Decimal(invoiced), Decimal(price), "none", Decimal(0), Decimal("0.2"))

    lines = spark.createDataFrame([
        line(1, 1, condition=" ", invoiced=4), line(1, 2, condition="HALF "), line(1, 2, condition="HALF "), line(1, 3, of="title"),
        line(2, 1, "purchase", condition="GONE"), line(3, 1, currency="XXX"), line(4, 1, invoiced=10), line(5, 1, currency="USD"),
    ], columns)
    rates = spark.createDataFrame([("USD", "EUR", dt.date(2024, 1, 1), None, Decimal("0.5"))], "from_currency string, to_currency string, valid_from date, valid_to date, rate decimal(18,8)")
    conditions = spark.createDataFrame([("HALF", 1, Decimal(50), "net", 0, "days", None), ("HALF", 2, Decimal(50), "net", 1, "months", None)], "condition string, sequence int, percentage decimal(5,2), type string, n int, unit string, day int")
    waiting = O.open_orders(lines, rates)
    assert {r["order_id"]: (r["condition"], r["uninvoiced"], r["total"]) for r in waiting.collect()} == {
        1: ("HALF", Decimal("19.20"), Decimal("19.20")), 2: ("GONE", Decimal(12), Decimal(12)), 3: (None, Decimal(12), None), 5: (None, Decimal(12), Decimal(6)),
    }
    dues = treasury.order_dues(waiting.filter("total is not null"), conditions, "2024-12-31")
    ledger_lines = spark.createDataFrame([], "line_id long, date date, due_date date, status string, account string, company string, debit decimal(20,2), credit decimal(20,2), amount_remaining decimal(20,2)")
    accounts = spark.createDataFrame([("512000", "cash")], "account string, type string")
    found = treasury.cash_forecast(ledger_lines, accounts, dues, "2024-12-31").orderBy("week_start").collect()
    assert [(r["week_start"], r["receipts"], r["payments"], r["balance"]) for r in found] == [
        (dt.date(2024, 12, 30) + dt.timedelta(7 * i), *map(Decimal, x)) for i, x in enumerate([("15.6", 12, "3.6"), (0, 0, "3.6"), (0, 0, "3.6"), (0, 0, "3.6"), ("9.6", 0, "13.2")])
    ]
    assert treasury.cash_forecast(ledger_lines, accounts, dues.limit(0), "2024-12-31").count() == 0
