"""Hand-computed values on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tessera.operators import orders as O
from tessera.operators import receivables as R
from tessera.operators import stock as S

D = Decimal
ASSET_SCHEMA = (
    "asset_id bigint, method string, acquisition_date date, first_depreciation_date date, periods int, period_months int, "
    "prorata string, gross_value decimal(20,2), residual_value decimal(20,2), coefficient decimal(8,4)"
)


def _asset(spark, prorata):
    row = (1, "linear", dt.date(2020, 10, 5), dt.date(2020, 12, 31), 5, 12, prorata, D("500.00"), D("0.00"), None)
    return spark.createDataFrame([row], ASSET_SCHEMA)


def test_header_discount_spread(spark):
    schema = (
        "order_id bigint, sequence int, line_type string, qty decimal(20,4), price decimal(20,4), discount_type string, "
        "discount decimal(20,4), header_discount_type string, header_discount decimal(20,2)"
    )
    for kind, value, total in [("percent", "10", D("91.80")), ("fixed", "10", D("92.00"))]:
        rows = [(1, 1, "normal", D(1), D(80), "none", D(0), kind, D(value)), (1, 2, "normal", D(1), D(22), "none", D(0), kind, D(value))]
        out = O.spread_discount(spark.createDataFrame(rows, schema)).collect()
        assert sum(r["new_amount"] for r in out) == total


def test_payment_condition_due_dates(spark):
    rows = [("net", 30, "days", None), ("end_of_month_n_days", 30, "days", None), ("n_days_end_of_month", 30, "days", None), ("n_days_end_of_month_at", 30, "days", 10)]
    df = spark.createDataFrame(rows, "type string, n int, unit string, day int")
    due = O.due_date(F.lit(dt.date(2024, 1, 15)), F.col("type"), F.col("n"), F.col("unit"), F.col("day"))
    got = [r[0] for r in df.select(due).collect()]
    assert got == [dt.date(2024, 2, 14), dt.date(2024, 3, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 10)]


def test_installments_remainder_to_last(spark):
    df = spark.createDataFrame([(1, D("100.00"), dt.date(2024, 1, 31))], "order_id bigint, total decimal(20,2), start date")
    rows = sorted(O.installments(df, 3).collect(), key=lambda r: r["term"])
    assert [r["amount"] for r in rows] == [D("33.33"), D("33.33"), D("33.34")]
    assert [r["due_date"] for r in rows] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]


def test_fifo_allocation(spark):
    schema = "company string, account string, partner_id bigint, line_id bigint, date date, amount_remaining decimal(20,2)"
    rows = [
        ("C", "411000", 7, 1, dt.date(2024, 1, 1), D("100")),
        ("C", "411000", 7, 2, dt.date(2024, 1, 2), D("50")),
        ("C", "411000", 7, 3, dt.date(2024, 1, 3), D("-120")),
        ("C", "411000", 7, 4, dt.date(2024, 1, 4), D("-30")),
    ]
    got = sorted((r["debit_line_id"], r["credit_line_id"], r["amount"]) for r in R.allocate_fifo(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, 3, D("100.00")), (2, 3, D("20.00")), (2, 4, D("30.00"))]


def test_moving_average_cost(spark):
    schema = "line_id bigint, move_id bigint, product string, from_location string, to_location string, date date, status string, qty decimal(20,4), unit_price decimal(20,4)"
    rows = [
        (1, 1, "P", "SUPPLIERS", "WH1/STOCK", dt.date(2024, 1, 1), "realized", D(10), D(2)),
        (2, 2, "P", "SUPPLIERS", "WH1/STOCK", dt.date(2024, 1, 2), "realized", D(10), D(3)),
    ]
    got = sorted((r["line_id"], r["avg_after"]) for r in S.moving_average_cost(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, D("2.0000")), (2, D("2.5000"))]
