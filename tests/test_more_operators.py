"""Newer operators on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tessera.operators import calendars as CAL
from tessera.operators import pricing as PR
from tessera.operators import reports as RP


RULES = "rule_id int, start date, frequency string, interval int, weekday int, nth int, count int, until date"


def test_recurrence_weekly_and_nth_weekday(spark):
    rows = [
        (1, dt.date(2024, 1, 1), "weekly", 2, None, None, 3, None),
        (2, dt.date(2024, 1, 1), "monthly_weekday", 1, 2, 3, None, dt.date(2024, 4, 30)),
        (3, dt.date(2024, 1, 31), "monthly", 1, None, None, 3, None),
    ]
    got = {}
    for r in CAL.expand_recurrence(spark.createDataFrame(rows, RULES)).collect():
        got.setdefault(r["rule_id"], []).append(r["date"])
    assert sorted(got[1]) == [dt.date(2024, 1, 1), dt.date(2024, 1, 15), dt.date(2024, 1, 29)]
    # third Tuesday of each month
    assert sorted(got[2]) == [dt.date(2024, 1, 16), dt.date(2024, 2, 20), dt.date(2024, 3, 19), dt.date(2024, 4, 16)]
    assert sorted(got[3]) == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]


def test_working_time_counts_half_days_and_holidays(spark):
    ranges = spark.createDataFrame([("E1", "p", dt.date(2024, 4, 29), dt.date(2024, 5, 5))], "employee_id string, planning string, start date, end date")
    planning = {"p": {1: (4.0, 4.0), 2: (4.0, 4.0), 3: (4.0, 0.0), 4: (4.0, 4.0), 5: (4.0, 4.0), 6: (0.0, 0.0), 7: (0.0, 0.0)}}
    row = CAL.working_time(ranges, planning, ["2024-05-01"]).first()
    # Monday, Tuesday, Thursday, Friday full days; Wednesday (half day) is a holiday
    assert (row["working_days"], row["hours"]) == (4.0, 32.0)


def test_unit_conversion_paths(spark):
    conv = spark.createDataFrame(
        [("box", "unit", 12.0, None, None), ("kg", "g", 0.0, None, None), ("unit", "hour", None, "P2", "qty * 0.5")],
        "from_unit string, to_unit string, coefficient double, product string, formula string",
    )
    rows = [("P1", Decimal(2), "box", "unit"), ("P1", Decimal(24), "unit", "box"), ("P1", Decimal(1), "kg", "g"), ("P2", Decimal(3), "unit", "hour"), ("P1", Decimal(3), "m", "kg")]
    df = spark.createDataFrame(rows, "product string, qty decimal(20,4), f string, t string")
    got = [(r["converted_qty"], r["reason"]) for r in PR.convert_units(df, conv, "qty", "f", "t").orderBy("product", "f", "t").collect()]
    assert got == [(Decimal("24.0000"), None), (None, "zero coefficient"), (None, "no conversion"), (Decimal("2.0000"), None), (Decimal("1.5000"), None)]


def test_price_list_prefers_product_rules_then_lowest_price(spark):
    lines = spark.createDataFrame(
        [(1, 7, "P", "C", 10.0, 100.0), (2, 7, "P", "C", 2.0, 100.0), (3, 7, "Q", "C", 6.0, 50.0)],
        "line int, partner_id bigint, product string, category string, qty double, base_price double",
    )
    partners = spark.createDataFrame([(7, "L")], "partner_id bigint, list string")
    lists = spark.createDataFrame([("L", 10.0)], "list string, general_discount double")
    rules = spark.createDataFrame(
        [("L", "P", None, 5.0, "discount_percent", 10.0), ("L", "P", None, 10.0, "replace", 85.0), ("L", None, "C", 5.0, "discount_fixed", 30.0)],
        "list string, product string, category string, min_qty double, kind string, amount double",
    )
    got = {r["line"]: r["list_price"] for r in PR.apply_price_list(lines, ["line"], partners, lists, rules).collect()}
    # line 1: product rules 90 and 85 -> 85, then 10% general discount; line 2: no rule applies; line 3: category rule
    assert got == {1: Decimal("76.5000"), 2: Decimal("90.0000"), 3: Decimal("18.0000")}


def test_generated_moves_balance(spark):
    inputs = spark.createDataFrame([("E1", "C", dt.date(2024, 1, 31), Decimal("1000.01"))], "entry_id string, company string, date date, amount decimal(20,2)")
    rows = RP.generate_moves(inputs, [("641000", "debit", 100.0), ("421000", "credit", 78.0), ("431000", "credit", 22.0)]).collect()
    assert sum(r["debit"] for r in rows) == sum(r["credit"] for r in rows) == Decimal("1000.01")


def test_mrp_rounds_to_multiples_and_repeats(spark):
    from tessera.operators import stock as S

    moves = spark.createDataFrame(
        [(1, 1, None, "P", "WH1/STOCK", "CUSTOMERS", dt.date(2025, 1, 10), "planned", Decimal(7), Decimal(1))],
        "line_id bigint, move_id bigint, order_id bigint, product string, from_location string, to_location string, date date, status string, qty decimal(20,4), unit_price decimal(20,4)",
    )
    orders = spark.createDataFrame(
        [], "order_id bigint, sequence int, order_kind string, status string, line_type string, product string, order_date date, qty decimal(20,4), delivered_qty decimal(20,4)"
    )
    products = spark.createDataFrame(
        [("P", "storable", Decimal(10), Decimal(5), Decimal(0), Decimal(4), 3)],
        "product string, product_type string, min_qty decimal(20,4), reorder_qty decimal(20,4), supplier_min_qty decimal(20,4), purchase_multiple decimal(20,4), lead_time_days int",
    )
    got = sorted((r["need_date"], r["order_date"], r["qty"]) for r in S.mrp_run(moves, orders, products, "2025-01-01").collect())
    # empty stock needs 10 -> 12 (multiple of 4); after the delivery of 7, stock 5 needs max(5, 5) -> 8
    assert got == [(dt.date(2025, 1, 1), dt.date(2025, 1, 1), Decimal("12.0000")), (dt.date(2025, 1, 10), dt.date(2025, 1, 7), Decimal("8.0000"))]
