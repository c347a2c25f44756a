"""Disposals, analytic reversals, usage billing, merges, rejects and trade declarations, with values worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.operators import collection, contracts, orders, reports, stock


def test_reallocation_reverses_what_was_there(spark):
    lines = spark.createDataFrame([(1, 1, "C", "J", None, "6", Decimal(100), Decimal(0)), (2, 1, "C", "J", None, "6", Decimal(0), Decimal("0.33"))], "line_id long, move_id long, company string, journal string, date date, account string, debit decimal(20,2), credit decimal(20,2)")

    def shares(a, b):
        return spark.createDataFrame([("6", "dept", "A", a), ("6", "dept", "B", b)], "account string, axis string, analytic_account string, pct int")

    first, _ = reports.allocate_analytic(lines, shares(60, 40))
    more = reports.reallocate_analytic(lines.filter("line_id = 1"), shares(30, 70), first).select(first.columns)
    both = first.union(more)
    net = {(r[0], r[1]): r[2] for r in both.groupBy("line_id", "analytic_account").agg(F.sum(F.col("sign") * F.col("amount"))).collect()}
    assert net == {(1, "A"): 30, (1, "B"): 70, (2, "A"): Decimal("-0.20"), (2, "B"): Decimal("-0.13")} and both.count() == 8
    assert reports.reallocate_analytic(lines.filter("line_id = 1"), shares(30, 70), both).count() == 0


def test_usage_goes_to_the_line_started_last(spark):
    rng, day = random.Random(6), dt.date(2024, 1, 1)
    lines = [(i, i % 3, rng.choice([1, 1, 1, 2]), "p", day + dt.timedelta(rng.randrange(300)), rng.randrange(90)) for i in range(200)]
    lines = [(c, n, partner, p, start, None if days == 5 else start + dt.timedelta(days)) for c, n, partner, p, start, days in lines] + [(900, 1, None, "p", day, None)]
    usage = [(i, rng.choice([1, 1, 2, 3, None]), "p", day + dt.timedelta(rng.randrange(400)), Decimal(i)) for i in range(1500)]
    expected: dict = {}
    for _, partner, product, date, qty in usage:
        valid = [(start, c, n) for c, n, q, p, start, end in lines if q == partner and q is not None and start <= date and (end is None or date <= end)]
        where = max(valid)[1:] if valid else (None, None)
        total = expected.setdefault((*where, partner), [0, 0])
        total[0], total[1] = total[0] + qty, total[1] + 1
    found = contracts.bill_usage(
        spark.createDataFrame(usage, "usage_id long, partner_id long, product string, date date, qty decimal(20,4)"),
        spark.createDataFrame([x for x in lines if x[2] is not None], "contract_id long, line_id long, partner_id long, product string, start date, end date"),
    ).collect()
    assert {(r["contract_id"], r["line_id"], r["partner_id"]): [r["usage_qty"], r["usage_rows"]] for r in found} == expected
    assert all(r["matched"] == (r["contract_id"] is not None) for r in found)


def test_orders_to_merge(spark):
    rows = [(1, 1, "0.2", "30"), (1, 2, "0.1", "30"), (2, 1, "0.1", "30"), (2, 2, "0.2", "30"), (3, 1, "0.2", "30"), (4, 1, "0.2", "60")]
    table = spark.createDataFrame([(o, n, f"SO{o}", "sale", 7, "EUR", "C", "draft", "normal", Decimal(t), c, None, None) for o, n, t, c in rows], "order_id long, sequence int, order_number string, order_kind string, partner_id long, currency string, company string, status string, line_type string, tax_rate decimal(6,4), payment_condition string, header_discount_type string, header_discount decimal(20,2)")
    found = {r["order_id"]: (r["merged_order_id"], r["conflicts"], r["mergeable"]) for r in orders.merge_documents(table.union(table)).collect()}
    assert found == {1: (1, [], True), 2: (1, [], True), 3: (3, ["payment_condition"], False), 4: (3, ["payment_condition"], False)}


def test_rejects_count_against_their_customer(spark):
    """The statement lines are made up for this test."""
    day = dt.date(2024, 12, 1)
    statement = spark.createDataFrame([("f", 1, "INV1 ", day, "12"), ("f", 2, "INV2", day, "  "), ("f", 3, "", day, "12"), ("f", 4, "INV1", day, "01")], "file_name string, line_no int, reference string, operation_date date, reject_code string")
    lines = spark.createDataFrame([(5, "INV1"), (5, "INV1"), (6, "INV2"), (None, "INV1"), (7, "")], "partner_id long, origin string")
    rejects = collection.payment_rejects(statement, lines)
    assert [(r["partner_id"], r["score"]) for r in collection.payer_quality(rejects, "2025-01-01").collect()] == [(5, 20.0)]


def test_trade_is_declared_move_by_move(spark):
    rows = [(1, 1, "SUPPLIERS", "WH1", "kg", "1.5", "2.25"), (2, 1, "SUPPLIERS", "WH1", "kg", "1", "1"), (3, 2, "WH1", "CUSTOMERS", "hour", "2", "50"), (4, 3, "WH1", "WH2", "kg", "1", "1")]
    moves = spark.createDataFrame([(i, m, "realized", f, t, p, 1, dt.date(2024, 5, 2), Decimal(q), Decimal(u)) for i, m, f, t, p, q, u in rows], "line_id long, move_id long, status string, from_location string, to_location string, product string, partner_id long, date date, qty decimal(20,4), unit_price decimal(20,4)")
    products = spark.createDataFrame([("kg", "steel", "kg", "storable"), ("hour", "help", "h", "service")], "product string, category string, unit string, product_type string")
    partners = spark.createDataFrame([(1, " de")], "partner_id long, country string")
    found = sorted(tuple(r)[1:] for r in stock.trade_declaration(moves, partners, products).collect())
    assert found == [(1, "arrival", "goods", "steel", "DE", 4, 3, "11"), (2, "dispatch", "services", "help", "DE", 100, None, "21")]
