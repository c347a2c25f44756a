"""Running averages, planning, pricing grids, hierarchies, bank matching and exact ratios against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from tessera.functions.decimals import ratio
from tessera.operators import ledger, orders, pricing, stock
from tessera.operators.costing import running_average

DAY = dt.date(2024, 1, 1)


def _half_up(x: Fraction, places: int) -> Decimal:
    scaled = abs(x) * 10**places
    units = int(scaled) + (scaled - int(scaled) >= Fraction(1, 2))
    return Decimal(units if x >= 0 else -units).scaleb(-places)


def _table(spark, rows, schema):
    """Rows whose decimals are given as whole numbers."""
    decimals = ["decimal" in column for column in schema.split(", ")]
    return spark.createDataFrame([tuple(Decimal(v) if d else v for v, d in zip(row, decimals)) for row in rows], schema)


def test_average_of_a_product_spread_over_partitions(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for product, n in (("a", 3), ("hot", 4000), ("z", 40), (None, 3)):
        qty, avg = Decimal(0), Decimal(0)
        for i in range(n):
            receipt = i % 3 == 0 or rng.random() < 0.2
            change = Decimal(rng.randint(0, 500)).scaleb(-1) * (1 if receipt else -1)
            price = Decimal(rng.randint(0, 99999)).scaleb(-4) if receipt else None
            new = qty + change
            if receipt and new:
                avg = _half_up((Fraction(avg) * Fraction(qty) + Fraction(price) * Fraction(change)) / Fraction(new), 4)
            qty = new
            rows.append((product, len(rows), DAY + dt.timedelta(days=i // 7), change, price))
            expected.append((len(expected), qty, avg))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "product string, line_id long, date date, delta decimal(20,4), price decimal(20,4)")
    found = running_average(table)
    assert found.rdd.getNumPartitions() > 3
    assert sorted((r["line_id"], r["qty_after"], r["avg_after"]) for r in found.collect()) == expected


def test_average_when_a_partition_alone_would_sell_what_it_never_had(spark):
    rows, expected, qty, avg = [], [], Decimal(0), Decimal(0)
    for i in range(3200):  # each receipt is one short of the issue before it
        change = Decimal(10000) if i == 0 else Decimal(-100) if i % 2 else Decimal(99)
        price = None if i % 2 else Decimal(i % 7 + 1)
        if price:
            avg = _half_up((Fraction(avg) * Fraction(qty) + Fraction(price) * Fraction(change)) / Fraction(qty + change), 4)
        qty += change
        rows.append(("a", i, DAY + dt.timedelta(days=i), change, price))
        expected.append((i, qty, avg))
    table = spark.createDataFrame(rows, "product string, line_id long, date date, delta decimal(20,4), price decimal(20,4)")
    found = running_average(table)
    assert found.rdd.getNumPartitions() > 3
    assert sorted((r["line_id"], r["qty_after"], r["avg_after"]) for r in found.collect()) == expected


def test_weighted_price_is_rounded_from_the_exact_mean(spark):
    rows = [(i, "realized", "SUPPLIERS", "WH1/STOCK", p, Decimal(q), Decimal(u)) for i, (p, q, u) in enumerate([("a", 503, "1.2345"), ("a", 497, "1.2346"), ("b", 200000000, "9999.9999"), ("c", 0, "5")])]
    table = spark.createDataFrame(rows, "line_id long, status string, from_location string, to_location string, product string, qty decimal(20,4), unit_price decimal(20,4)")
    found = {r["product"]: r["wap"] for r in stock.weighted_average_price(table).collect()}
    assert found == {"a": Decimal("1.2345"), "b": Decimal("9999.9999"), "c": 0}


def test_ratios_against_fractions(spark):
    rng = random.Random(1)
    rows = [(Decimal(rng.randint(-(10**rng.randint(1, 20)), 10**15)).scaleb(-8), Decimal(rng.randint(-(10**8), 10**rng.randint(1, 14))).scaleb(-4)) for _ in range(2000)]
    rows += [(Decimal("0.5"), Decimal(100000)), (Decimal("-0.5"), Decimal(100000)), (Decimal(1), Decimal(0))]
    table = spark.createDataFrame(rows, "a decimal(38,8), b decimal(20,4)")
    for places in (0, 2, 4):
        for r in table.select("a", "b", ratio("a", "b", places, 8, 4).alias("x")).collect():
            assert r["x"] == (_half_up(Fraction(r["a"]) / Fraction(r["b"]), places) if r["b"] else None)


def test_line_amounts_keep_every_digit(spark):
    rng = random.Random(2)
    money = lambda top, places: Decimal(rng.randint(0, 10**top)).scaleb(-places)
    rows = [(i, money(rng.randint(1, 14), 4), money(rng.randint(1, 10), 4), ["none", "percent", "fixed"][i % 3], money(6, 4)) for i in range(900)]
    rows += [(900, Decimal(100000000), Decimal("12.3456"), "none", Decimal(0)), (901, Decimal("1.5"), Decimal("0.33"), "none", None)]
    table = spark.createDataFrame(rows, "i int, qty decimal(20,4), price decimal(20,4), discount_type string, discount decimal(20,4)")
    found = {r["i"]: r["x"] for r in table.select("i", orders.line_ex_tax().alias("x")).collect()}
    for i, qty, price, kind, discount in rows:
        net = Fraction(price) * (1 - Fraction(discount) / 100) if kind == "percent" else Fraction(price) - Fraction(discount or 0) * (kind == "fixed")
        assert found[i] == _half_up(Fraction(qty) * net, 2)


def test_proposals_in_one_window_become_one(spark):
    products = _table(spark, [("p", "storable", 10, 5, 0, 4, 10), ("q", "storable", 0, 1, 1, 1, 3)], "product string, product_type string, min_qty decimal(20,4), reorder_qty decimal(20,4), supplier_min_qty decimal(20,4), purchase_multiple decimal(20,4), lead_time_days int")
    moves = [(1, "p", "SUPPLIERS", "WH1/STOCK", dt.date(2023, 12, 1), "realized", 20)]
    moves += [(i + 2, "p", "WH1/STOCK", "CUSTOMERS", dt.date(2024, 1, d), "planned", q) for i, (d, q) in enumerate([(14, 12), (17, 5), (20, 4), (25, 40)])]
    moved = _table(spark, moves, "line_id long, product string, from_location string, to_location string, date date, status string, qty decimal(20,4)")
    sales = _table(spark, [(1, 1, "sale", "confirmed", "normal", "q", DAY, 7, 0)], "order_id long, sequence int, order_kind string, status string, line_type string, product string, order_date date, qty decimal(20,4), delivered_qty decimal(20,4)")

    def plan(window):
        return sorted((r["product"], r["order_date"].day, r["need_date"].day, int(r["qty"]), int(r["projected_after"])) for r in stock.mrp_run(moved, sales, products, "2024-01-01", window).collect())

    # stock of p by day: 8, then (16 after 8 bought) 11, 7, (15 after 8 bought) -25
    assert plan(0) == [("p", 4, 14, 8, 16), ("p", 10, 20, 8, 15), ("p", 15, 25, 36, 11), ("q", 1, 1, 7, 0)]
    assert plan(7) == [("p", 4, 14, 16, 15), ("p", 15, 25, 36, 11), ("q", 1, 1, 7, 0)]


def test_draft_orders_go_to_the_latest_offer(spark):
    proposals = _table(spark, [("a", DAY, DAY, Decimal("3.5"), 1), ("b", DAY, DAY, Decimal(2), 1), ("none", DAY, DAY, Decimal(1), 1)], stock.PROPOSALS)
    later = DAY + dt.timedelta(days=1)
    offers = [(1, "a", DAY, "1"), (2, "a", later, "3.33"), (3, "a", later, "3.33"), (4, "a", later, "5"), (2, "b", DAY, "10"), (9, "a", None, "0")]
    found, rest = stock.replenishment_orders(proposals, spark.createDataFrame([(p, n, d, Decimal(x)) for p, n, d, x in offers], "partner_id long, product string, order_date date, price decimal(20,4)"))
    assert sorted((r["partner_id"], r["product"], str(r["amount"]), str(r["order_total"])) for r in found.collect()) == [(2, "a", "11.66", "31.66"), (2, "b", "20.00", "31.66")]
    assert [r["product"] for r in rest.collect()] == ["none"] and "reason" in rest.columns


def test_a_grid_with_two_criteria(spark):
    grid = [((0, 0, "x"), {"cut": 1}), ((10, 0, "x"), {"cut": 2}), ((0, 100, "x"), {"cut": 3}), ((10, 100, "x"), {"cut": 4}), ((50, 500, "x"), {"cut": 5}), ((0, 100, "y"), {"cut": 6}), ((0, 100, "y"), {"cut": 7})]
    rows = [(1, 10, 50, "x"), (2, 11, 50, "x"), (3, 60, 400, "x"), (4, 60, 501, "x"), (5, 5, 900, "x"), (6, 5, 900, "y"), (7, 0, 5, "x"), (8, 60, None, None), (9, None, None, None), (10, 60, 501, None)]
    table = spark.createDataFrame(rows, "i int, qty int, price int, kind string")
    found = pricing.apply_pricing_rules(table, [("qty", ">"), ("price", ">"), ("kind", "=")], grid, [("rate", "100 - cut"), ("net", "price * rate")])
    assert found.columns == ["i", "qty", "price", "kind", "grid_row", "rate", "net"]
    assert {r["i"]: r["grid_row"] for r in found.collect()} == {1: 0, 2: 1, 3: 3, 4: 4, 5: 2, 6: 5, 7: None, 8: 4, 9: None, 10: 4}
    assert found.filter("i = 3").first()["net"] == 400 * 96
    below = pricing.apply_pricing_rules(table, [("qty", "<")], [((20,), {"a": "b"}), ((11,), {"a": "c"})], [("letter", "a")])
    assert {r["i"]: r["letter"] for r in below.filter("i < 4").collect()} == {1: "c", 2: "b", 3: None}


def test_values_come_from_the_nearest_ancestor(spark):
    rng = random.Random(3)
    parent = {i: rng.randrange(max(0, i - 3), i) for i in range(1, 300)} | {0: None, 400: 401, 401: 402, 402: 400, 403: 400, 404: 999}
    value = {i: i * 10 for i in parent if i % 17 == 5 and i < 300}
    table = spark.createDataFrame([(i, p, value.get(i)) for i, p in parent.items()] + [(7, parent[7], value.get(7))], "node int, parent int, v int")

    def nearest(i, steps=0):
        return (None, None) if i not in parent or steps > 500 else (value[i], i) if i in value else nearest(parent[i], steps + 1)

    assert {r[0]: (r[1], r[2]) for r in pricing.inherit_from_ancestor(table, "v").collect()} == {i: nearest(i) for i in parent}


def test_a_chain_of_more_than_a_million_nodes(spark):
    chain = spark.range(1200001).selectExpr("id node", "nullif(id, 0) - 1 parent", "if(id = 0, 'top', null) v")
    assert pricing.inherit_from_ancestor(chain, "v").filter("v = 'top' and from_node = 0").count() == 1200001


def test_roots_of_lots_with_several_parents(spark):
    ladder = [(f"{a}{i}", f"{b}{i + 1}") for i in range(14) for a in "ab" for b in "ab"]  # 2^14 ways down
    links = spark.createDataFrame([*ladder, ("r", "b3"), ("x", "y"), ("y", "x"), ("s", "s")], "parent string, child string")
    found = {}
    for r in stock.trace_lots(links).collect():
        found.setdefault(r["lot"], []).append(r["root_lot"])
    assert sorted(found["a14"]) == ["a0", "b0", "r"] and sorted(found["b3"]) == ["a0", "b0", "r"] and sorted(found["a3"]) == ["a0", "b0"]
    assert len(found) == 28


def test_interest_on_old_and_large_invoices(spark):
    rows = [(1, "1234.56", "1000.01", "166.67", dt.date(1980, 1, 1)), (2, "98765432109.87", "98765432109.87", "0", dt.date(2024, 12, 1)), (3, "10", "0.07", "1.11", dt.date(2024, 7, 3)), (4, "5", "5", "0", dt.date(2024, 12, 31))]
    lines = [(i, i, "accounted", "411000", "SAL", 9, due, Decimal(total), Decimal(0), Decimal(left)) for i, total, left, _, due in rows]
    lines += [(10 + i, i, "accounted", "445710", "SAL", None, None, Decimal(0), Decimal(tax), Decimal(0)) for i, _, _, tax, _ in rows]
    table = spark.createDataFrame(lines, "line_id long, move_id long, status string, account string, journal string, partner_id long, due_date date, debit decimal(20,2), credit decimal(20,2), amount_remaining decimal(20,2)")
    found = {r["line_id"]: (r["principal"], r["interest"]) for r in ledger.late_interest(table, "2025-01-01").collect()}
    expected = {}
    for i, total, left, tax, due in rows:
        principal = Fraction(left) * (Fraction(total) - Fraction(tax)) / Fraction(total)
        expected[i] = _half_up(principal, 2), _half_up(principal / 10 * (dt.date(2025, 1, 1) - due).days / 365, 2)
    assert found == {i: x for i, x in expected.items() if x[1]}
