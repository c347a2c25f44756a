"""Distributed helpers against brute-force versions on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F
from tessera.operators.hierarchy import hierarchy_closure
from tessera.operators.intervals import find_overlaps
from tessera.operators.ranking import global_row_number, keyed_running
from tessera.operators.receivables import connected_components


def test_keyed_running_matches_sequential_sums(spark):
    rng = random.Random(7)
    # one hot key holding most rows, a null key, and ties on the order column
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randint(0, 30), i, float(rng.randint(-5, 9))) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, o int, i int, v double")
    got = keyed_running(df, ["k"], [F.col("o"), F.col("i")], {"cs": "v"}, row_number="rn", partitions=5).collect()
    acc, cnt = defaultdict(float), defaultdict(int)
    expect = {}
    for k, o, i, v in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
        acc[k] += v
        cnt[k] += 1
        expect[i] = (acc[k], cnt[k])
    assert len(got) == len(rows)
    for r in got:
        assert abs(r["cs"] - expect[r["i"]][0]) < 1e-9 and r["rn"] == expect[r["i"]][1]


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 1000).withColumn("v", F.col("id") % 17)
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id")], name="r", partitions=7).collect()
    by_rank = sorted(ranked, key=lambda r: r["r"])
    assert [r["r"] for r in by_rank] == list(range(1, 1001))
    assert [(r["v"], -r["id"]) for r in by_rank] == sorted(((r["v"], -r["id"]) for r in ranked), reverse=True)


def test_connected_components_against_union_find(spark):
    rng = random.Random(3)
    # a long chain (needs many propagation steps) plus random small groups
    edges = [(i, i + 1) for i in range(0, 60)] + [(rng.randint(100, 200), rng.randint(100, 200)) for _ in range(80)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expect = {v: min(g) for g in members.values() for v in g}
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == expect


def test_account_closure_with_missing_parent_and_cycle(spark):
    rows = [("1", None), ("10", "1"), ("101", "10"), ("x", "ghost"), ("c1", "c2"), ("c2", "c1")]
    got = {(r["account"], r["ancestor"]): (r["depth"], r["path"], r["in_cycle"]) for r in hierarchy_closure(spark.createDataFrame(rows, "account string, parent string")).collect()}
    assert got[("101", "1")] == (2, ["1", "10", "101"], False)
    assert got[("x", "x")] == (0, ["x"], False) and ("x", "ghost") not in got
    assert got[("c1", "c1")] == (0, ["c1"], True) and ("c1", "c2") not in got


def test_overlaps_flag_repeats_and_reversed(spark):
    d = dt.date
    rows = [
        ("USD", "EUR", d(2024, 1, 1), d(2024, 1, 31), Decimal("1")),
        ("USD", "EUR", d(2024, 1, 1), d(2024, 1, 31), Decimal("1")),
        ("usd", "EUR", d(2024, 2, 1), None, Decimal("1")),
        ("USD", "EUR", d(2024, 5, 1), d(2024, 4, 1), Decimal("1")),
        ("GBP", "EUR", d(2024, 1, 1), d(2024, 1, 31), Decimal("1")),
        ("GBP", "EUR", d(2024, 2, 1), d(2024, 2, 28), Decimal("1")),
    ]
    df = spark.createDataFrame(rows, "from_currency string, to_currency string, valid_from date, valid_to date, rate decimal(18,8)")
    out = find_overlaps(df, [F.upper(F.trim("from_currency")), F.upper(F.trim("to_currency"))], "valid_from", "valid_to").collect()
    reasons = sorted((r["from_currency"], str(r["valid_from"]), r["reason"]) for r in out)
    assert reasons == [("USD", "2024-01-01", "overlaps"), ("USD", "2024-01-01", "overlaps"), ("USD", "2024-05-01", "reversed")]
