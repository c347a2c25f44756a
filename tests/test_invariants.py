"""Properties that must hold on any input (generated rows; kept to few examples for speed)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tessera.operators import receivables as R
from tessera.operators.ranking import keyed_running

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ASSET_SCHEMA = (
    "asset_id bigint, method string, acquisition_date date, first_depreciation_date date, periods int, period_months int, "
    "prorata string, gross_value decimal(20,2), residual_value decimal(20,2), coefficient decimal(8,4)"
)

asset_rows = st.lists(
    st.tuples(
        st.sampled_from(["linear", "declining"]),
        st.integers(min_value=1, max_value=200000).map(lambda c: Decimal(c) / 100),
        st.integers(min_value=1, max_value=12),
        st.sampled_from([1, 3, 12]),
        st.sampled_from(["none", "european", "us"]),
        st.integers(min_value=0, max_value=400),
        st.sampled_from(["1.2500", "1.7500", "2.2500"]),
    ),
    min_size=1,
    max_size=6,
)


amounts = st.lists(st.tuples(st.integers(min_value=0, max_value=2), st.integers(min_value=-500, max_value=500).filter(lambda x: x != 0)), min_size=1, max_size=30)


@SETTINGS
@given(amounts)
def test_fifo_conserves_amounts(spark, rows):
    data = [("C", "411000", p, i, dt.date(2024, 1, 1) + dt.timedelta(days=i % 5), Decimal(a)) for i, (p, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "company string, account string, partner_id bigint, line_id bigint, date date, amount_remaining decimal(20,2)")
    pairs = R.allocate_fifo(df).collect()
    by_line = defaultdict(Decimal)
    for r in pairs:
        by_line[r["debit_line_id"]] += r["amount"]
        by_line[r["credit_line_id"]] += r["amount"]
    for _, _, _, line_id, _, amt in data:
        assert by_line[line_id] <= abs(amt)
    for partner in {p for p, _ in rows}:
        debit = sum(a for p, a in rows if p == partner and a > 0)
        credit = -sum(a for p, a in rows if p == partner and a < 0)
        assert sum(r["amount"] for r in pairs if r["partner_id"] == partner) == min(debit, credit)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(min_value=0, max_value=9)), min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_running_sums_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(k, o, i, float(o)) for i, (k, o) in enumerate(rows)], "k string, o int, i int, v double")
    a = {r["i"]: r["s"] for r in keyed_running(df, ["k"], [F.col("o"), F.col("i")], {"s": "v"}, partitions=parts).collect()}
    b = {r["i"]: r["s"] for r in keyed_running(df.repartition(3), ["k"], [F.col("o"), F.col("i")], {"s": "v"}, partitions=1).collect()}
    assert a == b
