"""Exact shares, components of long chains, recurring dates, customer buckets and uploads in several files."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.decimals import share_of
from tessera.operators.calendars import expand_recurrence
from tessera.operators.components import connected_components
from tessera.streaming.upload_refresh import UPLOAD_SCHEMA, run_upload_refresh

CENTS = st.integers(-(10**11), 10**11)


def _cents(x: int) -> Decimal:
    return Decimal(x) / 100


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(CENTS, CENTS, CENTS.filter(bool)), min_size=50, max_size=200))
def test_share_is_exact(spark, rows):
    schema = "total decimal(20,2), part decimal(20,2), whole decimal(20,2)"
    rows = [r for r in rows if abs(Fraction(r[0] * r[1], r[2])) < 10**17]
    found = spark.createDataFrame([tuple(map(_cents, r)) for r in rows], schema).withColumn("share", share_of("total", "part", "whole"))
    for t, p, w, share in found.collect():
        exact = abs(Fraction(t) * Fraction(p) / Fraction(w) * 100)
        whole = Decimal(int(exact + Fraction(1, 2)))
        sign = -1 if (t < 0) ^ (p < 0) ^ (w < 0) else 1
        assert share == sign * whole / 100


def test_share_rounds_half_up(spark):
    row = spark.createDataFrame([(Decimal("0.01"), Decimal("1"), Decimal("2"))], "a decimal(20,2), b decimal(20,2), c decimal(20,2)")
    assert row.select(share_of("a", "b", "c")).first()[0] == Decimal("0.005").quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1200)]
    found = dict(connected_components(spark.createDataFrame(chain[::-1] + star + [(7, 7), (3, None)], "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 401)}, **{i: 1000 for i in range(1000, 1200)}, 7: 7}


def test_counted_weekdays_are_all_found(spark):
    schema = "rule_id int, start date, frequency string, interval int, weekday int, nth int, count int, until date"
    start = dt.date(2024, 1, 20)
    rules = [(1, start, "monthly_weekday", 1, 1, 1, 3, None), (2, start, "monthly_weekday", 1, 1, 5, 2, None), (3, start, "daily", 2, None, None, 3, None)]
    found = sorted(map(tuple, expand_recurrence(spark.createDataFrame(rules, schema)).collect()))
    assert found == [
        (1, 1, dt.date(2024, 2, 5)), (1, 2, dt.date(2024, 3, 4)), (1, 3, dt.date(2024, 4, 1)),
        (2, 1, dt.date(2024, 1, 29)), (2, 2, dt.date(2024, 4, 29)),
        (3, 1, start), (3, 2, dt.date(2024, 1, 22)), (3, 3, dt.date(2024, 1, 24)),
    ]


def _customer(**values):
    """A made-up upload row."""
    row = dict.fromkeys(UPLOAD_SCHEMA.names) | {"account_id": "a1", "upload_file": "u", "uploaded_at": dt.datetime(2024, 1, 1)}
    return tuple((row | values)[n] for n in UPLOAD_SCHEMA.names)


def test_an_upload_in_several_files_keeps_every_row(spark, tmp_path):
    rows = spark.createDataFrame([_customer(account_id=f"c{i}") for i in range(30)], UPLOAD_SCHEMA)
    landing, lake, checkpoint = (str(tmp_path / n) for n in ("landing", "lake", "checkpoint"))

    def count():
        return sum(r["customer_count"] for r in run_upload_refresh(spark, f"{landing}/*", lake, checkpoint).collect())

    rows.filter("account_id < 'c2'").repartition(3).write.parquet(f"{landing}/first")
    assert count() == rows.filter("account_id < 'c2'").count()
    rows.filter("account_id >= 'c2'").coalesce(1).write.parquet(f"{landing}/second")
    rows.filter("account_id >= 'c2'").coalesce(1).write.parquet(f"{landing}/again")
    assert count() == 30
