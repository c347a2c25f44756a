"""Incremental exports: once each, late entries included, and repeatable."""

from __future__ import annotations

import datetime as dt
import uuid

from tessera.operators.exports import export_new_moves, exported_on

JAN, FEB, MAR = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)


def test_every_entry_leaves_once(spark):
    def table(*rows):
        return spark.createDataFrame([(m, i, dt.date(2024, *d) if d else None, dt.datetime(2024, *c, 23, 59)) for m, i, d, c in rows], "move_id long, line_id long, date date, created_at timestamp_ntz")

    first = [(1, 1, (1, 5), (1, 6)), (1, 2, (1, 31), (1, 31)), (1, 2, (1, 31), (1, 31)), (2, 3, (1, 9), (2, 1)), (3, 4, (2, 3), (1, 2)), (4, 5, None, (1, 1)), (5, 6, (1, 1), (1, 1)), (5, 7, (4, 1), (1, 1))]
    name = f"t{uuid.uuid4().hex}"

    def run(rows, days):
        found = export_new_moves(table(*rows), name, days)
        return {d: sorted(r["line_id"] for r in exported_on(found, d).collect()) for d in (JAN, FEB, MAR)}

    assert run(first, [JAN]) == {JAN: [1, 2], FEB: [], MAR: []}
    late = [*first, (6, 8, (1, 2), (1, 3)), (1, 9, (1, 2), (1, 3))]  # entered after the first run under an old date
    assert run(late, [JAN]) == {JAN: [1, 2], FEB: [], MAR: []}
    assert run(late, [JAN, FEB]) == {JAN: [1, 2], FEB: [3, 4, 8], MAR: []}
    assert run(late, [JAN, FEB, MAR]) == run([], [MAR]) == {JAN: [1, 2], FEB: [3, 4, 8], MAR: []}
