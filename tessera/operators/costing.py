"""Running average unit cost: a fold in date order that is spread over sorted partitions.

The average is rounded at every receipt, so it has to be computed row by row.
Rows are sorted by product and date and cut into partitions anywhere, also
within a product.  Every partition first finds its end state from an assumed
start; only those whose start turns out different are folded again, and since
receipts soon outweigh an old average, few are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

STEP = Decimal("0.0001")
ZERO = Decimal(0)
TOO_LARGE = Decimal(10) ** 16  # no average in the result can be as large
State = tuple[str | None, Decimal, Decimal]  # product, its stock and average after a row
ENDS = "part int, product string, one_product boolean, moved decimal(30,4), qty decimal(30,4), avg decimal(20,4)"
AVERAGES = "product string, line_id bigint, date date, qty_after decimal(20,4), avg_after decimal(20,4)"


def _after(qty: Decimal, avg: Decimal, change: Decimal, price: Decimal | None) -> tuple[Decimal, Decimal]:
    """Stock and average after a receipt at ``price``, or after an issue (None)."""
    new = qty + change
    if price is not None and new:
        avg = ((avg * qty + price * change) / new).quantize(STEP, rounding=ROUND_HALF_UP)
    return new, avg


def _ends(starts: dict[int, State] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each partition's state after its last row; with ``starts`` only of the partitions in it, else of all from zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, one, moved = TaskContext.get().partitionId(), False, True, ZERO
        if starts is not None and part not in starts:
            return
        product, qty, avg = starts[part] if starts else (None, ZERO, ZERO)
        with localcontext(prec=80):
            for batch in batches:
                for p, change, price in zip(*(batch.column(c).to_pylist() for c in ("product", "delta", "price"))):
                    if p != product:
                        product, qty, avg, moved, one = p, ZERO, ZERO, ZERO, not seen
                    seen = True
                    qty, avg = _after(qty, avg, change, price)
                    if abs(avg) >= TOO_LARGE:  # from an assumed start, stock can hover below zero and the average grow without bound
                        avg = ZERO
                    moved += change
        if seen:
            yield pa.RecordBatch.from_pylist([{"part": part, "product": product, "one_product": one, "moved": moved, "qty": qty, "avg": avg}], schema=_schema(ENDS))

    return run


def _averages(starts: dict[int, State]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, qty, avg = starts.get(TaskContext.get().partitionId(), (None, ZERO, ZERO))
        with localcontext(prec=80):
            for batch in batches:
                products, stocks, averages = batch.column("product").to_pylist(), [], []
                for p, change, price in zip(products, batch.column("delta").to_pylist(), batch.column("price").to_pylist()):
                    if p != product:
                        product, qty, avg = p, ZERO, ZERO
                    qty, avg = _after(qty, avg, change, price)
                    stocks.append(qty)
                    averages.append(avg)
                schema = _schema(AVERAGES)
                yield pa.RecordBatch.from_arrays([batch.column("product"), batch.column("line_id"), batch.column("date"), pa.array(stocks, schema.field(3).type), pa.array(averages, schema.field(4).type)], schema=schema)

    return run


def _schema(ddl: str) -> pa.Schema:
    """Arrow schema of the few column types used here."""
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(), "date": pa.date32(), "decimal(30,4)": pa.decimal128(30, 4), "decimal(20,4)": pa.decimal128(20, 4)}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split(" ") for column in ddl.split(", "))])


def running_average(receipts_and_issues: DataFrame) -> DataFrame:
    """(product, line_id, date, qty_after, avg_after) after every row of ``product, line_id, date, delta, price``.

    delta is the change in stock, price the unit price of a receipt and null
    for an issue, which leaves the average as it is.  Stock and average start
    at zero.  The driver holds one state per partition.
    """
    parts = int(receipts_and_issues.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["product", "date", "line_id"]
    rows = cut_lineage(receipts_and_issues.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    ends = {r["part"]: r for r in rows.mapInArrow(_ends(None), ENDS).collect()}
    starts: dict[int, State] = {}
    while True:
        changed: dict[int, State] = {}
        before: State | None = None
        for part, own in sorted(ends.items()):
            continues = before is not None and own["one_product"] and own["product"] == before[0]
            if before is not None and starts.get(part) != before:
                starts[part] = before
                if continues:  # only then does the partition's end depend on its start
                    changed[part] = before
            before = (own["product"], before[1] + own["moved"] if continues else own["qty"], own["avg"])
        if not changed:
            break
        ends |= {r["part"]: r for r in rows.mapInArrow(_ends(changed), ENDS).collect()}
    return rows.mapInArrow(_averages(starts), AVERAGES)
