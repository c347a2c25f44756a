"""Money and quantity helpers.

Money is decimal(20,2) and quantities decimal(20,4); rounding is half-up
(Spark's ``round`` on decimals), except where a rule asks for half-even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)
QTY = T.DecimalType(20, 4)
RATE = T.DecimalType(18, 8)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int) -> Column:
    return F.round(col_(c), scale)


def money(c: str | Column) -> Column:
    """Round half-up to cents and type as decimal(20,2)."""
    return F.round(col_(c), 2).cast(MONEY)


def qty(c: str | Column) -> Column:
    return F.round(col_(c), 4).cast(QTY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def nz(c: str | Column, kind: T.DataType = MONEY) -> Column:
    """Null as zero, typed."""
    return F.coalesce(col_(c).cast(kind), F.lit(0).cast(kind))


def share_of(total: str | Column, part: str | Column, whole: str | Column) -> Column:
    """``total * part / whole`` rounded half-up to cents, exactly, for amounts of at most two decimals.

    A decimal quotient would be cut to a few places before it is rounded; here
    the rounding is a division of whole numbers.
    """
    t, p, w = ((col_(c) * 100).cast("decimal(19,0)") for c in (total, part, whole))
    doubled, halves = F.nullif(2 * F.abs(w), F.lit(0)), 2 * F.abs(t * p) + F.abs(w)
    cents = (halves - halves % doubled) / doubled
    return (F.when(((t < 0) != (p < 0)) != (w < 0), -cents).otherwise(cents) / 100).cast(MONEY)


def drop_digits(number: Column, digits: int) -> Column:
    """A whole number without its last ``digits`` digits, rounded half-up."""
    size, unit = F.abs(number), F.lit(10**digits).cast(f"decimal({digits + 1},0)")
    left = size % unit
    return F.sign(number).cast("int") * ((size - left) / unit + F.when(2 * left >= unit, 1).otherwise(0))


def exact_product(price: str | Column, quantity: str | Column) -> Column:
    """``price * quantity`` with all 8 decimals, for a price below 10^13 and any quantity of 4 decimals.

    Two wide decimals would be multiplied to 6 places only.
    """
    return col_(price).cast("decimal(17,4)") * col_(quantity).cast("decimal(20,4)")


def ratio(part: str | Column, whole: str | Column, places: int, part_places: int, whole_places: int) -> Column:
    """``part / whole`` rounded half-up to ``places``, exactly; null where ``whole`` is 0.

    ``part`` and ``whole`` have at most ``part_places`` and ``whole_places``
    decimals.  As in ``share_of``, the rounding divides whole numbers.
    """
    p, w = ((col_(c) * 10**n).cast("decimal(36,0)") for c, n in ((part, part_places), (whole, whole_places)))
    more = places + whole_places - part_places
    over, under = F.abs(p) * 10 ** max(more, 0), F.abs(w) * 10 ** max(-more, 0)
    over, under = over.cast("decimal(36,0)"), F.nullif(under.cast("decimal(36,0)"), F.lit(0))
    left = over % under
    units = (over - left) / under + F.when(2 * left >= under, 1).otherwise(0)
    return F.when((p < 0) != (w < 0), -units).otherwise(units) / 10**places
