"""Compare a Spark result with a DuckDB statement of the same result.

Used by the tests: the tables of a data folder are registered in DuckDB as
views under their names, the statement runs there, and both results are
compared as multisets of rows (numbers within a small tolerance).
"""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

from pyspark.sql import DataFrame


def duckdb_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal, int)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(df: DataFrame, sql: str, data_dir: str, places: int = 6) -> tuple[bool, str]:
    """``(same, message)`` for the Spark result ``df`` against DuckDB running ``sql``."""
    con = duckdb_views(data_dir)
    cols = df.columns
    expected = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in df.collect()]
    a = sorted((tuple(_norm(v, places) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v, places) for v in r) for r in expected), key=_key)
    if a == b:
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:5]
    only_duck = [r for r in b if r not in sa][:5]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_spark}; only duckdb: {only_duck}"
