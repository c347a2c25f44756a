"""Dataset names and the summary of a set of tables."""

from __future__ import annotations

import re
from pyspark.sql import DataFrame

NAME_PATTERN = re.compile(r"[A-Za-z0-9_]+")


def check_dataset_name(name: str) -> str:
    """A dataset name must match ``[A-Za-z0-9_]+``; anything else is refused."""
    if not isinstance(name, str) or not NAME_PATTERN.fullmatch(name):
        raise ValueError(f"invalid dataset name {name!r}: use letters, digits and underscores only")
    return name


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: ordinal, Spark SQL type name and the table's row count.

    Counting Parquet tables reads row-group metadata only; the schema comes
    from the footer, so the summary never scans the data itself.
    """
    rows = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        n = df.count()
        for i, fld in enumerate(df.schema.fields, start=1):
            rows.append((name, fld.name, i, fld.dataType.simpleString(), n))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string, row_count bigint")
