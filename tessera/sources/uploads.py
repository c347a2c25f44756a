"""CSV uploads: files with a header, read as text and published as a dataset's current table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.published import publish

# Quotes inside a cell are doubled, so a backslash is an ordinary character and cells may hold line breaks.
CSV_FORMAT = {"quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def folded(name: str) -> str:
    """A column name as it is compared: only its letters and digits, in lower case."""
    return "".join(ch for ch in name.lower() if ch.isalnum())


def read_upload(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of all CSV files under ``path``, every cell as text and an empty one as null.

    Each file may name its columns in an order of its own; case and all but
    letters and digits don't matter, and other columns are left out.  Raises
    ``ValueError`` where a file lacks a column or names it twice, or where there
    is no file with content.  A row with too few or too many cells fails the job that reads it.
    """
    files = [r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").collect()]
    if not files:
        raise ValueError(f"no file was uploaded to {path}")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(files):
        header = spark.read.options(**CSV_FORMAT).csv(file).first()
        layouts.setdefault(tuple(folded(c or "") for c in header or ()), []).append(file)
    parts = []
    for header, same in layouts.items():
        missing = [c for c in columns if folded(c) not in header]
        twice = [c for c in columns if header.count(folded(c)) > 1]
        if missing or twice:
            problems = [f"lacks {', '.join(missing)}"] * bool(missing) + [f"has more than one {', '.join(twice)}"] * bool(twice)
            raise ValueError(f"upload refused: {same[0]} {' and '.join(problems)}")
        schema = ", ".join(f"_{i} string" for i in range(len(header)))
        cells = spark.read.schema(schema).options(**CSV_FORMAT, header=True, mode="FAILFAST").csv(same)
        parts.append(cells.select(*[F.nullif(F.col(f"_{header.index(folded(c))}"), F.lit("")).alias(c) for c in columns]))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def publish_upload(spark: SparkSession, path: str, dataset: str, columns: Sequence[str]) -> DataFrame:
    """Replace the current table of ``dataset`` by the CSV files under ``path``; a refused or broken upload changes nothing."""
    return publish(read_upload(spark, path, columns), dataset)
