"""Removal of runs of lines that an earlier document already has, by winnowing.

Every ``RUN_LINES`` neighbouring lines, and every fewer that hold ``RUN_WORDS``
words, pick the line with the smallest hash as their fingerprint, so two equal
runs share a fingerprint wherever they stand.  Only fingerprints that occur
twice are looked at further: the runs around them are compared with the first
place that has the same lines, and a match reaches as far both ways as its
neighbours match too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

RUN_LINES = 3  # non-blank lines in a row that count as a repeat
RUN_WORDS = 50  # words that make a repeat of fewer lines too

_FINGERPRINTS = "array<struct<mark: long, runs: array<struct<run: long, first: int, last: int>>>>"


def winnow(text: str | None, run_lines: int = RUN_LINES) -> list[dict]:
    """Fingerprints of a text: each picked line's hash with the runs that picked it, from line ``first`` to line ``last``.

    Lines count without the white space around them; blank ones are skipped.
    """
    lines = [(i, line.strip()) for i, line in enumerate((text or "").split("\n"))]
    lines = [(i, line) for i, line in lines if line]
    at = [i for i, _ in lines]
    hashes = np.array([xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass")) for _, line in lines], dtype=np.uint64)
    ends = np.cumsum([0] + [len(line.split()) for _, line in lines])
    found: dict[int, dict] = {}
    for size in range(1, min(run_lines, len(lines)) + 1):
        windows = np.lib.stride_tricks.sliding_window_view(hashes, size)
        picked = windows.argmin(axis=1) + np.arange(len(windows))
        counts = np.full(len(windows), True) if size == run_lines else ends[size:] - ends[:-size] >= RUN_WORDS
        for i in np.flatnonzero(counts).tolist():
            k = int(picked[i])
            run = xxhash.xxh64_intdigest(windows[i].tobytes())
            entry = found.setdefault(k, {"mark": int(hashes[k].view(np.int64)), "runs": []})
            entry["runs"].append({"run": run - (1 << 64) if run >> 63 else run, "first": at[i], "last": at[i + size - 1]})
    return list(found.values())


def fingerprints(text: Column, run_lines: int = RUN_LINES) -> Column:
    @F.arrow_udf(_FINGERPRINTS)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([("run", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
        kind = pa.list_(pa.struct([("mark", pa.int64()), ("runs", pa.list_(run))]))
        for texts in batches:
            yield pa.array([winnow(t, run_lines) for t in texts.to_pylist()], kind)

    return of(text)


def repeated_runs(texts: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """(doc_id, text_key, first, last): runs of lines that an earlier document, or an earlier place in the same one, has too."""
    marks = texts.select("doc_id", "text_key", F.explode(fingerprints(F.col("text"), run_lines)).alias("m"))
    marks = cut_lineage(marks.select("doc_id", "text_key", "m.mark", "m.runs"))
    shared = cut_lineage(marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("mark"))
    runs = marks.join(shared, "mark").select("doc_id", "text_key", F.explode("runs").alias("r")).select("doc_id", "text_key", "r.*")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "first")
    owners = cut_lineage(runs.groupBy("run").agg(F.min(place).alias("owner"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    return runs.join(owners, "run").filter(F.col("owner") < place).select("doc_id", "text_key", "first", "last")


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """``docs`` with their texts' repeated runs of lines deleted, and ``lines_removed``, how many lines each lost.

    A run is ``run_lines`` or more lines, or fewer with ``RUN_WORDS`` or more
    words in all, that also stand, in the same order, in a document with a
    smaller doc_id or earlier in the same one; the first place keeps them.
    Null ids come last, null texts stay null, and rows that repeat exactly lose
    the same lines.  A document that repeats in full keeps its row with an empty
    text.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "lines_removed"]).alias("doc"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = repeated_runs(rows.select("doc_id", "text_key", "text"), run_lines)
    lost = F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))
    lost = found.groupBy(F.col("doc_id").alias("lost_id"), F.col("text_key").alias("lost_key")).agg(lost.alias("lost"))
    joined = rows.join(lost, F.col("doc_id").eqNullSafe(F.col("lost_id")) & (F.col("text_key") == F.col("lost_key")), "left")
    joined = joined.withColumn("lines", F.when(F.col("lost").isNotNull(), F.split("text", "\n", -1)))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("lost")), lambda i: F.get(F.col("lines"), i))
    text = F.when(F.col("lost").isNull(), F.col("text")).otherwise(F.concat_ws("\n", kept))
    columns = [text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("lost"), F.lit(0)).alias("lines_removed"))
