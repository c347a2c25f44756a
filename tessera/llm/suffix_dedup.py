"""Removal of byte strings that already occur in an earlier document, by distributed prefix doubling.

Equal ranks mean equal strings.  Ranks double their length: the rank of 2n
bytes comes from the ranks of n bytes at a position and n further on.  A suffix
whose rank is unique at some length has no repeat and is dropped; only the rest
are ranked further, up to the length that counts as a repeat.

Ranking every suffix against the corpus at 16 bytes would move many times the
text.  Of the windows of ``LENGTH`` bytes that cover one position, each picks
the position whose 16-byte rank is smallest, wherever it stands in the text.
Equal windows pick equal positions, so ranking the picked suffixes finds every
repeat with about one row for 18 bytes.  A string of ``LENGTH`` bytes around
those 16 has at least 16 more on one side, so runs that share no rank of 32
bytes either way are dropped before all their windows are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir, shuffles_freed
from tessera.sources.tables import materialize

LENGTH = 50  # bytes in a row that count as a repeat
START = 16  # bytes of the first ranks that are compared between documents
SIDE_BITS = 15  # kept of the ranks of 32 bytes that end and start with those 16
CHUNK = 1 << 19  # bytes that a task ranks at once

_BYTE_RANKS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_ODD1, _ODD2, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)
_PLACE_BITS = np.uint64(CHUNK.bit_length())

_PICKED = "doc_id long, text_key long, rank long, run long, first int, width int, lead int"
_WINDOWS = "doc_id long, text_key long, rank long, first int"


def double(ranks: np.ndarray, length: int, to: int) -> np.ndarray:
    """Ranks of ``to`` bytes at every position from those of ``length`` bytes, by pairs at growing offsets."""
    while length < to:
        step = min(length, to - length)
        pairs = ranks[:-step] * _ODD1
        pairs ^= pairs >> _SHIFT
        pairs += ranks[step:]
        pairs *= _ODD2
        ranks, length = pairs, length + step
    return ranks


def _smallest(ranks: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` positions, the first position of its smallest rank."""
    low = (ranks >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(ranks), dtype=np.uint64)
    have = 1
    while have < width:
        step = min(have, width - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    return (low & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def picked_suffixes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first, width, lead, rank, run) of the runs of windows that pick the same position.

    ``data`` holds documents one after another and ``ends`` their ends.  A run
    is ``width`` windows from byte ``first`` that pick byte first + ``lead``; run is the rank of everything they
    cover.  rank holds those of the picked 16 bytes and, in ``SIDE_BITS`` each,
    of the 32 bytes that end and that start with them.
    """
    if len(data) < LENGTH:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    short = double(_BYTE_RANKS[data], 1, START)
    twice = double(short, START, 2 * START)
    full = double(twice, 2 * START, LENGTH)
    picked = _smallest(short, LENGTH - START + 1)
    inside = np.ones(len(data), dtype=bool)
    for end in ends.tolist():
        inside[max(0, end - LENGTH + 1) : end] = False
    inside = inside[: len(full)]
    new = np.ones(len(full) + 1, dtype=bool)
    new[1:-1] = (picked[1:] != picked[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[inside[first]], last[inside[first]]
    width = last - first + 1
    run = (full[first] * _ODD1 ^ full[last]) * _ODD2 + width.astype(np.uint64)
    at, side = picked[first], np.uint64(64 - SIDE_BITS)
    before, after = twice[np.maximum(at - START, 0)] >> side, twice[np.minimum(at, len(twice) - 1)] >> side
    low = np.uint64(2 * SIDE_BITS)
    return first, width, at - first, (short[at] >> low << low) | before << np.uint64(SIDE_BITS) | after, run


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        ids, keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
        for at in range(int(offsets[0]), int(offsets[-1]), CHUNK - LENGTH + 1):
            piece = data[at : min(at + CHUNK, int(offsets[-1]))]
            lo, hi = np.searchsorted(offsets, [at, at + len(piece)], side="right")
            first, width, lead, rank, run = picked_suffixes(piece, offsets[lo:hi] - at)
            doc = np.searchsorted(offsets, first + at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[doc], keys[doc], rank.view(np.int64), run.view(np.int64), (first + at - offsets[doc]).astype(np.int32), width.astype(np.int32), lead.astype(np.int32))],
                names=["doc_id", "text_key", "rank", "run", "first", "width", "lead"],
            )


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the runs in ``open``, with its full rank."""
    for batch in batches:
        for doc_id, text_key, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text", "open"))):
            first = np.array([r["first"] for r in runs])
            width = np.array([r["width"] for r in runs])
            at = np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())
            ranks = double(_BYTE_RANKS[np.frombuffer(text.encode(), dtype=np.uint8)], 1, LENGTH)[at]
            ids, keys = np.full(len(at), doc_id), np.full(len(at), text_key)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, keys, ranks.view(np.int64), at.astype(np.int32))], names=["doc_id", "text_key", "rank", "first"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, first, width): runs of ``width`` windows from byte ``first`` that an earlier document holds too."""
    picked = texts.mapInArrow(_pick, _PICKED)
    centre = F.shiftrightunsigned("rank", 2 * SIDE_BITS)
    before = F.shiftright("rank", SIDE_BITS).bitwiseAND(F.lit((1 << SIDE_BITS) - 1))
    ranked = picked.withColumns({"centre": centre, "before": before, "after": F.col("rank").bitwiseAND(F.lit((1 << SIDE_BITS) - 1))}).repartition("centre")
    ranked = ranked.withColumn("owner", F.min("doc_id").over(Window.partitionBy("centre", "run"))).withColumn("repeated", F.col("owner") < F.col("doc_id"))

    def differ(*ranks: str) -> Column:
        """Whether runs that are not the same share these ranks."""
        same = Window.partitionBy(*ranks)
        return F.min("run").over(same) != F.max("run").over(same)

    left = ranked.withColumn("open", differ("centre")).filter("repeated or open")
    left = left.withColumn("left", differ("centre", "before")).withColumn("right", differ("centre", "after"))
    # a window that others share reaches START bytes beyond the picked ones on a side that others share
    picks, last = F.col("first") + F.col("lead"), F.col("first") + F.col("width") - 1
    begin = F.when(F.col("repeated") | F.col("left"), F.col("first")).otherwise(F.greatest("first", picks + 2 * START - LENGTH))
    end = F.when(F.col("repeated") | F.col("right"), last).otherwise(F.least(last, picks - START))
    left = left.filter("repeated or left or right").select("doc_id", "text_key", begin.alias("first"), (end - begin + 1).alias("width"), "repeated").filter("width > 0")
    folder = new_run_dir(texts.sparkSession, "repeated-suffixes")
    with shuffles_freed(texts.sparkSession):
        left = materialize(left, folder + "/runs")
    # runs that differ as a whole may still share windows: rank each of these at full length
    runs = left.filter("not repeated").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "width")).alias("open"))
    windows = texts.join(runs, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "open").mapInArrow(_open_windows, _WINDOWS)
    owned = windows.withColumn("owner", F.min("doc_id").over(Window.partitionBy("rank"))).filter("owner < doc_id")
    with shuffles_freed(texts.sparkSession):
        shared = materialize(owned.select("doc_id", "text_key", "first", F.lit(1).alias("width")), folder + "/windows")
    return left.filter("repeated").select("doc_id", "text_key", "first", "width").union(shared)


def spans(runs: Column) -> Column:
    """Sorted, disjoint byte spans (start, end) of an array of runs (first, width)."""

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def merge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            out = []
            for row in rows.to_pylist():
                if not row:
                    out.append([])
                    continue
                at = np.array(sorted((r["first"], r["first"] + r["width"] - 1 + LENGTH) for r in row))
                reach = np.maximum.accumulate(at[:, 1])
                new = np.flatnonzero(np.append(True, at[1:, 0] > reach[:-1]))
                out.append([{"start": s, "end": e} for s, e in zip(at[new, 0].tolist(), reach[np.append(new[1:], len(at)) - 1].tolist())])
            yield pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return merge(runs)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, removed, kept): every document's bytes without those that an earlier document holds.

    ``removed`` lists the byte spans covered by a string of ``LENGTH`` bytes
    that also starts in a document with a smaller doc_id, and ``kept`` the
    other bytes, joined.  Strings are judged on the whole input.  Null texts
    count as empty.  Documents with equal ids do not count against each other,
    and a document without an id loses nothing and takes nothing from others.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = repeated_windows(texts.filter("doc_id is not null"))
    by_text = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "width")).alias("runs"))
    cut = texts.join(by_text, ["doc_id", "text_key"], "left").select("doc_id", "text", spans(F.col("runs")).alias("removed"))
    data = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.octet_length("text")))
    pieces = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda p: F.substring(data, p["a"] + 1, p["b"] - p["a"]))
    joined = F.when(F.size("removed") == 0, data).otherwise(F.aggregate(pieces, F.lit(b""), lambda s, p: F.concat(s, p)))
    return cut.select("doc_id", "text", "removed", joined.alias("kept"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every document."""
    total = F.octet_length("text").cast("long")
    return remove_repeats(docs).select("doc_id", total.alias("n_bytes"), (total - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
