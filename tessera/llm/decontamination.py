"""Benchmark decontamination with suffix arrays of the training text.

Each batch of documents is a shard with its own suffix array of word
positions.  Every suffix of the benchmark's items is looked up in it by binary
search, which yields the longest verbatim matches and where they are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10  # words that must match in a row
BLOCK_BYTES = 32 << 20  # benchmark text that is broadcast at once; a larger benchmark is searched in blocks

# Words are runs of digits, ASCII letters (in lower case) and all non-ASCII characters.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_MATCHES = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item_id", pa.string())]))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass(frozen=True)
class TestSuffixes:
    """The benchmark's suffixes that can match: ``length`` first words, in item ``item`` from word ``start``."""

    vocabulary: dict[bytes, int]
    item_ids: list[str]
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # length: (word numbers, item, start)


def _sort_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort alike."""
    return np.ascontiguousarray(rows, dtype=">u4").view(f"S{4 * rows.shape[1]}").ravel()


def suffixes_of(items: list[tuple[str, str | None]], window: int = WINDOW) -> TestSuffixes:
    """Suffixes of (item id, text) pairs; an item of fewer than ``window`` words counts whole, one without words not at all."""
    vocabulary: dict[bytes, int] = {}
    found: dict[int, list[tuple[list[int], int, int]]] = {}
    for k, (_, text) in enumerate(items):
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)]
        length = min(window, len(numbers))
        for start in range(len(numbers) - length + 1 if numbers else 0):
            found.setdefault(length, []).append((numbers[start : start + length], k, start))
    arrays = {n: (np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])) for n, rows in found.items()}
    return TestSuffixes(vocabulary, [i for i, _ in items], arrays)


def search_shard(numbers: np.ndarray, tests: TestSuffixes) -> np.ndarray:
    """Longest matches in a shard's word numbers (0: in no item) as rows (start, length, item), sorted.

    Only suffixes that start with enough words of the benchmark's vocabulary
    are put in the suffix array; no other can match.
    """
    known = np.concatenate([[0], np.cumsum(numbers > 0)])
    out = [np.empty((0, 3), dtype=np.int64)]
    for length, (rows, item, start) in tests.windows.items():
        if len(numbers) < length:
            continue
        at = np.flatnonzero(known[length:] - known[:-length] == length)
        keys = _sort_keys(np.lib.stride_tricks.sliding_window_view(numbers, length)[at])
        order = np.argsort(keys, kind="stable")
        keys, suffix_array = keys[order], at[order]
        sought = _sort_keys(rows)
        low, high = np.searchsorted(keys, sought, "left"), np.searchsorted(keys, sought, "right")
        times = high - low
        hit = np.repeat(np.arange(len(rows)), times)
        place = suffix_array[np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(hit))]
        # neighbouring suffixes that match at neighbouring places are one longer match
        shift = place - start[hit]
        sort = np.lexsort((place, shift, item[hit]))
        hit, place, shift = hit[sort], place[sort], shift[sort]
        first = np.ones(len(hit), dtype=bool)
        first[1:] = (np.diff(item[hit]) != 0) | (np.diff(shift) != 0) | (np.diff(place) != 1)
        begin = np.flatnonzero(first)
        last = np.append(begin[1:], len(hit)) - 1 if len(begin) else begin
        out.append(np.column_stack([place[begin], place[last] - place[begin] + length, item[hit[begin]]]))
    found = np.concatenate(out)
    return found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]


def benchmark_matches(tests: object) -> Callable[[Column], Column]:
    """Column function: struct(n_words, matches) of whole texts for broadcast ``TestSuffixes``."""

    @F.arrow_udf("n_words long, matches array<struct<start: long, length: long, item_id: string>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        suffixes = tests.value
        number = suffixes.vocabulary.get
        for texts in batches:
            parts, counts = [], []
            for text in texts.to_pylist():
                own = words(text)
                counts.append(len(own))
                parts.append(np.fromiter((number(w, 0) for w in own), dtype=np.int64, count=len(own)))
                parts.append(np.zeros(1, dtype=np.int64))  # no match crosses documents
            begins = np.cumsum([0, *[n + 1 for n in counts]])
            found = search_shard(np.concatenate(parts), suffixes) if parts else np.empty((0, 3), dtype=np.int64)
            offsets = np.searchsorted(found[:, 0], begins).astype(np.int32)
            own = np.repeat(begins[:-1], np.diff(offsets))
            names = pa.array([suffixes.item_ids[i] for i in found[:, 2]], pa.string())
            rows = pa.StructArray.from_arrays([pa.array(found[:, 0] - own), pa.array(found[:, 1]), names], fields=list(_MATCHES.value_type))
            lists = pa.ListArray.from_arrays(pa.array(offsets), rows)
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists], names=["n_words", "matches"])

    return run


def with_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: the longest runs of words that also stand in an item of ``benchmark``.

    Matches (start, length, item_id) have ``window`` words or more, or are a
    whole shorter item.  Columns named like the new ones are replaced; null
    texts have no words; repeated items count once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).sort("item_id", "text")
        tests = spark.sparkContext.broadcast(suffixes_of([tuple(r) for r in part.collect()], window))
        found.append(benchmark_matches(tests)(F.col(text)))
    names = [f"_found{i}" for i in range(blocks)]
    searched = docs.withColumns(dict(zip(names, found)))
    return searched.withColumns({"n_words": F.col("_found0.n_words"), "matches": F.concat(*[F.col(f"{n}.matches") for n in names])}).drop(*names)


def words_hit(matches: Column) -> Column:
    """Number of words inside any of the matches."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(state: Column, m: Column) -> Column:
        end = F.greatest(state["end"], m["start"] + m["length"])
        return F.struct(end.alias("end"), (state["hit"] + end - F.greatest(state["end"], F.least(m["start"], end))).alias("hit"))

    return F.aggregate(F.array_sort(matches), start, add, lambda state: state["hit"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every document."""
    found = with_matches(docs.select("doc_id", "text"), benchmark)
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    out = found.select("doc_id", "n_words", words_hit(F.col("matches")).alias("n_hit"), items.alias("items"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    columns = [F.col(f"_d.`{c}`").alias(c) for c in docs.columns]
    found = with_matches(docs.select(F.struct("*").alias("_d"), F.col("text").alias("_text")), benchmark, "_text")
    return found.filter(F.size("matches") == 0).select(*columns)
