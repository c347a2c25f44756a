"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every fingerprint's Hamming distances to a fixed set of reference fingerprints
(pivots) are computed once.  By the triangle inequality two fingerprints that
differ in at most d bits differ by at most d in each of those distances, so
comparing the table's rows discards almost every candidate pair; survivors are
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import cut_lineage

SEED = 42
BITS = 64
PIVOTS = 12
CROWDED = 64  # fingerprints sharing one block beyond which they are linked through common neighbours


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles as an unsigned integer.

    ASCII letters count as lower case and words end at ASCII white space.  A
    text of fewer words is one shingle, one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    starts = np.concatenate([[0], ends])[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())), dtype="<u8", count=len(last))
    # one byte per bit, eight of them added at once; a byte holds sums up to 255
    lanes = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    ones = sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def _signed(code: int) -> int:
    """The signed long with the bits of an unsigned 64-bit number."""
    return code - (1 << BITS) if code >> (BITS - 1) else code


def _pivots() -> list[int]:
    """Reference fingerprints: fixed random bit patterns, as signed longs."""
    return np.random.default_rng(SEED).integers(-(2**63), 2**63 - 1, PIVOTS, dtype=np.int64).tolist()


def _blocks(max_bits: int) -> list[int]:
    """Masks of max_bits + 1 disjoint bit blocks: codes within max_bits of each other agree on one of them."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [_signed(((1 << b) - 1) ^ ((1 << a) - 1)) for a, b in zip(edges, edges[1:])]


def _near_pairs(table: DataFrame, max_bits: int) -> DataFrame:
    """Linked pairs among codes that share a block value, by pivot distances and then by all bits."""
    other = table.select("block", "value", F.col("code").alias("code2"), F.col("far").alias("far2"))
    near = [F.abs(F.col("far")[i] - F.col("far2")[i]) <= max_bits for i in range(PIVOTS)]
    close = near[0]
    for test in near[1:]:
        close = close & test
    differ = F.bit_count(F.col("code").bitwiseXOR(F.col("code2")))
    return table.join(other, ["block", "value"]).filter((F.col("code") < F.col("code2")) & close & (differ <= max_bits)).select("code", "code2")


def _near_in_crowds(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links that join the same components as all pairs within max_bits among ``codes``.

    Two codes within max_bits (an even number) have a common neighbour at most
    half as far from both.  Every code names its neighbours, and the codes that name one
    neighbour (a bounded number) are linked to the smallest of them.
    """
    masks = {0}
    for _ in range(max_bits // 2):
        masks |= {m ^ (1 << i) for m in masks for i in range(BITS)}
    flips = F.array(*[F.lit(_signed(m)) for m in sorted(masks)])
    named = codes.select("code", F.explode(F.transform(flips, lambda m: F.col("code").bitwiseXOR(m))).alias("centre"))
    hub = F.min("code").over(Window.partitionBy("centre"))
    return named.select("code", hub.alias("code2")).filter("code != code2").distinct()


def link_fingerprints(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``code``) whose components are those of all pairs within max_bits.

    Candidates agree on one of max_bits + 1 blocks of bits.  Where few codes
    share a block value, the pivot table picks the pairs.  Where many do, as in
    a large group of near copies, their pairs would grow with the square of the
    group, and common neighbours link them exactly instead.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    far = F.array(*[F.bit_count(F.col("code").bitwiseXOR(F.lit(p))) for p in _pivots()])
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.col("code").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(_blocks(max_bits))])
    table = codes.select("code", far.alias("far"), F.explode(blocks).alias("b")).select("code", "far", "b.block", "b.value")
    shared = cut_lineage(table.groupBy("block", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    few = table.join(shared.filter(F.col("n") <= CROWDED), ["block", "value"]).drop("n")
    many = table.join(shared.filter(F.col("n") > CROWDED), ["block", "value"]).select("code").distinct()
    return _near_pairs(few, max_bits).union(_near_in_crowds(many, max_bits))


def _with_roots(codes: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints (column ``code``) with ``root``, which is the same for all that are linked, however far."""
    found = connected_components(link_fingerprints(codes.select("code"), max_bits), "code", "code2")
    return cut_lineage(codes.join(found, codes["code"] == found["vertex"], "left").select(codes["*"], F.coalesce("component", "code").alias("root")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    fingerprint: 16 lower-case hex digits.  component_id: the smallest doc_id
    reachable over fingerprints that differ in at most ``max_bits`` bits.  Texts
    without words, null ones included, have fingerprint zero and link like any
    other.  A null doc_id never names a component unless all its ids are null.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("code")))
    codes = cut_lineage(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    named = _with_roots(codes, max_bits)
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_code = named.join(smallest, "root").select("code", "component_id")
    return marked.join(by_code, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of every group of near duplicates, that of its smallest doc_id.

    Null ids come last.  Groups are told apart by their texts alone, so each
    keeps its row when ids are missing or shared with other groups.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))
    marked = docs.select(place.alias("place"), fingerprint(F.col("text"), shingle_words).alias("code"))
    codes = cut_lineage(marked.groupBy("code").agg(F.min("place").alias("place")))
    keep = _with_roots(codes, max_bits).groupBy("root").agg(F.min("place").alias("place")).select("place")
    rows = docs.select(F.struct("*").alias("doc"), place.alias("place")).dropDuplicates(["place"])
    return rows.join(keep, "place").select("doc.*")
