"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

SALTS = 16  # a vertex with very many links is joined in this many parts


def _with_smallest(links: DataFrame, key: str, other: str) -> DataFrame:
    """``links`` with ``low``, the smallest ``other`` of each ``key``; a hot key is spread over salted parts."""
    low = links.groupBy(key).agg(F.min(other).alias("low"))
    parts = low.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return links.withColumn("_salt", F.pmod(F.xxhash64(other), F.lit(SALTS)).cast("int")).join(parts, [key, "_salt"]).drop("_salt")


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """(vertex, component): every vertex of ``edges`` with the smallest vertex reachable from it.

    Each round links a vertex's larger neighbours, then its smaller ones, to
    the smallest of them.  That shortens chains exponentially and never adds
    links, and it ends only when a round changes nothing: every vertex then
    points at its component's smallest.  Links with a null end are ignored;
    a vertex linked only with itself is its own component.
    """
    ends = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).filter("x is not null and y is not null")
    links = cut_lineage(ends.select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo")).distinct())
    alone = links.filter("hi = lo").select(F.col("hi").alias("vertex"))
    links = links.filter("hi > lo")
    state = None
    while True:
        new = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if new == state:
            break
        state = new
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        large = _with_smallest(both, "u", "v").filter("v > u").select(F.col("v").alias("hi"), F.least("u", "low").alias("lo")).distinct()
        small = _with_smallest(large, "hi", "lo")
        moved = small.filter("lo > low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        links = cut_lineage(moved.union(small.select("hi", "low")).distinct())
    found = links.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    roots = links.select("lo").union(alone).distinct().join(links.select(F.col("hi").alias("lo")), "lo", "left_anti")
    return found.union(roots.select("lo", "lo"))
