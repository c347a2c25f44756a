"""Shards of near-equal size from sampled splitters.

Records are ordered by a hash of their group, a size-weighted sample of those
hashes gives quantile boundaries, and the ranges between them are measured
exactly and dealt to the shards.  Overfull ranges are subdivided, so that no
task takes one whole.  A group of more than half a shard has a range of its own,
whose parts may go to different shards.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

SAMPLE_ROWS = 60_000  # expected size of the sample of keys that the splitters come from
RANGES_PER_SHARD = 256


def _hash_unit(*cols: Column) -> Column:
    """A double in [0, 1) that depends on the columns' values only."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 12) / F.lit(float(1 << 52))


def _deal(ranges: list, n_shards: int, divided: int) -> list[tuple]:
    """Shard and first slot of every (range, part), the heaviest unit first to the lightest shard.

    The parts of a range stay together, except from the range ``divided`` on.
    """
    units: dict[tuple, list] = {}
    for r in ranges:
        units.setdefault((r["_range"], r["_part"] if r["_range"] >= divided else -1), []).append(r)
    order = sorted(units.items(), key=lambda u: (-sum(r["bytes"] for r in u[1]), u[0]))
    load = [(0, shard) for shard in range(n_shards)]
    slots = [0] * n_shards
    dealt = []
    for _, rows in order:
        held, shard = heapq.heappop(load)
        for r in sorted(rows, key=lambda r: r["_part"]):
            dealt.append((r["_range"], r["_part"], shard, slots[shard]))
            slots[shard] += r["rows"]
            held += r["bytes"]
        heapq.heappush(load, (held, shard))
    return dealt


def shard_by_size(df: DataFrame, size: str, group: str, member: str, n_shards: int = 8) -> DataFrame:
    """``df`` with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 within its shard).

    The shards' sums of ``size`` (whole numbers of at least 1) are near equal.
    Rows with equal ``group`` share a shard, unless together they take more
    than half a shard; only those are divided, by ``member``.  Nulls are ordinary
    values of ``group`` and ``member``; an empty table gives an empty result;
    columns named shard or slot are replaced.  Rows that repeat exactly in
    group and member cannot be told apart and stay together.

    The driver sees the sample (``SAMPLE_ROWS`` keys) and one row per range,
    neither of which grows with the table.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot").withColumn("_key", _hash_unit(F.col(group))).withColumn("_tie", _hash_unit(F.col(member), F.lit("part")))
    total = df.agg(F.sum(size)).first()[0] or 0
    n_ranges = RANGES_PER_SHARD * n_shards
    chance = F.col(size) * F.lit(SAMPLE_ROWS / max(total, 1))
    drawn = df.filter(_hash_unit(F.col(group), F.col(member), F.lit("sample")) < chance)
    drawn = drawn.select("_key", F.greatest(chance, F.lit(1.0)).alias("w")).toPandas().sort_values("_key")
    cum = drawn["w"].cumsum().to_numpy()
    at = np.searchsorted(cum, np.linspace(0, cum[-1], n_ranges + 1)[1:-1]) if len(cum) else []
    splits = [float("-inf"), *sorted({float(drawn["_key"].iloc[i]) for i in at} or {0.5}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(df).withColumn("_range", F.col("_range").cast("int"))

    target = max(1, total // n_ranges)
    measures = [F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")]
    over = {r["_range"]: r["bytes"] for r in ranged.groupBy("_range").agg(*measures).filter(F.col("bytes") > 2 * target).collect()}
    half = total / (2 * n_shards)
    crowded = [r for r, held in over.items() if held > half]
    groups = ranged.filter(F.col("_range").isin(crowded)).groupBy("_range", "_key").agg(F.sum(size).alias("bytes")).filter(F.col("bytes") > half)
    own = []  # groups of over half a shard, of which there are less than 2 * n_shards
    for g in sorted(groups.collect() if crowded else [], key=lambda g: g["_key"]):
        own.append((g["_key"], len(splits) + len(own)))
        over[g["_range"]] -= g["bytes"]
        over[own[-1][1]] = g["bytes"]
    ranged = ranged.join(F.broadcast(spark.createDataFrame(own, "_key double, _own int")), "_key", "left")
    ranged = ranged.withColumn("_range", F.coalesce("_own", "_range")).drop("_own")
    cuts = F.broadcast(spark.createDataFrame([(r, -(-held // target)) for r, held in over.items() if held > 2 * target], "_range int, _cuts long"))
    ranged = ranged.join(cuts, "_range", "left").withColumn("_part", F.floor(F.col("_tie") * F.coalesce("_cuts", F.lit(1))))
    measured = ranged.groupBy("_range", "_part").agg(*measures).collect()
    dealt = F.broadcast(spark.createDataFrame(_deal(measured, n_shards, len(splits)), "_range int, _part long, shard int, _first long"))
    within = Window.partitionBy("_range", "_part").orderBy("_key", "_tie")
    placed = ranged.join(dealt, ["_range", "_part"]).withColumn("slot", F.col("_first") + F.row_number().over(within) - 1)
    return placed.drop("_key", "_tie", "_range", "_cuts", "_part", "_first")


def shard_documents(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard): where every document goes.

    size is the text's bytes plus 1, so that empty and null texts count too.
    The shards follow the ``bytes`` law; ``grown_shard`` belongs to key-based
    laws and is null.  Only these narrow columns are measured and shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    placed = shard_by_size(cut_lineage(rows), "size", "_text", "doc_id", n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, n_shards: int = 8) -> None:
    """Write whole documents under ``path`` in one folder per shard, sorted by slot, each in the column ``doc``."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", (F.octet_length(text) + 1).alias("size"), F.xxhash64(text).alias("text_key"))
    placed = shard_by_size(sized, "size", "text_key", "doc_id", n_shards)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartitionByRange(max(parts, n_shards), "shard", "slot").sortWithinPartitions("shard", "slot")
    placed.select("shard", "doc").write.partitionBy("shard").parquet(path)
