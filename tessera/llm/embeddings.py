"""Near-duplicate embeddings by an epsilon grid order join.

On unit vectors a cosine of at least t means a distance of at most
eps = sqrt(2 - 2t), and a projection on orthonormal directions never
lengthens a distance.  Vectors are sorted by the grid cells (eps wide) of their
leading principal dimensions and cut into blocks; two blocks, and then halves
of blocks, are compared only when their boxes lie within eps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import cut_lineage

DIMENSIONS = 8  # leading principal dimensions that order the grid
BLOCK_ROWS = 1024
LEAF_ROWS = 128
SLACK = 1e-9  # keeps rounding from skipping a pair at exactly the threshold

_BLOCK = "block long, label string, lo array<double>, hi array<double>, codes array<long>, points array<double>, vectors binary"


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of one label as blocks with their bounding box."""
    for batch in batches:
        labels = np.array(batch["label"].to_pylist(), dtype=object)
        cuts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(labels)]
        rows = []
        for start, end in zip(cuts, cuts[1:]):
            for i in range(start, end, BLOCK_ROWS):
                part = batch.slice(i, min(BLOCK_ROWS, end - i))
                points = part["point"].flatten().to_numpy().reshape(len(part), -1)
                codes = part["code"].to_pylist()
                vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                rows.append((codes[0], labels[i], points.min(axis=0).tolist(), points.max(axis=0).tolist(), codes, points.ravel().tolist(), vectors.tobytes()))
        names = ["block", "label", "lo", "hi", "codes", "points", "vectors"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=_BLOCK_SCHEMA)


_BLOCK_SCHEMA = pa.schema([
    ("block", pa.int64()), ("label", pa.string()), ("lo", pa.list_(pa.float64())), ("hi", pa.list_(pa.float64())),
    ("codes", pa.list_(pa.int64())), ("points", pa.list_(pa.float64())), ("vectors", pa.binary()),
])


def _gap(lo1: np.ndarray, hi1: np.ndarray, lo2: np.ndarray, hi2: np.ndarray) -> float:
    """Distance between two boxes."""
    return float(np.linalg.norm(np.maximum(0, np.maximum(lo1 - hi2, lo2 - hi1))))


def grid_join(a: tuple, b: tuple, same: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices (i, j) of linked vectors of two sequences ``(points, unit vectors)``; i < j where both are the same one.

    Intervals of the sequences are halved recursively, and pairs of intervals
    whose boxes are further apart than eps are skipped.
    """
    eps = np.sqrt(2 - 2 * min_cosine) + SLACK
    found = [np.empty((0, 2), dtype=np.int64)]

    def join(i0: int, i1: int, j0: int, j1: int) -> None:
        if same and j1 <= i0:
            return
        p, q = a[0][i0:i1], b[0][j0:j1]
        if _gap(p.min(axis=0), p.max(axis=0), q.min(axis=0), q.max(axis=0)) > eps:
            return
        if i1 - i0 <= LEAF_ROWS and j1 - j0 <= LEAF_ROWS:
            i, j = np.nonzero(a[1][i0:i1] @ b[1][j0:j1].T >= min_cosine)
            pairs = np.column_stack([i + i0, j + j0])
            found.append(pairs[pairs[:, 0] < pairs[:, 1]] if same else pairs)
        elif i1 - i0 >= j1 - j0:
            mid = (i0 + i1) // 2
            join(i0, mid, j0, j1)
            join(mid, i1, j0, j1)
        else:
            mid = (j0 + j1) // 2
            join(i0, i1, j0, mid)
            join(i0, i1, mid, j1)

    join(0, len(a[0]), 0, len(b[0]))
    pairs = np.concatenate(found)
    return pairs[:, 0], pairs[:, 1]


def _lowest_reachable(ends1: np.ndarray, ends2: np.ndarray, n: int) -> np.ndarray:
    """For n vertices, the smallest vertex reachable over the links (ends1, ends2)."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, ends1, low[ends2])
        np.minimum.at(new, ends2, low[ends1])
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new


def _compare(min_cosine: float):
    """Joins pairs of blocks; per vector with links: how many other rows it links with, and one vector of its local component."""

    def side(row: dict, k: str) -> tuple[np.ndarray, np.ndarray]:
        n = len(row["codes" + k])
        return np.array(row["points" + k]).reshape(n, -1), np.frombuffer(row["vectors" + k]).reshape(n, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                same = row["block1"] == row["block2"]
                i, j = grid_join(side(row, "1"), side(row, "2"), same, min_cosine)
                codes = np.array(row["codes1"] if same else row["codes1"] + row["codes2"])
                j = j if same else j + len(row["codes1"])
                links = np.bincount(i, minlength=len(codes)) + np.bincount(j, minlength=len(codes))
                low = _lowest_reachable(i, j, len(codes))
                at = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({"code": codes[at], "links": links[at], "near": codes[low[at]]})

    return run


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Rows link when their labels are equal and their cosine, in double
    precision, is at least ``min_cosine``.  component_id is the smallest vec_id
    reachable over links and kept marks its row.  A vector that is null or zero,
    holds null or non-finite components or has no label links with nothing; nor
    do vectors of different lengths.  A null vec_id names only itself.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"), F.coalesce(finite & F.col("label").isNotNull(), F.lit(False)).alias("usable"))
    rows = cut_lineage(rows.withColumn("code", F.monotonically_increasing_id()))
    wide = rows.filter("usable").withColumn("wide", array_to_vector(F.transform("embedding", lambda x: x.cast("double"))))
    # by the largest component first: squares of very large or small ones would leave the range of doubles
    scaled = Normalizer(p=float("inf"), inputCol="wide", outputCol="scaled").transform(wide)
    vector = vector_to_array(F.col("unit"))
    unit = Normalizer(p=2.0, inputCol="scaled", outputCol="unit").transform(scaled)
    unit = unit.select("code", F.concat_ws("/", "label", F.size("embedding")).alias("label"), F.size("embedding").alias("length"), vector.alias("vector"))
    found = None
    for (length, _) in unit.groupBy("length").count().filter("count > 1").collect():
        part = _links_of(unit.filter(F.col("length") == length), length, min_cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    found = cut_lineage(found)
    groups = connected_components(found, "code", "near")
    links = found.groupBy("code").agg(F.sum("links").alias("n_links"))
    linked = rows.select("vec_id", "code").join(links, "code", "left").join(groups, F.col("code") == F.col("vertex"), "left")
    linked = cut_lineage(linked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "code").alias("root")))
    smallest = linked.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return linked.join(smallest, "root").select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _links_of(unit: DataFrame, length: int, min_cosine: float) -> DataFrame:
    """(code, links, near) among unit vectors of one length."""
    eps = float(np.sqrt(2 - 2 * min_cosine) + SLACK)
    dims = min(DIMENSIONS, length)
    model = PCA(k=dims, inputCol="v", outputCol="p").fit(unit.select(array_to_vector("vector").alias("v")))
    placed = model.transform(unit.withColumn("v", array_to_vector("vector"))).select("code", "label", "vector", vector_to_array("p").alias("point"))
    cells = [F.floor(F.col("point")[i] / eps) for i in range(dims)]
    spark = unit.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, "label", *cells, "code").sortWithinPartitions("label", *cells, "code")
    blocks = cut_lineage(ordered.mapInArrow(_blocks_of, _BLOCK))

    first, last = F.floor(F.col("lo")[0] / eps).cast("int"), F.floor(F.col("hi")[0] / eps).cast("int")
    boxes = blocks.select("block", "label", "lo", "hi")
    one = boxes.withColumn("cell", F.explode(F.sequence(first, last)))
    two = boxes.withColumn("cell", F.explode(F.sequence(first - 1, last + 1))).toDF("block2", "label", "lo2", "hi2", "cell")
    gaps = F.transform(F.arrays_zip("lo", "hi", "lo2", "hi2"), lambda z: F.greatest(F.lit(0.0), z["lo"] - z["hi2"], z["lo2"] - z["hi"]))
    near = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g) <= eps * eps
    pairs = one.join(two, ["label", "cell"]).filter((F.col("block") <= F.col("block2")) & near).select(F.col("block").alias("block1"), "block2").distinct()
    held = ["codes", "points", "vectors"]
    left = blocks.select(F.col("block").alias("block1"), *[F.col(c).alias(c + "1") for c in held])
    right = blocks.select(F.col("block").alias("block2"), *[F.col(c).alias(c + "2") for c in held])
    joined = pairs.join(left, "block1").join(right, "block2").repartition(parts, "block1", "block2")
    return joined.mapInArrow(_compare(min_cosine), "code long, links long, near long")
