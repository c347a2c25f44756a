"""Reading and writing tables.

Every job reads named Parquet tables from a data folder and, where it
materializes results, writes Parquet with overwrite semantics (a full refresh,
the way the marts are rebuilt on every upload).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the data folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh of a Parquet table at ``path``; returns the table read back.

    Reading the written table back cuts the lineage, so later steps (and a
    lost executor) start from the stored files instead of recomputing.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition when ``df`` has fewer partitions than the session runs in parallel.

    CPU-heavy per-row work (chunking, parsing text) over a table stored in a
    few large files would otherwise run in a handful of tasks; a table that is
    already split widely is left as it is, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    want = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    have = df.rdd.getNumPartitions()
    return df.repartition(want) if have < want else df
