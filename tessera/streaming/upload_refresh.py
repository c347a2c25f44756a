"""Upload-triggered refresh of the customer marts, as a Structured Streaming job.

New upload files in the landing folder are read as a file stream with an
explicit schema.  Each micro-batch goes through ``foreachBatch``:

* an upload newer than the current one replaces the whole dataset;
* another file of the current upload (same ``uploaded_at``) adds its rows, or
  replaces them when a file with the same contents came before, whatever its
  name, so an upload may come in several files and a replay counts once;
* an older upload changes nothing.

After each change the curated customers and the segment mart are rebuilt and
the dataset registry is updated.  The stream's checkpoint records which files
were processed, and every step of a batch depends only on the batch and the
stored tables, so a restart at any point ends in the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.customers import UPLOAD_COLUMNS, customer_features, stage_customers

UPLOAD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in UPLOAD_COLUMNS]
    + [T.StructField("upload_file", T.StringType(), True), T.StructField("uploaded_at", T.TimestampNTZType(), True)]
)


def segment_mart(dataset: DataFrame) -> DataFrame:
    """Customer count per segment bucket of the curated dataset."""
    curated = customer_features(stage_customers(dataset))
    return curated.groupBy("customer_segment_bucket").agg(F.count(F.lit(1)).alias("customer_count"))


def _current_time(spark: SparkSession, registry: str):
    """Time of the stored upload; None before the first one.  Any other failure to read the registry stops the job."""
    try:
        row = spark.read.parquet(registry).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if row is None else row["uploaded_at"]


def _by_contents(rows: DataFrame) -> DataFrame:
    """``rows`` with ``contents``, a digest of all rows of their file; of equal files one stays."""
    names = [f.name for f in UPLOAD_SCHEMA.fields]
    digest = F.concat_ws("-", F.count(F.lit(1)), F.hex(F.expr(f"bit_xor(xxhash64({', '.join(names)}))")), F.hex(F.sum(F.xxhash64(F.lit("sum"), *names).cast("decimal(38,0)")).cast("string")))
    files = rows.groupBy("file").agg(digest.alias("contents")).groupBy("contents").agg(F.min("file").alias("file"))
    return rows.join(files, "file").drop("file")


def refresh_batch(base_dir: str):
    """The ``foreachBatch`` handler refreshing dataset, marts and registry under ``base_dir``."""
    dataset, curated, mart, registry = (f"{base_dir}/{n}" for n in ["dataset", "curated", "customer_segments", "registry"])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        latest = batch.agg(F.max("uploaded_at").alias("t")).first()["t"]
        if latest is None:
            return
        current = _current_time(spark, registry)
        if current is not None and latest < current:
            return
        rows = _by_contents(batch.filter(F.col("uploaded_at") == F.lit(latest)))
        if current is None or latest > current:
            rows.write.mode("overwrite").partitionBy("contents").parquet(dataset)
        else:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("contents").parquet(dataset)
        stored = spark.read.parquet(dataset)
        customer_features(stage_customers(stored)).write.mode("overwrite").parquet(curated)
        # the mart is built from the curated table just written, not by staging the upload again
        spark.read.parquet(curated).groupBy("customer_segment_bucket").agg(F.count(F.lit(1)).alias("customer_count")).write.mode(
            "overwrite"
        ).parquet(mart)
        n = stored.count()
        spark.createDataFrame(
            [("customer_profile", n, latest, "Completed", epoch_id)],
            "table_name string, row_count bigint, uploaded_at timestamp_ntz, sync_status string, batch_id bigint",
        ).write.mode("overwrite").parquet(registry)

    return handle


def run_upload_refresh(spark: SparkSession, landing_glob: str, base_dir: str, checkpoint: str) -> DataFrame:
    """Take all waiting files of the landing folder in one batch, rebuild the marts once and return the segment mart."""
    stream = spark.readStream.schema(UPLOAD_SCHEMA).parquet(landing_glob).select("*", F.col("_metadata.file_path").alias("file"))
    query = (
        stream.writeStream.foreachBatch(refresh_batch(base_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base_dir}/customer_segments")
