"""Registry of uploaded datasets: row counts, upload times and sync status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REGISTRY = "dataset_registry"
REGISTRY_SCHEMA = "table_name string, row_count bigint, uploaded_at timestamp_ntz, sync_status string"
