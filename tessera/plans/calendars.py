"""Calendar jobs: recurrences and working time, and document merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import calendars as CAL
from tessera.operators import employees as emp
from tessera.operators import orders as O
from tessera.sources.tables import load

# Public holidays of 2024 in France (fixed-date ones, Easter Monday, Ascension, Whit Monday).
HOLIDAYS_2024 = [
    "2024-01-01", "2024-04-01", "2024-05-01", "2024-05-08", "2024-05-09", "2024-05-20",
    "2024-07-14", "2024-08-15", "2024-11-01", "2024-11-11", "2024-12-25",
]


def expand_recurrence(spark: SparkSession, d: str) -> DataFrame:
    """Depreciation calendar of every asset as a recurrence: every period_months from the first date, periods times."""
    assets = load(spark, d, "assets")
    rules = assets.select(
        F.col("asset_id").alias("rule_id"), F.col("first_depreciation_date").alias("start"),
        F.when(F.col("period_months") == 12, F.lit("yearly")).otherwise(F.lit("monthly")).alias("frequency"),
        F.when(F.col("period_months") == 12, F.lit(1)).otherwise(F.col("period_months")).alias("interval"),
        F.lit(None).cast("int").alias("weekday"), F.lit(None).cast("int").alias("nth"),
        F.col("periods").alias("count"), F.col("disposal_date").alias("until"),
    )
    return CAL.expand_recurrence(rules)


def working_time(spark: SparkSession, d: str) -> DataFrame:
    """Working days and hours of every employee in 2024 on the full-week planning, holidays excluded."""
    staged, _ = emp.stage_employees(load(spark, d, "employee_raw"))
    people = emp.dim_employee(staged)
    ranges = people.select(
        "employee_id", F.lit("full_week").alias("planning"), F.lit("2024-01-01").cast("date").alias("start"), F.lit("2024-12-31").cast("date").alias("end")
    )
    return CAL.working_time(ranges, {"full_week": CAL.FULL_WEEK}, HOLIDAYS_2024)


def merge_documents(spark: SparkSession, d: str) -> DataFrame:
    """Open sale and purchase orders proposed for merging, with conflicts."""
    return O.merge_documents(load(spark, d, "order_lines"))
