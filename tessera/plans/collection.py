"""Credit collection and bank follow-up jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bank as B
from tessera.operators import collection as C
from tessera.session import cut_lineage
from tessera.sources import bank as afb
from tessera.sources.tables import load

AS_OF = "2025-01-01"
HISTORY_SCHEMA = "partner_id bigint, company string, level int, last_reminder date"


def _dunning(spark: SparkSession, d: str) -> DataFrame:
    overdue = C.overdue_by_partner(load(spark, d, "ledger_lines"), AS_OF)
    customers = load(spark, d, "partners").select("partner_id")
    return C.dunning(overdue.join(customers, "partner_id", "left_semi"), spark.createDataFrame([], HISTORY_SCHEMA), AS_OF)


def dunning_run(spark: SparkSession, d: str) -> DataFrame:
    """Reminder levels of every customer with an overdue amount as of 2025-01-01 (no earlier reminders)."""
    return _dunning(spark, d)


def payer_quality(spark: SparkSession, d: str) -> DataFrame:
    """Payer quality from the dunning run's reminders and the bank's payment rejects over the past year."""
    run = _dunning(spark, d).filter(F.col("level") > 0)
    incidents = run.select("partner_id", F.concat(F.lit("reminder_"), F.col("level")).alias("kind"), F.lit(AS_OF).cast("date").alias("date"))
    rejects = afb.import_afb120(load(spark, d, "bank_records"))["rejects"]
    return C.payer_quality(incidents.union(C.payment_rejects(rejects, load(spark, d, "ledger_lines"))), AS_OF)


def settle_residuals(spark: SparkSession, d: str) -> DataFrame:
    """Clearance of small old customer credits and refunds of larger ones as of 2025-01-01."""
    return C.settle_residuals(load(spark, d, "ledger_lines"), load(spark, d, "partners"), AS_OF)


def _statement_and_matches(spark: SparkSession, d: str):
    statement = afb.import_afb120(load(spark, d, "bank_records"))["lines"]
    return statement, cut_lineage(B.reconcile_bank(statement, load(spark, d, "ledger_lines")))


def classify_bank_lines(spark: SparkSession, d: str) -> DataFrame:
    """Posting rule of every unmatched statement line."""
    statement, matches = _statement_and_matches(spark, d)
    return B.classify_bank_lines(statement, matches)


def bank_balances(spark: SparkSession, d: str) -> DataFrame:
    """Reconciled, unreconciled and in-progress balances on the statement and ledger sides."""
    statement, matches = _statement_and_matches(spark, d)
    return B.bank_balances(statement, load(spark, d, "ledger_lines"), matches)
