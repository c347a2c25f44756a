"""Report jobs over the ledger: printed journals, fees declaration, indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY
from tessera.operators import reports as RP
from tessera.operators.ledger import POSTED, distinct_lines
from tessera.sources.tables import load

JOURNAL_COLUMNS = ["journal", "account", "date", "partner_id", "move_id"]


def journal_report(spark: SparkSession, d: str) -> DataFrame:
    """All printed journals of 2024 with their subtotals, in one table (``report`` names the journal)."""
    lines = load(spark, d, "ledger_lines")
    parts = []
    for kind in RP.JOURNAL_KINDS:
        rep = RP.journal_report(lines, kind, "2024-01-01", "2024-12-31")
        cols = [F.col(c) if c in rep.columns else F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in JOURNAL_COLUMNS]
        parts.append(rep.select("report", *cols, "debit", "credit", "balance", "line_count", "level"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fees_declaration(spark: SparkSession, d: str) -> DataFrame:
    """2024 fees per supplier and service type for suppliers paid at least 1200."""
    return RP.fees_declaration(load(spark, d, "ledger_lines"), load(spark, d, "partners"), 2024, 1200.0)


INDICATORS = [
    ("open_balance", "balance", "credit_limit", "target > 0 AND value > target"),
    ("overdue", "overdue", "0", "value > target"),
    ("overdue_share", "CASE WHEN balance > 0 THEN overdue / balance END", "0.5", "value > target"),
]


def evaluate_indicators(spark: SparkSession, d: str) -> DataFrame:
    """Per partner: open balance against credit limit, overdue amount and overdue share, with alerts."""
    lines = distinct_lines(load(spark, d, "ledger_lines").filter(F.col("status").isin(POSTED) & (F.col("account") == "411000")))
    as_of = F.lit("2025-01-01").cast("date")
    per = lines.groupBy("partner_id").agg(
        (F.sum("debit") - F.sum("credit")).alias("balance"),
        F.sum(F.when(F.coalesce("due_date", "date") < as_of, F.col("amount_remaining")).otherwise(0)).alias("overdue"),
    )
    records = per.join(load(spark, d, "partners").select("partner_id", "credit_limit"), "partner_id", "inner")
    out = RP.evaluate_indicators(records, INDICATORS, "partner_id")
    return out.select("partner_id", "indicator", "value", "target", "alert")


FEES_DECLARATION_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM ledger_lines),
p AS (SELECT partner_id, account AS service_type, sum(debit) - sum(credit) AS amount FROM l
      WHERE status = 'accounted' AND year(date) = 2024 AND account LIKE '6226%' AND partner_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT partner_id FROM p GROUP BY 1 HAVING sum(amount) >= 1200)
SELECT 2024 AS year, p.partner_id, q.code, q.name, service_type, amount FROM p JOIN t USING (partner_id)
LEFT JOIN partners q ON q.partner_id = p.partner_id
"""
