"""Ledger jobs over ``ledger_lines`` (with ``accounts``, ``partners`` and ``fx_rates`` where needed).

Each function takes a session and the folder holding the tables; the SQL
constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ledger as L
from tessera.operators import lookups, receivables
from tessera.operators.exports import export_new_moves
from tessera.operators.hierarchy import hierarchy_closure
from tessera.session import new_run_dir
from tessera.sources.published import publish
from tessera.sources.tables import load, materialize

COMPANY = "CO-NORD"


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "ledger_lines")


def check_balanced(spark: SparkSession, d: str) -> DataFrame:
    """Moves that do not balance or carry a two-sided line."""
    return L.check_balanced(_lines(spark, d))


def ledger_consistency_control(spark: SparkSession, d: str) -> DataFrame:
    """Every broken rule of the posted entries of 2024; also publishes how many entries are sound and how many not."""
    lines = _lines(spark, d).filter(L.in_years("date", 2024) & F.col("status").isin(L.POSTED))
    problems = publish(L.consistency_problems(lines), "ledger_problems")
    moves, broken = (t.select("move_id").distinct().count() for t in (lines, problems))
    report = spark.createDataFrame([(moves - broken, broken)], "sound_moves long, broken_moves long")
    publish(report.coalesce(1), "ledger_problems_report", ["ledger_problems"])
    return problems


EXPORT_RUNS = [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in (2022, 2023, 2024) for m in range(1, 13)]


def ledger_export_incremental(spark: SparkSession, d: str, name: str | None = None) -> DataFrame:
    """New posted entries handed over at each month's end of 2022 to 2024, every entry once.

    ``name`` continues the exports published under it; by default they start anew.
    """
    lines = _lines(spark, d).filter(F.col("status").isin(L.POSTED))
    columns = ["company", "journal", "move_id", "line_id", "date", "account", "partner_id", "debit", "credit"]
    found = export_new_moves(lines.select(*columns, "created_at"), name or f"ledger_export_{uuid.uuid4().hex}", EXPORT_RUNS)
    return found.select("export_date", *columns)


def general_ledger(spark: SparkSession, d: str) -> DataFrame:
    """General ledger of CO-NORD for 2024 with running balances per account."""
    return L.general_ledger(_lines(spark, d), COMPANY, "2024-01-01", "2024-12-31")


def trial_balance(spark: SparkSession, d: str) -> DataFrame:
    """Trial balance for 2024 rolled up the chart of accounts."""
    return L.trial_balance(_lines(spark, d), load(spark, d, "accounts"), "2024-01-01", "2024-12-31")


def comparative_balance(spark: SparkSession, d: str) -> DataFrame:
    """2024 account balances against 2023."""
    return L.comparative_balance(_lines(spark, d), 2024)


def aged_balance(spark: SparkSession, d: str) -> DataFrame:
    """Receivables ageing as of 2025-01-01."""
    return L.aged_balance(_lines(spark, d), load(spark, d, "accounts"), "2025-01-01")


def vat_statement(spark: SparkSession, d: str) -> DataFrame:
    """VAT return for 2024."""
    return L.vat_statement(_lines(spark, d), load(spark, d, "accounts"), "2024-01-01", "2024-12-31")


def fiscal_period_totals(spark: SparkSession, d: str) -> DataFrame:
    """Monthly period totals of fiscal years 2022 to 2024."""
    return L.fiscal_period_totals(_lines(spark, d), [2022, 2023, 2024])


def consolidate_lines(spark: SparkSession, d: str) -> DataFrame:
    """Each move's lines netted by account, partner, tax code and cut-off dates."""
    return L.consolidate_lines(_lines(spark, d))


def reverse_moves(spark: SparkSession, d: str) -> DataFrame:
    """Reversal on 2025-01-01 of the accounted OD moves of December 2024, written as moves."""
    sel = (F.col("journal") == "OD") & (F.col("status") == "accounted") & L.in_period("date", "2024-12-01", "2024-12-31")
    out = new_run_dir(spark, "reverse_moves")
    return materialize(L.reverse_moves(_lines(spark, d), sel, "2025-01-01"), f"{out}/reversal_lines")


def cut_off(spark: SparkSession, d: str) -> DataFrame:
    """Year-end 2024 prepaid expenses and deferred income; writes the entry and its reversal."""
    out = new_run_dir(spark, "cut_off")
    result = materialize(L.cut_off(_lines(spark, d), "2024-12-31"), f"{out}/cut_off")
    materialize(L.cut_off_moves(result, "2024-12-31"), f"{out}/cut_off_moves")
    return result


def assign_sequence(spark: SparkSession, d: str) -> DataFrame:
    """Sequence numbers of accounted moves per company, journal and year."""
    return L.assign_sequence(_lines(spark, d))


def late_interest(spark: SparkSession, d: str) -> DataFrame:
    """Late-payment interest at 10% a year up to 2025-01-01."""
    return L.late_interest(_lines(spark, d), "2025-01-01")


def doubtful_debts(spark: SparkSession, d: str) -> DataFrame:
    """Invoices overdue more than six months at 2025-01-01; writes the reclassification moves."""
    out = new_run_dir(spark, "doubtful_debts")
    items = materialize(L.doubtful_debts(_lines(spark, d), "2025-01-01", 6), f"{out}/doubtful_items")
    materialize(L.doubtful_moves(items, "2025-01-01"), f"{out}/doubtful_moves")
    return items


def year_end_close(spark: SparkSession, d: str) -> DataFrame:
    """Closing of 2023: result, closing and opening entries, written as moves."""
    out = new_run_dir(spark, "year_end_close")
    return materialize(L.year_end_close(_lines(spark, d), load(spark, d, "accounts"), 2023), f"{out}/closing_moves")


def partner_balances(spark: SparkSession, d: str) -> DataFrame:
    """Partner balances as of 2025-01-01."""
    return receivables.partner_balances(_lines(spark, d), load(spark, d, "accounts"), "2025-01-01")


def payment_run(spark: SparkSession, d: str) -> DataFrame:
    """Supplier payment run of 2024-12-31; writes the payment orders."""
    out = new_run_dir(spark, "payment_run")
    orders = receivables.payment_run(_lines(spark, d), load(spark, d, "partners"), "2024-12-31")
    return materialize(orders, f"{out}/payment_orders")


def block_late_customers(spark: SparkSession, d: str) -> DataFrame:
    """Customers to block at 2025-01-01 (30 days grace); writes the blocks onto a partner copy."""
    out = new_run_dir(spark, "block_late_customers")
    partners = load(spark, d, "partners")
    blocks = materialize(receivables.block_late_customers(_lines(spark, d), partners, "2025-01-01"), f"{out}/blocks")
    updated = partners.join(blocks.select("partner_id", F.lit(True).alias("_b")), "partner_id", "left").withColumn(
        "blocked_until",
        F.when(F.col("_b"), F.greatest(F.coalesce("blocked_until", F.lit("2025-01-01").cast("date")), F.lit("2025-01-01").cast("date"))).otherwise(F.col("blocked_until")),
    ).drop("_b")
    materialize(updated, f"{out}/partners")
    return blocks


def prorate_payments(spark: SparkSession, d: str) -> DataFrame:
    """Payments spread over the lines of the invoice they pay."""
    return receivables.prorate_payments(_lines(spark, d))


def convert_currency(spark: SparkSession, d: str) -> DataFrame:
    """Foreign-currency line amounts in EUR at the rate valid on their date."""
    return lookups.convert_currency(_lines(spark, d), load(spark, d, "fx_rates"))


def rate_overlaps(spark: SparkSession, d: str) -> DataFrame:
    """Reversed or overlapping exchange-rate periods."""
    return lookups.rate_overlaps(load(spark, d, "fx_rates"))


def account_closure(spark: SparkSession, d: str) -> DataFrame:
    """Ancestors, depth and path of every account; cycles flagged."""
    return hierarchy_closure(load(spark, d, "accounts"))


def _open_items(spark: SparkSession, d: str) -> DataFrame:
    return receivables.open_items(_lines(spark, d), load(spark, d, "accounts"))


def allocate_fifo(spark: SparkSession, d: str) -> DataFrame:
    """Open credits applied first in first out to open debits per partner account."""
    return receivables.allocate_fifo(_open_items(spark, d))


def auto_lettering_batch(spark: SparkSession, d: str) -> DataFrame:
    """Automatic matching by origin and equal amount; writes matches and the updated open amounts."""
    out = new_run_dir(spark, "auto_lettering")
    pairs = materialize(receivables.auto_letter(_open_items(spark, d)), f"{out}/matches")
    matched = pairs.select(F.col("debit_line_id").alias("line_id")).unionByName(pairs.select(F.col("credit_line_id").alias("line_id")))
    lines = L.distinct_lines(_lines(spark, d)).join(matched.withColumn("_m", F.lit(True)), "line_id", "left")
    lines = lines.withColumn("amount_remaining", F.when(F.col("_m"), F.lit(0).cast("decimal(20,2)")).otherwise(F.col("amount_remaining"))).drop("_m")
    materialize(lines, f"{out}/ledger_lines")
    return pairs


def letter_balanced_runs(spark: SparkSession, d: str) -> DataFrame:
    """Runs of consecutive open lines per partner account that balance to zero."""
    return receivables.letter_balanced_runs(_open_items(spark, d))


def reconcile_groups(spark: SparkSession, d: str) -> DataFrame:
    """Reconciliation groups from FIFO allocations and automatic matches."""
    items = _open_items(spark, d)
    edges = receivables.allocate_fifo(items).select("debit_line_id", "credit_line_id").unionByName(
        receivables.auto_letter(items).select("debit_line_id", "credit_line_id")
    )
    return receivables.reconcile_groups(edges)


def fx_gain_loss(spark: SparkSession, d: str) -> DataFrame:
    """Exchange gains and losses on automatically matched foreign-currency pairs."""
    pairs = receivables.auto_letter(_open_items(spark, d))
    return receivables.fx_gain_loss(pairs, _lines(spark, d))


# DuckDB statements of the same results.

_DL = "(SELECT DISTINCT ON (line_id) * FROM ledger_lines)"

CHECK_BALANCED_SQL = f"""
SELECT move_id, sum(debit) AS total_debit, sum(credit) AS total_credit,
       count(*) FILTER (WHERE debit > 0 AND credit > 0) AS both_sides
FROM {_DL} l GROUP BY move_id
HAVING sum(debit) <> sum(credit) OR count(*) FILTER (WHERE debit > 0 AND credit > 0) > 0
"""

LEDGER_CONSISTENCY_SQL = f"""
WITH l AS (SELECT * FROM {_DL} l WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND status IN ('accounted', 'daybook')),
opening AS (SELECT DISTINCT move_id FROM l WHERE journal = 'AN'),
o AS (SELECT *, lower(trim(journal)) AS j, lower(trim(origin)) AS o FROM l WHERE move_id NOT IN (SELECT move_id FROM opening))
SELECT DISTINCT move_id, 'no_currency' AS problem FROM l WHERE currency IS NULL
UNION ALL SELECT move_id, 'no_amount' FROM l GROUP BY move_id HAVING bool_and(coalesce(debit, 0) = 0 AND coalesce(credit, 0) = 0)
UNION ALL SELECT move_id, 'unbalanced' FROM o GROUP BY move_id HAVING coalesce(sum(debit), 0) <> coalesce(sum(credit), 0)
UNION ALL SELECT DISTINCT move_id, 'empty_line' FROM o
  WHERE coalesce(debit, 0) = 0 AND coalesce(credit, 0) = 0 AND coalesce(currency_amount, 0) = 0
UNION ALL SELECT DISTINCT move_id, 'cutoff_dates' FROM o WHERE (cutoff_start IS NULL) <> (cutoff_end IS NULL) OR cutoff_start > cutoff_end
UNION ALL SELECT move_id, 'partners' FROM o GROUP BY move_id HAVING count(DISTINCT partner_id) > 1
UNION ALL SELECT move_id, 'companies' FROM o GROUP BY move_id HAVING count(DISTINCT company) > 1
UNION ALL SELECT DISTINCT a.move_id, 'duplicate_origin' FROM o a JOIN o b USING (j, partner_id, o) WHERE a.move_id <> b.move_id AND a.o <> '' AND a.j <> ''
"""

LEDGER_EXPORT_INCREMENTAL_SQL = f"""
WITH l AS (SELECT * FROM {_DL} l WHERE status IN ('accounted', 'daybook')),
m AS (SELECT move_id, CASE WHEN bool_and(date IS NOT NULL AND created_at IS NOT NULL)
        THEN last_day(max(greatest(date, CAST(created_at AS DATE)))) END AS due FROM l GROUP BY move_id)
SELECT greatest(due, DATE '2022-01-31') AS export_date, company, journal, move_id, line_id, date, account, partner_id, debit, credit
FROM l JOIN m USING (move_id) WHERE due <= DATE '2024-12-31'
"""

GENERAL_LEDGER_SQL = f"""
SELECT account, date, move_id, line_id, partner_id, origin, debit, credit,
       sum(debit - credit) OVER (PARTITION BY account ORDER BY date, move_id, line_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM {_DL} l
WHERE company = 'CO-NORD' AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND status IN ('accounted', 'daybook')
"""

TRIAL_BALANCE_SQL = f"""
WITH RECURSIVE anc(account, ancestor, path) AS (
  SELECT account, account, [account] FROM accounts
  UNION ALL
  SELECT a.account, p.account, list_append(a.path, p.account)
  FROM anc a JOIN accounts x ON x.account = a.ancestor JOIN accounts p ON p.account = x.parent
  WHERE NOT list_contains(a.path, p.account)
), l AS (
  SELECT * FROM {_DL} WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND status IN ('accounted', 'daybook')
)
SELECT company, coalesce(anc.ancestor, l.account) AS account, sum(debit) AS debit, sum(credit) AS credit,
       sum(debit) - sum(credit) AS balance, bool_or(status = 'daybook') AS provisional
FROM l LEFT JOIN anc ON anc.account = l.account
GROUP BY company, coalesce(anc.ancestor, l.account)
"""

COMPARATIVE_BALANCE_SQL = f"""
WITH a AS (
  SELECT company, account,
         sum(CASE WHEN year(date) = 2024 THEN debit - credit ELSE 0 END) AS cur,
         sum(CASE WHEN year(date) = 2023 THEN debit - credit ELSE 0 END) AS pri
  FROM {_DL} WHERE status = 'accounted' AND year(date) IN (2023, 2024) GROUP BY company, account
)
SELECT company, account, cur AS current, pri AS prior, cur - pri AS variation,
       CASE WHEN pri = 0 THEN -1.0 ELSE CAST(cur - pri AS DOUBLE) / CAST(pri AS DOUBLE) END AS ratio
FROM a
"""

AGED_BALANCE_SQL = f"""
WITH i AS (
  SELECT l.company, l.partner_id, l.amount_remaining AS amt,
         DATE '2025-01-01' - coalesce(l.due_date, l.date) AS days
  FROM {_DL} l JOIN accounts a ON a.account = l.account
  WHERE l.status IN ('accounted', 'daybook') AND a.reconcilable AND a.type = 'receivable' AND l.amount_remaining > 0
)
SELECT company, partner_id,
  sum(CASE WHEN days <= 0 THEN amt ELSE 0 END) AS not_due,
  sum(CASE WHEN days BETWEEN 1 AND 30 THEN amt ELSE 0 END) AS d1_30,
  sum(CASE WHEN days BETWEEN 31 AND 60 THEN amt ELSE 0 END) AS d31_60,
  sum(CASE WHEN days BETWEEN 61 AND 90 THEN amt ELSE 0 END) AS d61_90,
  sum(CASE WHEN days BETWEEN 91 AND 120 THEN amt ELSE 0 END) AS d91_120,
  sum(CASE WHEN days BETWEEN 121 AND 150 THEN amt ELSE 0 END) AS d121_150,
  sum(CASE WHEN days BETWEEN 151 AND 180 THEN amt ELSE 0 END) AS d151_180,
  sum(CASE WHEN days > 180 THEN amt ELSE 0 END) AS over_180,
  sum(amt) AS total
FROM i GROUP BY company, partner_id
"""

VAT_STATEMENT_SQL = f"""
SELECT l.company, l.journal, l.tax_code,
  sum(CASE WHEN coalesce(a.type, '') <> 'tax' THEN CASE WHEN l.journal = 'SAL' THEN credit - debit ELSE debit - credit END ELSE 0 END) AS base,
  sum(CASE WHEN a.type = 'tax' THEN CASE WHEN l.journal = 'SAL' THEN credit - debit ELSE debit - credit END ELSE 0 END) AS tax
FROM {_DL} l LEFT JOIN accounts a ON a.account = l.account
WHERE l.status = 'accounted' AND l.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND l.tax_code IS NOT NULL AND l.journal IN ('SAL', 'PUR')
GROUP BY l.company, l.journal, l.tax_code
"""

FISCAL_PERIOD_TOTALS_SQL = f"""
WITH p AS (
  SELECT strftime(d, '%Y-%m') AS period, CAST(d AS DATE) AS period_start, CAST(last_day(d) AS DATE) AS period_end
  FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)
), c AS (SELECT DISTINCT company FROM ledger_lines),
t AS (
  SELECT company, strftime(date, '%Y-%m') AS period, count(*) AS n, sum(debit) AS debit, sum(credit) AS credit
  FROM {_DL} WHERE date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
)
SELECT c.company, p.period, p.period_start, p.period_end, coalesce(t.n, 0) AS line_count,
       coalesce(t.debit, 0) AS debit, coalesce(t.credit, 0) AS credit
FROM c CROSS JOIN p LEFT JOIN t ON t.company = c.company AND t.period = p.period
"""

CONSOLIDATE_LINES_SQL = f"""
WITH g AS (
  SELECT move_id, account, partner_id, tax_code, cutoff_start, cutoff_end, sum(debit) - sum(credit) AS net
  FROM {_DL} GROUP BY ALL HAVING sum(debit) - sum(credit) <> 0
)
SELECT move_id,
       CAST(row_number() OVER (PARTITION BY move_id ORDER BY account NULLS FIRST, partner_id NULLS FIRST,
            tax_code NULLS FIRST, cutoff_start NULLS FIRST, cutoff_end NULLS FIRST) AS INTEGER) AS sequence,
       account, partner_id, tax_code, cutoff_start, cutoff_end,
       CASE WHEN net > 0 THEN net ELSE 0 END AS debit, CASE WHEN net < 0 THEN -net ELSE 0 END AS credit
FROM g
"""

REVERSE_MOVES_SQL = f"""
SELECT line_id, move_id, company, journal, account, partner_id, DATE '2025-01-01' AS date,
       credit AS debit, debit AS credit, 'REV-' || CAST(move_id AS VARCHAR) AS origin
FROM {_DL} WHERE journal = 'OD' AND status = 'accounted' AND date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""

PARTNER_BALANCES_SQL = f"""
SELECT l.partner_id, l.company, sum(debit) - sum(credit) AS balance, sum(amount_remaining) AS open,
       sum(CASE WHEN coalesce(due_date, date) <= DATE '2025-01-01' THEN amount_remaining ELSE 0 END) AS due
FROM {_DL} l JOIN accounts a ON a.account = l.account
WHERE l.status IN ('accounted', 'daybook') AND a.use_for_partner_balance AND l.partner_id IS NOT NULL
  AND l.date <= DATE '2025-01-01'
GROUP BY l.partner_id, l.company
"""

ASSIGN_SEQUENCE_SQL = """
WITH m AS (
  SELECT move_id, min(company) AS company, min(journal) AS journal, min(date) AS date
  FROM ledger_lines WHERE status = 'accounted' GROUP BY move_id
)
SELECT move_id, company, journal,
       journal || '-' || CAST(year(date) AS VARCHAR) || '-' ||
       lpad(CAST(row_number() OVER (PARTITION BY company, journal, year(date) ORDER BY date, move_id) AS VARCHAR), 6, '0') AS number
FROM m
"""

LATE_INTEREST_SQL = f"""
WITH i AS (
  SELECT * FROM {_DL} WHERE status = 'accounted' AND account = '411000' AND amount_remaining > 0
    AND due_date < DATE '2025-01-01' AND journal = 'SAL'
), t AS (SELECT move_id, sum(credit) AS tax FROM {_DL} WHERE account LIKE '445%' GROUP BY move_id),
p AS (
  SELECT i.line_id, i.partner_id, DATE '2025-01-01' - i.due_date AS days,
         i.amount_remaining * (i.debit - coalesce(t.tax, 0)) / i.debit AS principal
  FROM i LEFT JOIN t USING (move_id)
)
SELECT line_id, partner_id, CAST(days AS INTEGER) AS days, round(principal, 2) AS principal,
       round(principal * 0.10 * days / 365, 2) AS interest
FROM p WHERE round(principal * 0.10 * days / 365, 2) <> 0
"""

DOUBTFUL_DEBTS_SQL = f"""
SELECT line_id, partner_id, company, amount_remaining AS amount,
       CAST(amount_remaining AS DOUBLE) / CAST(debit AS DOUBLE) AS share
FROM {_DL} WHERE status IN ('accounted', 'daybook') AND account = '411000' AND journal = 'SAL'
  AND amount_remaining > 0 AND due_date < DATE '2024-07-01'
"""

PAYMENT_RUN_SQL = f"""
WITH b AS (
  SELECT l.* FROM {_DL} l LEFT JOIN partners p ON p.partner_id = l.partner_id
  WHERE l.status = 'accounted' AND l.account = '401000'
    AND NOT coalesce(p.blocked_until >= DATE '2024-12-31', false)
), g AS (
  SELECT company, partner_id, currency,
         -sum(amount_remaining) FILTER (WHERE amount_remaining > 0 OR (amount_remaining < 0 AND coalesce(due_date, date) <= DATE '2024-12-31')) AS amount,
         count(*) FILTER (WHERE amount_remaining < 0 AND coalesce(due_date, date) <= DATE '2024-12-31') AS term_count
  FROM b GROUP BY company, partner_id, currency
)
SELECT * FROM g WHERE term_count > 0 AND amount > 0
"""

BLOCK_LATE_CUSTOMERS_SQL = f"""
WITH late AS (
  SELECT DISTINCT partner_id FROM {_DL} WHERE status IN ('accounted', 'daybook') AND account = '411000'
    AND amount_remaining > 0 AND due_date + 30 <= DATE '2025-01-01'
)
SELECT partner_id, 'late' AS reason FROM partners WHERE partner_id IN (SELECT partner_id FROM late)
UNION ALL
SELECT partner_id, 'parent late' FROM partners
WHERE parent_id IN (SELECT partner_id FROM late WHERE partner_id IS NOT NULL)
  AND partner_id NOT IN (SELECT partner_id FROM late WHERE partner_id IS NOT NULL)
"""

CONVERT_CURRENCY_SQL = f"""
WITH l AS (SELECT line_id, currency, currency_amount, date, upper(trim(currency)) AS cur FROM {_DL} WHERE currency IS NOT NULL),
r AS (SELECT upper(trim(from_currency)) AS f, upper(trim(to_currency)) AS t, valid_from, valid_to, rate FROM fx_rates),
d AS (
  SELECT l.line_id, r.rate, row_number() OVER (PARTITION BY l.line_id ORDER BY r.valid_from DESC, r.rate) AS k
  FROM l JOIN r ON r.f = l.cur AND r.t = 'EUR' AND r.valid_from <= l.date AND (r.valid_to IS NULL OR l.date <= r.valid_to)
), i AS (
  SELECT l.line_id, r.rate, row_number() OVER (PARTITION BY l.line_id ORDER BY r.valid_from DESC, r.rate) AS k
  FROM l JOIN r ON r.f = 'EUR' AND r.t = l.cur AND r.valid_from <= l.date AND (r.valid_to IS NULL OR l.date <= r.valid_to)
), j AS (
  SELECT l.*, d.rate AS dr, i.rate AS ir FROM l
  LEFT JOIN d ON d.line_id = l.line_id AND d.k = 1 LEFT JOIN i ON i.line_id = l.line_id AND i.k = 1
), x AS (
  SELECT *, CASE WHEN cur = 'EUR' THEN 1
                 WHEN dr IS NOT NULL THEN CASE WHEN dr <> 0 THEN round(dr, 6) END
                 WHEN ir IS NOT NULL THEN CASE WHEN ir <> 0 THEN round(round(1 / CAST(ir AS DECIMAL(38, 18)), 8), 6) END END AS rate,
            CASE WHEN cur = 'EUR' THEN NULL
                 WHEN dr IS NOT NULL THEN CASE WHEN dr = 0 THEN 'zero rate' END
                 WHEN ir IS NOT NULL THEN CASE WHEN ir = 0 THEN 'zero rate' END
                 ELSE 'missing rate' END AS reason
  FROM j
)
SELECT line_id, currency, currency_amount, rate,
       CASE WHEN cur = 'EUR' THEN currency_amount ELSE round(currency_amount * rate, 2) END AS amount_eur, reason
FROM x
"""

RATE_OVERLAPS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rid, upper(trim(from_currency)) AS f, upper(trim(to_currency)) AS t FROM fx_rates)
SELECT from_currency, to_currency, valid_from, valid_to, rate, 'reversed' AS reason FROM r WHERE valid_to < valid_from
UNION ALL
SELECT a.from_currency, a.to_currency, a.valid_from, a.valid_to, a.rate, 'overlaps' FROM r a
WHERE NOT coalesce(a.valid_to < a.valid_from, false) AND EXISTS (
  SELECT 1 FROM r b WHERE b.f = a.f AND b.t = a.t AND b.rid <> a.rid AND NOT coalesce(b.valid_to < b.valid_from, false)
    AND a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31') AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31'))
"""

AUTO_LETTERING_BATCH_SQL = """
WITH l AS (SELECT l.*, trim(origin) AS o FROM (SELECT DISTINCT ON (line_id) * FROM ledger_lines) l JOIN accounts a USING (account)
           WHERE l.status IN ('accounted', 'daybook') AND a.reconcilable AND l.amount_remaining <> 0 AND l.partner_id IS NOT NULL
             AND l.origin IS NOT NULL AND trim(l.origin) <> ''),
k AS (SELECT *, abs(amount_remaining) AS amt, amount_remaining > 0 AS is_d,
             row_number() OVER (PARTITION BY company, account, partner_id, o, abs(amount_remaining), amount_remaining > 0 ORDER BY date, line_id) AS k FROM l)
SELECT d.line_id AS debit_line_id, c.line_id AS credit_line_id, d.company, d.account, d.partner_id, d.o AS origin, d.amt AS amount
FROM k d JOIN k c ON d.is_d AND NOT c.is_d AND d.company = c.company AND d.account = c.account AND d.partner_id = c.partner_id
  AND d.o = c.o AND d.amt = c.amt AND d.k = c.k
"""
