"""Jobs that look ahead from the ledger: the cash forecast and the balances after the year-end adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import assets, closing, ledger, orders, treasury
from tessera.plans.orders import NET_LINES_SQL, ORDER_RATES_SQL
from tessera.session import cut_lineage
from tessera.sources.published import publish
from tessera.sources.tables import load

YEAR = 2024
YEAR_END = f"{YEAR}-12-31"


def cash_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Weekly bank balances from the end of 2024 on; publishes them and the orders left out for lack of a rate."""
    waiting = cut_lineage(orders.open_orders(load(spark, d, "order_lines"), load(spark, d, "fx_rates")))
    publish(waiting.filter("total is null").select("order_id", "company", "currency", "uninvoiced"), "cash_forecast_left_out")
    dues = treasury.order_dues(waiting.filter("total is not null"), load(spark, d, "payment_conditions"), YEAR_END)
    return publish(treasury.cash_forecast(load(spark, d, "ledger_lines"), load(spark, d, "accounts"), dues, YEAR_END), "cash_forecast")


def year_end_adjusted_balance(spark: SparkSession, d: str) -> DataFrame:
    """Account balances of 2024 before and after depreciation, accruals and cut-offs.

    Publishes the adjusting entries, their reversals and the orders left out
    for lack of an exchange rate.
    """
    lines = load(spark, d, "ledger_lines")
    accruals = cut_lineage(orders.order_accruals(load(spark, d, "order_lines"), load(spark, d, "fx_rates"), YEAR_END))
    publish(accruals.filter("amount is null").select("order_id", "company", "currency").distinct(), "accruals_left_out")
    depreciation = assets.depreciation_posting(load(spark, d, "assets"), f"{YEAR}-01-01", YEAR_END)
    entries = publish(closing.adjusting_entries(depreciation, accruals, ledger.cut_off(lines, YEAR_END), YEAR), "adjusting_entries")
    publish(closing.reversing_entries(entries, YEAR), "adjusting_reversals", ["adjusting_entries"])
    return closing.adjusted_balances([lines, load(spark, d, "adjustment_lines")], entries, YEAR)


# DuckDB statement of the same result.

CASH_FORECAST_SQL = f"""
WITH l AS (
  SELECT l.*, a.type, coalesce(due_date, date) AS due FROM (SELECT DISTINCT ON (line_id) * FROM ledger_lines) l JOIN accounts a USING (account)
  WHERE date <= DATE '2024-12-31' AND status IN ('accounted', 'daybook') AND a.type IN ('cash', 'receivable', 'payable')
), c AS (
  SELECT order_id, arg_min(trim(payment_condition), sequence) AS condition FROM order_lines WHERE trim(payment_condition) <> '' GROUP BY 1
), w AS (
  SELECT order_id, max(order_kind) AS kind, sum(round(CAST(qty - coalesce(invoiced_qty, 0) AS DECIMAL(12,4)) * np * (1 + tax_rate), 2)) AS uninvoiced
  FROM {NET_LINES_SQL} WHERE status = 'confirmed' AND qty > coalesce(invoiced_qty, 0) GROUP BY 1
), o AS (
  SELECT w.order_id, kind, r.company, c.condition, round(CAST(uninvoiced AS DECIMAL(19, 2)) * r.rate, 2) AS total
  FROM w JOIN {ORDER_RATES_SQL} r USING (order_id) LEFT JOIN c USING (order_id) WHERE r.rate IS NOT NULL
), t AS (
  SELECT o.*, p.sequence, p.type, n, unit, day, max(p.sequence) OVER (PARTITION BY order_id) AS last, round(total * percentage * 0.01, 2) AS part
  FROM o JOIN payment_conditions p ON trim(p.condition) = o.condition
), u AS (
  SELECT *, CASE WHEN unit = 'months' THEN CAST(DATE '2024-12-31' + to_months(n) AS DATE) ELSE CAST(DATE '2024-12-31' + n AS DATE) END AS m FROM t
), dues AS (
  SELECT company, kind, CASE type WHEN 'net' THEN m WHEN 'end_of_month_n_days' THEN m WHEN 'n_days_end_of_month' THEN last_day(m)
                                  ELSE CAST(last_day(m) + coalesce(day, 0) AS DATE) END AS due,
         CASE WHEN sequence = last THEN total - sum(CASE WHEN sequence <> last THEN part ELSE 0 END) OVER (PARTITION BY order_id) ELSE part END AS amount FROM u
  UNION ALL SELECT company, kind, DATE '2024-12-31', total FROM o WHERE condition IS NULL OR condition NOT IN (SELECT trim(condition) FROM payment_conditions)
), f AS (
  SELECT company, greatest(date_trunc('week', due), DATE '2024-12-30') AS week_start, CASE WHEN type = 'receivable' THEN amount_remaining ELSE 0 END AS receipts,
         CASE WHEN type = 'payable' THEN -amount_remaining ELSE 0 END AS payments FROM l WHERE type <> 'cash'
  UNION ALL SELECT company, greatest(date_trunc('week', due), DATE '2024-12-30'), CASE WHEN kind = 'sale' THEN amount ELSE 0 END,
                   CASE WHEN kind = 'sale' THEN 0 ELSE amount END FROM dues
), s AS (SELECT company, week_start, sum(receipts) AS receipts, sum(payments) AS payments FROM f GROUP BY 1, 2),
k AS (SELECT company, sum(CASE WHEN type = 'cash' THEN debit - credit ELSE 0 END) AS opening
      FROM (SELECT company, type, debit, credit FROM l UNION ALL SELECT company, '', 0, 0 FROM o) GROUP BY 1),
weeks AS (SELECT unnest(generate_series(DATE '2024-12-30', greatest(DATE '2024-12-30', (SELECT max(week_start) FROM s WHERE receipts <> 0 OR payments <> 0)), INTERVAL 7 DAY)) AS week_start)
SELECT k.company, CAST(weeks.week_start AS DATE) AS week_start, coalesce(receipts, 0) AS receipts, coalesce(payments, 0) AS payments,
       opening + sum(coalesce(receipts, 0) - coalesce(payments, 0)) OVER (PARTITION BY k.company ORDER BY weeks.week_start) AS balance
FROM k CROSS JOIN weeks LEFT JOIN s ON s.company = k.company AND s.week_start = weeks.week_start
"""
