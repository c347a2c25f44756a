"""Stock jobs over ``stock_moves`` (with ``products`` and ``order_lines`` where needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import stock as S
from tessera.sources.tables import load


def _mv(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "stock_moves")


def stock_history(spark: SparkSession, d: str) -> DataFrame:
    """Monthly stock history of 2024 per product."""
    return S.stock_history(_mv(spark, d), 2024)


def stock_levels(spark: SparkSession, d: str) -> DataFrame:
    """Current and future stock per product and location node."""
    return S.stock_levels(_mv(spark, d))


def stock_availability(spark: SparkSession, d: str) -> DataFrame:
    """Stock availability per product."""
    return S.stock_availability(_mv(spark, d), load(spark, d, "order_lines"))


def moving_average_cost(spark: SparkSession, d: str) -> DataFrame:
    """Moving average unit cost after every receipt and issue."""
    return S.moving_average_cost(_mv(spark, d))


def weighted_average_price(spark: SparkSession, d: str) -> DataFrame:
    """Weighted average purchase price per product."""
    return S.weighted_average_price(_mv(spark, d))


def stock_valuation(spark: SparkSession, d: str) -> DataFrame:
    """Stock valuation at 2024-12-31 at the last purchase price."""
    return S.stock_valuation(_mv(spark, d), load(spark, d, "products"), "2024-12-31")


def reorder_proposals(spark: SparkSession, d: str) -> DataFrame:
    """Replenishment proposals below the minimum stock rule."""
    return S.reorder_proposals(_mv(spark, d), load(spark, d, "products"))


def allocate_stock(spark: SparkSession, d: str) -> DataFrame:
    """Stock allocated to open sale demand."""
    return S.allocate_stock(_mv(spark, d), load(spark, d, "order_lines"))


def projected_stock(spark: SparkSession, d: str) -> DataFrame:
    """Projected stock after planned moves, from 2024-12-31."""
    return S.projected_stock(_mv(spark, d), "2024-12-31")


def forecast_demand(spark: SparkSession, d: str) -> DataFrame:
    """Monthly demand forecast for 2025 as of 2025-01-15."""
    return S.forecast_demand(_mv(spark, d), load(spark, d, "products"), "2025-01-15")


def mrp_weekly(spark: SparkSession, d: str) -> DataFrame:
    """Weekly planned quantities per product and line type."""
    return S.mrp_weekly(_mv(spark, d))


def supplier_rating(spark: SparkSession, d: str) -> DataFrame:
    """Supplier quality ratings."""
    return S.supplier_rating(_mv(spark, d))


def assign_lots(spark: SparkSession, d: str) -> DataFrame:
    """Outgoing lines split over lots first in first out, with expired lots flagged."""
    return S.assign_lots(_mv(spark, d), "fifo")


def trace_lots(spark: SparkSession, d: str) -> DataFrame:
    """Root ancestor lots through production links."""
    return S.trace_lots(S.lot_links(_mv(spark, d)))


def mrp_run(spark: SparkSession, d: str) -> DataFrame:
    """Material planning proposals from 2024-12-31."""
    return S.mrp_run(_mv(spark, d), load(spark, d, "order_lines"), load(spark, d, "products"), "2024-12-31")


def trade_declaration(spark: SparkSession, d: str) -> DataFrame:
    """Monthly intra-EU declaration of goods and services, move by move."""
    return S.trade_declaration(_mv(spark, d), load(spark, d, "partners"), load(spark, d, "products"))


# DuckDB statements of the same results.

_DM = "(SELECT DISTINCT ON (line_id) * FROM stock_moves)"
_V = "('SUPPLIERS', 'CUSTOMERS', 'INVENTORY_LOSS', 'PRODUCTION')"

STOCK_LEVELS_SQL = f"""
WITH d AS (
  SELECT product, to_location AS loc, qty AS delta, status FROM {_DM} WHERE status IN ('realized', 'planned') AND to_location NOT IN {_V}
  UNION ALL
  SELECT product, from_location, -qty, status FROM {_DM} WHERE status IN ('realized', 'planned') AND from_location NOT IN {_V}
), leaf AS (
  SELECT product, loc, sum(CASE WHEN status = 'realized' THEN delta ELSE 0 END) AS cur, sum(delta) AS fut FROM d GROUP BY 1, 2
), n AS (
  SELECT product, array_to_string(list_slice(string_split(loc, '/'), 1, k), '/') AS node, cur, fut
  FROM leaf, range(1, 10) r(k) WHERE k <= len(string_split(loc, '/'))
)
SELECT product, node AS location, sum(cur) AS current_qty, sum(fut) AS future_qty FROM n GROUP BY 1, 2
"""

WEIGHTED_AVERAGE_PRICE_SQL = f"""
SELECT product, sum(qty) AS received_qty,
       CASE WHEN sum(qty) = 0 THEN 0 ELSE round(sum(unit_price * qty) / sum(qty), 4) END AS wap
FROM {_DM} WHERE status = 'realized' AND from_location IN {_V} AND to_location NOT IN {_V} GROUP BY product
"""

REORDER_PROPOSALS_SQL = f"""
WITH s AS (
  SELECT product, sum(delta) AS real FROM (
    SELECT product, qty AS delta FROM {_DM} WHERE status = 'realized' AND to_location NOT IN {_V}
    UNION ALL SELECT product, -qty FROM {_DM} WHERE status = 'realized' AND from_location NOT IN {_V}) GROUP BY product
), p AS (SELECT p.*, coalesce(s.real, 0) AS st FROM products p LEFT JOIN s USING (product) WHERE product_type = 'storable'),
q AS (SELECT *, greatest(CASE WHEN ideal_qty > 0 THEN ideal_qty ELSE min_qty END - st, reorder_qty) AS g FROM p)
SELECT product, st AS stock, min_qty, CASE WHEN max_qty IS NOT NULL THEN least(g, max_qty - st) ELSE g END AS proposal
FROM q WHERE st < min_qty
"""

SUPPLIER_RATING_SQL = f"""
WITH p AS (
  SELECT partner_id, product, sum(qty) AS received, sum(CASE WHEN conforming THEN qty ELSE 0 END) AS ok
  FROM {_DM} WHERE status = 'realized' AND from_location = 'SUPPLIERS' AND partner_id IS NOT NULL AND conforming IS NOT NULL
  GROUP BY 1, 2 HAVING sum(qty) > 0
), r AS (SELECT *, round(5 * ok / received, 2) AS pr FROM p)
SELECT partner_id, sum(received) AS received, round(sum(pr * received) / sum(received), 2) AS rating,
       round(round(sum(pr * received) / sum(received), 2) * 2, 0) / 2 AS stars
FROM r GROUP BY partner_id
"""

PROJECTED_STOCK_SQL = f"""
WITH s AS (
  SELECT product, sum(delta) AS start FROM (
    SELECT product, qty AS delta FROM {_DM} WHERE status = 'realized' AND date <= DATE '2024-12-31' AND to_location NOT IN {_V}
    UNION ALL SELECT product, -qty FROM {_DM} WHERE status = 'realized' AND date <= DATE '2024-12-31' AND from_location NOT IN {_V})
  GROUP BY product
), e AS (
  SELECT product, line_id, date, CASE WHEN from_location IN {_V} THEN 0 ELSE 1 END AS kind,
         CASE WHEN from_location IN {_V} THEN qty ELSE -qty END AS change
  FROM {_DM} WHERE status = 'planned'
    AND ((from_location IN {_V} AND to_location NOT IN {_V}) OR (from_location NOT IN {_V} AND to_location IN {_V}))
)
SELECT e.product, line_id, date, change,
       coalesce(s.start, 0) + sum(change) OVER (PARTITION BY e.product ORDER BY date, kind, line_id ROWS UNBOUNDED PRECEDING) AS projected
FROM e LEFT JOIN s USING (product)
"""

_DELTAS = f"""(SELECT product, to_location AS location, qty AS delta, status, date FROM {_DM} WHERE to_location NOT IN {_V}
              UNION ALL SELECT product, from_location, -qty, status, date FROM {_DM} WHERE from_location NOT IN {_V})"""

STOCK_AVAILABILITY_SQL = f"""
WITH s AS (SELECT product, sum(CASE WHEN status = 'realized' THEN delta ELSE 0 END) AS r, sum(delta) AS f FROM (SELECT product, to_location AS location, qty AS delta, status, date FROM {_DM} WHERE to_location NOT IN {_V}
              UNION ALL SELECT product, from_location, -qty, status, date FROM {_DM} WHERE from_location NOT IN {_V}) WHERE status IN ('realized', 'planned') GROUP BY 1),
res AS (SELECT product, sum(qty) AS q FROM {_DM} WHERE status = 'planned' AND from_location NOT IN {_V} AND to_location = 'CUSTOMERS' GROUP BY 1),
o AS (SELECT product, sum(CASE WHEN order_kind = 'sale' THEN qty - coalesce(delivered_qty, 0) ELSE 0 END) AS us,
             sum(CASE WHEN order_kind = 'purchase' THEN qty - coalesce(delivered_qty, 0) ELSE 0 END) AS up
      FROM (SELECT DISTINCT ON (order_id, sequence) * FROM order_lines) WHERE status = 'confirmed' AND line_type = 'normal' AND qty - coalesce(delivered_qty, 0) > 0 GROUP BY 1),
p AS (SELECT product FROM stock_moves WHERE product IS NOT NULL UNION SELECT product FROM order_lines WHERE product IS NOT NULL)
SELECT p.product, coalesce(r, 0) AS real_qty, coalesce(f, 0) AS future_qty, coalesce(res.q, 0) AS reserved_qty,
       coalesce(us, 0) AS undelivered_sales, coalesce(up, 0) AS unreceived_purchases, coalesce(r, 0) - coalesce(res.q, 0) AS available_qty
FROM p LEFT JOIN s USING (product) LEFT JOIN res USING (product) LEFT JOIN o USING (product)
"""

STOCK_VALUATION_SQL = f"""
WITH q AS (SELECT product, location, sum(delta) AS qty FROM (SELECT product, to_location AS location, qty AS delta, status, date FROM {_DM} WHERE to_location NOT IN {_V}
              UNION ALL SELECT product, from_location, -qty, status, date FROM {_DM} WHERE from_location NOT IN {_V}) WHERE status = 'realized' AND date <= DATE '2024-12-31' GROUP BY 1, 2 HAVING sum(delta) <> 0),
lp AS (SELECT product, arg_max(unit_price, (date, line_id)) AS lp FROM {_DM} WHERE status = 'realized' AND date <= DATE '2024-12-31' AND from_location = 'SUPPLIERS' GROUP BY 1)
SELECT q.product, location, qty, coalesce(lp.lp, p.cost_price) AS price, round(qty * coalesce(lp.lp, p.cost_price), 2) AS value
FROM q LEFT JOIN lp USING (product) LEFT JOIN products p USING (product)
"""

ALLOCATE_STOCK_SQL = f"""
WITH s AS (SELECT product, greatest(sum(delta), 0) AS supply FROM (SELECT product, to_location AS location, qty AS delta, status, date FROM {_DM} WHERE to_location NOT IN {_V}
              UNION ALL SELECT product, from_location, -qty, status, date FROM {_DM} WHERE from_location NOT IN {_V}) WHERE status = 'realized' GROUP BY 1),
d AS (SELECT order_id, sequence, product, order_date, qty - coalesce(delivered_qty, 0) AS need
      FROM (SELECT DISTINCT ON (order_id, sequence) * FROM order_lines)
      WHERE order_kind = 'sale' AND status = 'confirmed' AND line_type = 'normal' AND qty - coalesce(delivered_qty, 0) > 0),
r AS (SELECT *, sum(need) OVER (PARTITION BY product ORDER BY order_date, order_id, sequence ROWS UNBOUNDED PRECEDING) - need AS before FROM d)
SELECT order_id, sequence, r.product, need, least(need, greatest(0, coalesce(s.supply, 0) - before)) AS allocated FROM r LEFT JOIN s USING (product)
"""

MRP_WEEKLY_SQL = f"""
WITH m AS (SELECT product, CASE WHEN from_location IN {_V} AND to_location NOT IN {_V} THEN 'receipt'
                               WHEN from_location NOT IN {_V} AND to_location IN {_V} THEN 'delivery' ELSE 'transfer' END AS line_type,
                  CAST(date_trunc('week', date) AS DATE) AS week_start, qty FROM {_DM} WHERE status = 'planned'),
b AS (SELECT min(week_start) AS lo, max(week_start) AS hi FROM m),
w AS (SELECT CAST(generate_series AS DATE) AS week_start FROM b, generate_series(b.lo, b.hi, INTERVAL 7 DAY)),
pt AS (SELECT DISTINCT product, line_type FROM m),
agg AS (SELECT product, line_type, week_start, sum(qty) AS qty FROM m GROUP BY ALL)
SELECT pt.product, pt.line_type, w.week_start, coalesce(agg.qty, 0) AS qty FROM pt CROSS JOIN w LEFT JOIN agg USING (product, line_type, week_start)
"""

STOCK_HISTORY_SQL = f"""
WITH m AS (SELECT * FROM {_DM} WHERE status = 'realized'),
p AS (SELECT DISTINCT product FROM m),
months AS (SELECT strftime(d, '%Y-%m') AS month, row_number() OVER (ORDER BY d) - 1 AS mi
           FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
f AS (SELECT product, strftime(date, '%Y-%m') AS month,
             from_location IN {_V} AND to_location NOT IN {_V} AS rin, from_location NOT IN {_V} AND to_location IN {_V} AS rout, move_id, qty, unit_price
      FROM m WHERE (from_location IN {_V}) <> (to_location IN {_V})),
a AS (SELECT product, month, count(DISTINCT CASE WHEN rin THEN move_id END) AS in_moves, count(DISTINCT CASE WHEN rout THEN move_id END) AS out_moves,
             sum(CASE WHEN rin THEN qty ELSE 0 END) AS in_qty, sum(CASE WHEN rout THEN qty ELSE 0 END) AS out_qty,
             sum(CASE WHEN rin THEN unit_price ELSE 0 END) AS in_price, sum(CASE WHEN rout THEN unit_price ELSE 0 END) AS out_price
      FROM f GROUP BY 1, 2),
s AS (SELECT p.product, months.month, mi, coalesce(in_moves, 0) AS in_moves, coalesce(out_moves, 0) AS out_moves, coalesce(in_qty, 0) AS in_qty,
             coalesce(out_qty, 0) AS out_qty, coalesce(in_price, 0) AS in_price, coalesce(out_price, 0) AS out_price
      FROM p CROSS JOIN months LEFT JOIN a ON a.product = p.product AND a.month = months.month),
w AS (SELECT *, round(coalesce(sum(out_qty) OVER (PARTITION BY product ORDER BY mi ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), 0) / 12, 4) AS avg_out_12 FROM s),
cur AS (SELECT * FROM w WHERE mi >= 12),
t AS (SELECT product, sum(in_moves) AS in_moves, sum(out_moves) AS out_moves, sum(in_qty) AS in_qty, sum(out_qty) AS out_qty,
             sum(in_price) AS in_price, sum(out_price) AS out_price FROM cur GROUP BY 1)
SELECT product, month, in_moves, out_moves, in_qty, out_qty, in_price, out_price, avg_out_12 FROM cur
UNION ALL SELECT product, 'Total', in_moves, out_moves, in_qty, out_qty, in_price, out_price, NULL FROM t
UNION ALL SELECT product, 'Average', round(in_moves / 12, 4), round(out_moves / 12, 4), round(in_qty / 12, 4), round(out_qty / 12, 4),
                 round(in_price / 12, 4), round(out_price / 12, 4), NULL FROM t
"""
