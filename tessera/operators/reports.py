"""Ledger reports and configurable statements.

* printed journals with subtotals (grouping sets, one pass over the lines);
* analytic allocation of journal lines by template, and the analytic balance;
* statement grids: cells summing ledger amounts over account sets, then
  percentage and formula cells resolved in dependency order;
* the yearly fees declaration, move templates and indicator evaluation.

Layouts, templates and rules are small configuration tables; facts are
aggregated before they meet them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY
from tessera.operators.ledger import POSTED, distinct_lines, in_years

JOURNAL_KINDS = {
    # kind -> (line filter as SQL, grouping columns from outer to inner)
    "by_date_partner_move": (None, ["journal", "date", "partner_id", "move_id"]),
    "cash": ("account LIKE '53%'", ["journal", "date", "move_id"]),
    "payment_differences": ("account IN ('658000', '758000', '666000', '766000')", ["journal", "account", "move_id"]),
    "by_account": (None, ["account", "date", "move_id"]),
    "cheque_deposits": ("account LIKE '5112%'", ["date", "move_id"]),
}


def journal_report(lines: DataFrame, kind: str, start: str, end: str, statuses: Sequence[str] = POSTED) -> DataFrame:
    """One printed journal with a subtotal at every grouping level and a grand total.

    Rows carry ``level`` (0 = detail of the innermost group, up to the number
    of grouping columns for the grand total), computed by ``rollup`` in one
    aggregate over the filtered lines.
    """
    cond, groups = JOURNAL_KINDS[kind]
    sel = distinct_lines(
        lines.filter(F.col("status").isin(list(statuses)) & (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date")))
    )
    if cond is not None:
        sel = sel.filter(cond)
    agg = sel.rollup(*groups).agg(
        F.sum("debit").cast(MONEY).alias("debit"), F.sum("credit").cast(MONEY).alias("credit"), F.count(F.lit(1)).alias("line_count"),
        F.grouping_id().alias("_gid"),
    )
    level = F.lit(0)
    for i, _ in enumerate(groups):
        level = level + F.when(F.col("_gid").bitwiseAND(F.lit(1 << i)) > 0, 1).otherwise(0)
    return agg.select(F.lit(kind).alias("report"), *groups, "debit", "credit", (F.col("debit") - F.col("credit")).cast(MONEY).alias("balance"), "line_count", level.cast("int").alias("level"))


def allocate_analytic(lines: DataFrame, templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Analytic lines: amount x pct / 100 per axis and analytic account (0 when the amount is not positive).

    ``templates``: ``account, axis, analytic_account, pct``.  Returns
    ``(analytic_lines, template_errors)``; a template whose axis does not total
    100 is reported and not used.  See ``reallocate_analytic`` for lines that
    have an allocation already.
    """
    totals = templates.groupBy("account", "axis").agg(F.sum("pct").alias("total"))
    errors = totals.filter(F.col("total") != 100)
    good = templates.join(errors.select("account", "axis"), ["account", "axis"], "left_anti")
    dl = distinct_lines(lines).withColumn("amount", F.abs(F.col("debit") - F.col("credit")))
    j = dl.join(F.broadcast(good), "account")
    value = F.when(F.col("amount") > 0, F.round(F.col("amount") * F.col("pct") / F.lit(100), 2)).otherwise(F.lit(0))
    out = j.select(
        "line_id", "move_id", "company", "journal", "date", "account", "axis", "analytic_account", "pct",
        F.signum(F.col("debit") - F.col("credit")).cast("int").alias("sign"), value.cast(MONEY).alias("amount"),
    )
    return out, errors


def reallocate_analytic(lines: DataFrame, templates: DataFrame, earlier: DataFrame) -> DataFrame:
    """Analytic lines to add to ``earlier`` ones so that ``lines`` stand allocated by ``templates``.

    For each journal line given, the earlier allocation is reversed by lines of
    the opposite sign and the new one follows.  Allocations that stay as they
    are give no lines, so a second run adds nothing.
    """
    names = ["line_id", "move_id", "company", "journal", "date", "account", "axis", "analytic_account", "pct", "amount"]
    new, _ = allocate_analytic(lines, templates)
    old = earlier.join(lines.select("line_id").distinct(), "line_id", "left_semi")
    signed = new.select(*names, "sign").union(old.select(*names, (-F.col("sign")).alias("sign")))
    return signed.groupBy(*names).agg(F.sum("sign").cast("int").alias("sign")).filter("sign != 0")


def analytic_balance(analytic: DataFrame, accounts: DataFrame, detail: bool = False) -> DataFrame:
    """Sum of amount x sign per analytic journal, axis, analytic account and account type (or the line detail)."""
    typed = analytic.join(F.broadcast(accounts.select("account", F.col("type").alias("account_type"))), "account", "left")
    if detail:
        return typed.select("journal", "axis", "analytic_account", "account_type", "line_id", "date", (F.col("amount") * F.col("sign")).cast(MONEY).alias("amount"))
    agg = typed.groupBy("journal", "axis", "analytic_account", "account_type").agg(F.sum(F.col("amount") * F.col("sign")).alias("amount"))
    return agg.select("journal", "axis", "analytic_account", "account_type", F.col("amount").cast(MONEY).alias("amount"))


PERIOD_KINDS = ["period", "prior_year", "before_period"]


def financial_statement(lines: DataFrame, layout: DataFrame, year: int, statuses: Sequence[str] = ("accounted",)) -> DataFrame:
    """Statement cells: each (line, column) sums debit, credit or their difference over an account prefix set.

    ``layout``: ``line, column, prefix, side ('debit'|'credit'|'balance'),
    period_kind ('period'|'prior_year'|'before_period'), negate``.  Lines are
    first summed per (company, account, year bucket); the layout is matched by
    account prefix on those few rows, so the ledger is scanned once.
    """
    dl = distinct_lines(lines.filter(F.col("status").isin(list(statuses))))
    y = F.year("date")
    bucket = F.when(y == year, F.lit("period")).when(y == year - 1, F.lit("prior_year")).when(y < year, F.lit("before_period"))
    sums = dl.withColumn("bucket", bucket).filter(F.col("bucket").isNotNull()).groupBy("company", "account", "bucket").agg(
        F.sum("debit").alias("d"), F.sum("credit").alias("c")
    )
    before = sums.filter(F.col("bucket") != "period").groupBy("company", "account").agg(F.sum("d").alias("d"), F.sum("c").alias("c")).withColumn(
        "bucket", F.lit("before_period")
    )
    sums = sums.filter(F.col("bucket") != "before_period").unionByName(before.select("company", "account", "bucket", "d", "c"))
    lay = layout.withColumnRenamed("period_kind", "bucket")
    # every prefix of the account code, so the layout is matched by an equi-join
    prefixes = F.transform(F.sequence(F.lit(1), F.length("account")), lambda i: F.substring("account", 1, i))
    sums = sums.select("*", F.explode(prefixes).alias("prefix"))
    j = sums.join(F.broadcast(lay), ["prefix", "bucket"])
    value = F.when(F.col("side") == "debit", F.col("d")).when(F.col("side") == "credit", F.col("c")).otherwise(F.col("d") - F.col("c"))
    value = F.when(F.col("negate"), -value).otherwise(value)
    return j.groupBy("company", "line", "column").agg(F.sum(value).cast(MONEY).alias("value"))


def formula_order(rules: Sequence[tuple[str, str, Sequence[str]]]) -> list[list[tuple[str, str]]]:
    """Group formula lines into levels so each level only reads earlier ones; no progress is an error."""
    pending = {line: set(deps) for line, _, deps in rules}
    exprs = {line: e for line, e, _ in rules}
    known: set[str] = set()
    levels = []
    while pending:
        ready = [line for line, deps in pending.items() if deps <= known | (deps - set(pending))]
        if not ready:
            raise ValueError(f"statement formulas cannot be resolved: {sorted(pending)}")
        levels.append([(line, exprs[line]) for line in sorted(ready)])
        known |= set(ready)
        for line in ready:
            pending.pop(line)
    return levels


def statement_formulas(
    cells: DataFrame,
    rules: Sequence[tuple[str, str, Sequence[str]]],
    percent_of: Mapping[str, str] | None = None,
    line_names: Sequence[str] | None = None,
) -> DataFrame:
    """Fill formula and percentage cells from other cells of the same (company, column).

    ``rules``: (line, Spark SQL expression over other line names, lines it
    reads).  ``percent_of`` maps a new line to the line it is a percentage of
    (2 places, zero total -> 0) against the ``total`` line.  The line set is
    pivoted wide per (company, column), expressions run level by level, and
    the grid is unpivoted back.
    """
    lines = list(line_names) if line_names is not None else [r[0] for r in cells.select("line").distinct().collect()]
    wide = cells.groupBy("company", "column").pivot("line", lines).agg(F.first("value"))
    for c in lines:
        wide = wide.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(MONEY)))
    names = list(lines)
    for level in formula_order(rules):
        for line, expr in level:
            wide = wide.withColumn(line, F.expr(expr).cast(MONEY))
            names.append(line)
    for line, base in (percent_of or {}).items():
        wide = wide.withColumn(line, F.when(F.col("total") == 0, F.lit(0)).otherwise(F.round(F.lit(100) * F.col(base) / F.col("total"), 2)).cast(MONEY))
        names.append(line)
    stacked = wide.select("company", "column", F.inline(F.array(*[F.struct(F.lit(n).alias("line"), F.col(f"`{n}`").cast(MONEY).alias("value")) for n in names])))
    return stacked


def fees_declaration(lines: DataFrame, partners: DataFrame, year: int, threshold: float, declared: DataFrame | None = None, fee_prefix: str = "6226") -> DataFrame:
    """Fees per supplier and service type for the year, for suppliers whose total reaches the threshold.

    Service type is the fee account.  Pairs already declared are removed.
    """
    sel = distinct_lines(lines.filter((F.col("status") == "accounted") & in_years("date", year) & F.col("account").startswith(fee_prefix)))
    # the supplier is the partner on the purchase move of the fee line
    per = sel.filter(F.col("partner_id").isNotNull()).groupBy("partner_id", F.col("account").alias("service_type")).agg(
        (F.sum("debit") - F.sum("credit")).alias("amount")
    )
    totals = per.groupBy("partner_id").agg(F.sum("amount").alias("partner_total")).filter(F.col("partner_total") >= threshold)
    out = per.join(totals, "partner_id", "left_semi")
    if declared is not None:
        out = out.join(declared.select("partner_id", "service_type"), ["partner_id", "service_type"], "left_anti")
    names = partners.select("partner_id", "code", "name")
    return out.join(names, "partner_id", "left").select(
        F.lit(year).alias("year"), "partner_id", "code", "name", "service_type", F.col("amount").cast(MONEY).alias("amount")
    )


def generate_moves(inputs: DataFrame, template: Sequence[tuple[str, str, float]]) -> DataFrame:
    """Expand each input amount into debit and credit lines by template percentages.

    ``inputs``: ``entry_id, company, date, amount``; ``template``: (account,
    side 'debit'|'credit', pct) rows of a move template.  The template is a
    literal array exploded per input row (no join); the last line of each side
    absorbs the rounding so every entry balances.
    """
    parts = []
    for side in ("debit", "credit"):
        rows = [t for t in template if t[1] == side]
        for i, (account, _, pct) in enumerate(rows):
            if i == len(rows) - 1:
                others = [F.round(F.col("amount") * F.lit(p) / F.lit(100), 2) for _, _, p in rows[:-1]]
                value = F.col("amount") - sum(others, F.lit(0)) if others else F.col("amount")
            else:
                value = F.round(F.col("amount") * F.lit(pct) / F.lit(100), 2)
            parts.append(F.struct(F.lit(account).alias("account"), F.lit(side).alias("side"), value.cast(MONEY).alias("value")))
    rows = inputs.select("entry_id", "company", "date", F.inline(F.array(*parts)))
    return rows.select(
        "entry_id", "company", "date", "account",
        F.when(F.col("side") == "debit", F.col("value")).otherwise(F.lit(0)).cast(MONEY).alias("debit"),
        F.when(F.col("side") == "credit", F.col("value")).otherwise(F.lit(0)).cast(MONEY).alias("credit"),
    )


def evaluate_indicators(records: DataFrame, configs: Sequence[tuple[str, str, str, str]], key: str) -> DataFrame:
    """Per record and indicator: the indicator and target values (10 places, no value -> 0) and an alert flag.

    ``configs``: (name, indicator expression, target expression, alert
    predicate over ``value`` and ``target``), all Spark SQL strings.
    """
    parts = []
    for name, ind, tgt, alert in configs:
        v = F.coalesce(F.expr(ind).cast("decimal(30,10)"), F.lit(0).cast("decimal(30,10)"))
        t = F.coalesce(F.expr(tgt).cast("decimal(30,10)"), F.lit(0).cast("decimal(30,10)"))
        parts.append(F.struct(F.lit(name).alias("indicator"), v.alias("value"), t.alias("target")))
    rows = records.select(key, F.inline(F.array(*parts)))
    alert_expr = F.lit(False)
    for name, _, _, alert in configs:
        alert_expr = F.when(F.col("indicator") == name, F.expr(alert)).otherwise(alert_expr)
    return rows.withColumn("alert", F.coalesce(alert_expr, F.lit(False)))
