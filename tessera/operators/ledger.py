"""General ledger: checks, listings, balances, statements and closing entries.

Inputs are journal lines (one row per line, ``debit``/``credit`` decimals,
``amount_remaining`` signed) and, where account attributes matter, the chart
of accounts.  Re-imported copies of a line share its ``line_id`` and are
counted once.  The chart of accounts is a fixed-size dimension and is
broadcast; everything that grows is pre-aggregated before any join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY, money, ratio, share_of
from tessera.operators.hierarchy import hierarchy_closure
from tessera.operators.ranking import keyed_running

POSTED = ["accounted", "daybook"]


def in_years(date: str, first: int, last: int | None = None) -> Column:
    """Dates from the first to the last year (by default one year), as bounds that a scan can prune by."""
    return F.col(date).between(F.lit(f"{first}-01-01").cast("date"), F.lit(f"{last or first}-12-31").cast("date"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``line_id`` once (copies of a line are identical rows)."""
    return lines.dropDuplicates(["line_id"])


def in_period(c: str, start: str, end: str) -> Column:
    return (F.col(c) >= F.lit(start).cast("date")) & (F.col(c) <= F.lit(end).cast("date"))


def with_accounts(lines: DataFrame, accounts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left-join account attributes (the chart of accounts is a fixed, small dimension)."""
    dim = accounts.select("account", *cols)
    return lines.join(F.broadcast(dim), "account", "left")


def check_balanced(lines: DataFrame) -> DataFrame:
    """Moves whose debits and credits differ, or with a line carrying both sides."""
    per_move = distinct_lines(lines).groupBy("move_id").agg(
        F.sum("debit").alias("total_debit"),
        F.sum("credit").alias("total_credit"),
        F.count(F.when((F.col("debit") > 0) & (F.col("credit") > 0), 1)).alias("both_sides"),
    )
    return per_move.filter((F.col("total_debit") != F.col("total_credit")) | (F.col("both_sides") > 0)).select(
        "move_id",
        F.col("total_debit").cast(MONEY).alias("total_debit"),
        F.col("total_credit").cast(MONEY).alias("total_credit"),
        F.col("both_sides").cast("bigint").alias("both_sides"),
    )


def consistency_problems(lines: DataFrame) -> DataFrame:
    """(move_id, problem): every rule that a journal entry breaks; sound entries give no row.

    Entries with a line in the opening journal are only checked for currency
    and amounts.  duplicate_origin compares journal, partner and origin with
    those of all other entries that are not opening ones.
    """
    no_amount = (F.coalesce("debit", F.lit(0)) == 0) & (F.coalesce("credit", F.lit(0)) == 0)
    no_dates = F.col("cutoff_start").isNull() != F.col("cutoff_end").isNull()
    later = {
        "unbalanced": F.sum(F.coalesce("debit", F.lit(0)) - F.coalesce("credit", F.lit(0))) != 0,
        "empty_line": F.max(no_amount & (F.coalesce("currency_amount", F.lit(0)) == 0)),
        "cutoff_dates": F.max(no_dates | F.coalesce(F.col("cutoff_start") > F.col("cutoff_end"), F.lit(False))),
        "partners": F.min("partner_id") != F.max("partner_id"),
        "companies": F.min("company") != F.max("company"),
    }
    once = distinct_lines(lines)
    moves = once.groupBy("move_id").agg(
        F.max(F.coalesce(F.col("journal") == "AN", F.lit(False))).alias("opening"),
        F.max(F.col("currency").isNull()).alias("no_currency"), F.min(no_amount).alias("no_amount"), *[rule.alias(name) for name, rule in later.items()],
    )
    origin = F.lower(F.trim("origin"))
    named = once.filter((origin != "") & (F.trim("journal") != "") & F.col("partner_id").isNotNull())
    keys = named.select("move_id", F.lower(F.trim("journal")).alias("journal"), "partner_id", origin.alias("origin")).distinct()
    keys = keys.join(moves.filter("opening").select("move_id"), "move_id", "left_anti")
    shared = keys.groupBy("journal", "partner_id", "origin").agg(F.min("move_id").alias("a"), F.max("move_id").alias("b")).filter("a < b")
    twice = keys.join(shared, ["journal", "partner_id", "origin"]).select("move_id", F.lit("duplicate_origin").alias("problem")).distinct()
    broken = [F.when(F.col("no_currency"), "no_currency"), F.when(F.col("no_amount"), "no_amount")]
    broken += [F.when(~F.col("opening") & F.col(name), name) for name in later]
    return moves.select("move_id", F.explode(F.array_compact(F.array(*broken))).alias("problem")).union(twice)


def general_ledger(lines: DataFrame, company: str, start: str, end: str, statuses: Sequence[str] = POSTED) -> DataFrame:
    """Posted lines by account and date with the running balance of each account.

    The running sum is range-partitioned on (account, date, move, line), so a
    very busy account is spread over many tasks.
    """
    sel = distinct_lines(
        lines.filter((F.col("company") == company) & in_period("date", start, end) & F.col("status").isin(list(statuses)))
    ).select("account", "date", "move_id", "line_id", "partner_id", "origin", "debit", "credit")
    ran = keyed_running(
        sel, ["account"], [F.col("date"), F.col("move_id"), F.col("line_id")], {"balance": F.col("debit") - F.col("credit")}
    )
    return ran.select(
        "account", "date", "move_id", "line_id", "partner_id", "origin", "debit", "credit",
        F.col("balance").cast(MONEY).alias("balance"),
    )


def trial_balance(lines: DataFrame, accounts: DataFrame, start: str, end: str, statuses: Sequence[str] = POSTED) -> DataFrame:
    """Debit, credit and balance per company and account node, rolled up the tree.

    Lines are first summed per (company, account); only those sums meet the
    account closure, so the join size follows the chart of accounts, not the
    ledger.
    """
    per_account = (
        distinct_lines(lines.filter(in_period("date", start, end) & F.col("status").isin(list(statuses))))
        .groupBy("company", "account")
        .agg(
            F.sum("debit").alias("debit"),
            F.sum("credit").alias("credit"),
            F.max(F.when(F.col("status") == "daybook", 1).otherwise(0)).alias("prov"),
        )
    )
    closure = hierarchy_closure(accounts).filter(~F.col("in_cycle")).select("account", "ancestor")
    rolled = per_account.join(F.broadcast(closure), "account", "left").withColumn(
        "node", F.coalesce(F.col("ancestor"), F.col("account"))
    )
    out = rolled.groupBy("company", "node").agg(
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"), F.max("prov").alias("prov")
    )
    return out.select(
        "company",
        F.col("node").alias("account"),
        F.col("debit").cast(MONEY).alias("debit"),
        F.col("credit").cast(MONEY).alias("credit"),
        (F.col("debit") - F.col("credit")).cast(MONEY).alias("balance"),
        (F.col("prov") == 1).alias("provisional"),
    )


def comparative_balance(lines: DataFrame, year: int, statuses: Sequence[str] = ("accounted",)) -> DataFrame:
    """Balance of each account this year against the prior year, variation and ratio (-1 on a zero prior)."""
    y = F.year("date")
    sel = distinct_lines(lines.filter(F.col("status").isin(list(statuses)) & in_years("date", year - 1, year)))
    signed = F.col("debit") - F.col("credit")
    agg = sel.groupBy("company", "account").agg(
        F.sum(F.when(y == year, signed).otherwise(0)).alias("cur"),
        F.sum(F.when(y == year - 1, signed).otherwise(0)).alias("pri"),
    )
    variation = F.col("cur") - F.col("pri")
    return agg.select(
        "company",
        "account",
        F.col("cur").cast(MONEY).alias("current"),
        F.col("pri").cast(MONEY).alias("prior"),
        variation.cast(MONEY).alias("variation"),
        F.when(F.col("pri") == 0, F.lit(-1.0)).otherwise(variation.cast("double") / F.col("pri").cast("double")).alias("ratio"),
    )


AGE_BUCKETS = [("d1_30", 1, 30), ("d31_60", 31, 60), ("d61_90", 61, 90), ("d91_120", 91, 120), ("d121_150", 121, 150), ("d151_180", 151, 180)]


def aged_balance(lines: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """Open receivable debit items per company and partner in ageing buckets (upper bounds inclusive)."""
    items = with_accounts(
        distinct_lines(lines.filter(F.col("status").isin(POSTED) & (F.col("amount_remaining") > 0))),
        accounts,
        ["type", "reconcilable"],
    ).filter((F.col("type") == "receivable") & F.col("reconcilable"))
    days = F.datediff(F.lit(as_of).cast("date"), F.coalesce(F.col("due_date"), F.col("date")))
    amt = F.col("amount_remaining")
    aggs = [F.sum(F.when(days <= 0, amt).otherwise(0)).alias("not_due")]
    aggs += [F.sum(F.when((days >= lo) & (days <= hi), amt).otherwise(0)).alias(name) for name, lo, hi in AGE_BUCKETS]
    aggs += [F.sum(F.when(days > 180, amt).otherwise(0)).alias("over_180")]
    agg = items.groupBy("company", "partner_id").agg(*aggs)
    names = ["not_due"] + [b[0] for b in AGE_BUCKETS] + ["over_180"]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return agg.select("company", "partner_id", *[F.col(n).cast(MONEY).alias(n) for n in names], total.cast(MONEY).alias("total"))


def vat_statement(lines: DataFrame, accounts: DataFrame, start: str, end: str) -> DataFrame:
    """Taxable base (non-tax accounts) and tax (tax accounts) per company, journal and tax code."""
    sel = with_accounts(
        distinct_lines(
            lines.filter(
                (F.col("status") == "accounted")
                & in_period("date", start, end)
                & F.col("tax_code").isNotNull()
                & F.col("journal").isin("SAL", "PUR")
            )
        ),
        accounts,
        ["type"],
    )
    signed = F.when(F.col("journal") == "SAL", F.col("credit") - F.col("debit")).otherwise(F.col("debit") - F.col("credit"))
    is_tax = F.coalesce(F.col("type") == "tax", F.lit(False))
    agg = sel.groupBy("company", "journal", "tax_code").agg(
        F.sum(F.when(~is_tax, signed).otherwise(0)).alias("base"), F.sum(F.when(is_tax, signed).otherwise(0)).alias("tax")
    )
    return agg.select("company", "journal", "tax_code", F.col("base").cast(MONEY).alias("base"), F.col("tax").cast(MONEY).alias("tax"))


def monthly_periods(years: Sequence[int]) -> list[tuple[str, dt.date, dt.date]]:
    """Twelve one-month periods per fiscal year starting in January, the last clipped to year end."""
    out = []
    for y in years:
        for m in range(1, 13):
            start = dt.date(y, m, 1)
            nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
            end = min(nxt - dt.timedelta(days=1), dt.date(y, 12, 31))
            out.append((f"{y:04d}-{m:02d}", start, end))
    return out


def fiscal_period_totals(lines: DataFrame, years: Sequence[int]) -> DataFrame:
    """Line count, debit and credit per company and monthly period, empty periods included.

    The period list is a literal array (36 entries for three years) exploded
    per company, so every company gets every period without a cross join.
    """
    periods = monthly_periods(years)
    first, last = periods[0][1], periods[-1][2]
    sel = distinct_lines(lines.filter((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last))))
    totals = sel.groupBy("company", F.date_format("date", "yyyy-MM").alias("period")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("debit").alias("debit"), F.sum("credit").alias("credit")
    )
    spine = F.array(*[
        F.struct(F.lit(code).alias("period"), F.lit(s).alias("period_start"), F.lit(e).alias("period_end"))
        for code, s, e in periods
    ])
    companies = lines.select("company").distinct().select("company", F.inline(spine))
    out = companies.join(totals, ["company", "period"], "left")
    return out.select(
        "company",
        "period",
        "period_start",
        "period_end",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("debit"), F.lit(0)).cast(MONEY).alias("debit"),
        F.coalesce(F.col("credit"), F.lit(0)).cast(MONEY).alias("credit"),
    )


def consolidate_lines(lines: DataFrame) -> DataFrame:
    """Net a move's lines sharing account, partner, tax code and cut-off dates; drop zero nets; renumber."""
    keys = ["move_id", "account", "partner_id", "tax_code", "cutoff_start", "cutoff_end"]
    agg = distinct_lines(lines).groupBy(*keys).agg((F.sum("debit") - F.sum("credit")).alias("net")).filter(F.col("net") != 0)
    w = Window.partitionBy("move_id").orderBy(*[F.col(k).asc_nulls_first() for k in keys[1:]])
    return agg.select(
        "move_id",
        F.row_number().over(w).cast("int").alias("sequence"),
        *keys[1:],
        F.when(F.col("net") > 0, F.col("net")).otherwise(0).cast(MONEY).alias("debit"),
        F.when(F.col("net") < 0, -F.col("net")).otherwise(0).cast(MONEY).alias("credit"),
    )


def reverse_moves(lines: DataFrame, selection: Column, reversal_date: str) -> DataFrame:
    """Selected lines on the opposite side at the reversal date, origin 'REV-' + move id."""
    sel = distinct_lines(lines.filter(selection))
    return sel.select(
        "line_id",
        "move_id",
        "company",
        "journal",
        "account",
        "partner_id",
        F.lit(reversal_date).cast("date").alias("date"),
        F.col("credit").alias("debit"),
        F.col("debit").alias("credit"),
        F.concat(F.lit("REV-"), F.col("move_id").cast("string")).alias("origin"),
    )


def account_class(c: str = "account") -> Column:
    return F.substring(F.col(c), 1, 1)


def cut_off(lines: DataFrame, cutoff_date: str) -> DataFrame:
    """Prepaid expenses (class 6) and deferred income (class 7) for service periods running past the date."""
    d = F.lit(cutoff_date).cast("date")
    sel = distinct_lines(
        lines.filter(
            (F.col("status") == "accounted")
            & (F.col("date") <= d)
            & F.col("cutoff_start").isNotNull()
            & F.col("cutoff_end").isNotNull()
            & (F.col("cutoff_end") > d)
            & account_class().isin("6", "7")
        )
    )
    share = F.when(d <= F.col("cutoff_start"), F.lit(1).cast("decimal(12,10)")).otherwise(
        F.round(
            F.datediff(F.col("cutoff_end"), d).cast("decimal(20,0)")
            / (F.datediff(F.col("cutoff_end"), F.col("cutoff_start")) + 1).cast("decimal(20,0)"),
            10,
        ).cast("decimal(12,10)")
    )
    amount = F.round(share * (F.col("debit") - F.col("credit")), 2)
    agg = sel.groupBy("company", "account").agg(F.sum(amount).alias("amount"), F.count(F.lit(1)).alias("line_count"))
    return agg.filter(F.col("amount") != 0).select(
        "company",
        "account",
        F.when(account_class() == "6", F.lit("486000")).otherwise(F.lit("487000")).alias("cutoff_account"),
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


def cut_off_moves(cutoff: DataFrame, cutoff_date: str) -> DataFrame:
    """The cut-off entry at the date and its reversal the day after, as journal lines."""
    d = F.lit(cutoff_date).cast("date")
    amt = F.col("amount")
    # Class 6 (expense) amounts move from the expense account to prepaid; class 7 to deferred income.
    at_date = cutoff.select(
        "company", F.lit("cutoff").alias("entry"), d.alias("date"), "account", "cutoff_account",
        F.when(amt < 0, -amt).otherwise(0).cast(MONEY).alias("debit"),
        F.when(amt > 0, amt).otherwise(0).cast(MONEY).alias("credit"),
    )
    reversal = cutoff.select(
        "company", F.lit("reversal").alias("entry"), F.date_add(d, 1).alias("date"), "account", "cutoff_account",
        F.when(amt > 0, amt).otherwise(0).cast(MONEY).alias("debit"),
        F.when(amt < 0, -amt).otherwise(0).cast(MONEY).alias("credit"),
    )
    return at_date.unionByName(reversal)


def assign_sequence(lines: DataFrame, width: int = 6) -> DataFrame:
    """Number accounted moves per company, journal and year: ``JOURNAL-YYYY-000017``.

    The count runs on the skew-safe keyed row number, since one journal of one
    company holds a large share of all moves.
    """
    moves = (
        lines.filter(F.col("status") == "accounted")
        .groupBy("move_id")
        .agg(F.min("company").alias("company"), F.min("journal").alias("journal"), F.min("date").alias("date"))
        .withColumn("year", F.year("date"))
    )
    numbered = keyed_running(moves, ["company", "journal", "year"], [F.col("date"), F.col("move_id")], row_number="n")
    return numbered.select(
        "move_id",
        "company",
        "journal",
        F.concat_ws("-", F.col("journal"), F.format_string("%04d", F.col("year")), F.format_string(f"%0{width}d", F.col("n"))).alias("number"),
    )


def late_interest(lines: DataFrame, as_of: str, annual_rate: str = "0.10", account: str = "411000", tax_prefix: str = "445") -> DataFrame:
    """Interest on the open ex-tax principal of overdue sale invoices, from due + 1 to ``as_of``."""
    a = F.lit(as_of).cast("date")
    dl = distinct_lines(lines)
    items = dl.filter(
        (F.col("status") == "accounted")
        & (F.col("account") == account)
        & (F.col("amount_remaining") > 0)
        & (F.col("due_date") < a)
        & (F.col("journal") == "SAL")
    )
    tax = dl.filter(F.col("account").startswith(tax_prefix)).groupBy("move_id").agg(F.sum("credit").alias("tax"))
    j = items.join(tax, "move_id", "left")
    total = F.col("debit")
    x = F.coalesce(F.col("tax"), F.lit(0))
    principal = share_of("amount_remaining", total - x, total)
    days = F.datediff(a, F.col("due_date"))
    # in cents and hundredths of a percent, so that all products are whole numbers
    left, net, whole = ((c * 100).cast("decimal(18,0)") for c in (F.col("amount_remaining"), total - x, total))
    yearly = left * net * (F.lit(annual_rate).cast("decimal(6,4)") * 10000).cast("decimal(6,0)")
    interest = ratio(yearly * days, whole * 365 * 10000, 0, 0, 0) / 100
    out = j.select(
        "line_id", "partner_id", days.cast("int").alias("days"),
        principal.alias("principal"), interest.cast(MONEY).alias("interest"),
    )
    return out.filter(F.col("interest") != 0)


def doubtful_debts(lines: DataFrame, as_of: str, months: int, account: str = "411000") -> DataFrame:
    """Sale invoices open and due more than ``months`` before ``as_of``, with their open share."""
    limit = F.add_months(F.lit(as_of).cast("date"), -months)
    items = distinct_lines(
        lines.filter(
            F.col("status").isin(POSTED)
            & (F.col("account") == account)
            & (F.col("journal") == "SAL")
            & (F.col("amount_remaining") > 0)
            & (F.col("due_date") < limit)
        )
    )
    return items.select(
        "line_id", "partner_id", "company",
        F.col("amount_remaining").cast(MONEY).alias("amount"),
        (F.col("amount_remaining").cast("double") / F.col("debit").cast("double")).alias("share"),
    )


def doubtful_moves(items: DataFrame, date: str, source: str = "411000", target: str = "416000") -> DataFrame:
    """Reclassification entry lines: credit the customer account, debit doubtful customers."""
    d = F.lit(date).cast("date")
    base = items.select("line_id", "partner_id", "company", "amount")
    cr = base.select("line_id", "partner_id", "company", d.alias("date"), F.lit(source).alias("account"), F.lit(0).cast(MONEY).alias("debit"), F.col("amount").alias("credit"))
    dr = base.select("line_id", "partner_id", "company", d.alias("date"), F.lit(target).alias("account"), F.col("amount").alias("debit"), F.lit(0).cast(MONEY).alias("credit"))
    return cr.unionByName(dr)


def year_end_close(lines: DataFrame, accounts: DataFrame, year: int, profit: str = "120000", loss: str = "129000") -> DataFrame:
    """Result, closing and opening entries of a fiscal year per company.

    Balances are summed per account (and partner, on partner-balance
    accounts); the result entry clears classes 6 and 7 into the profit or
    loss account, the closing entry clears classes 1 to 5 (the result
    included) and the opening entry restores them the next day.
    """
    start, end = f"{year}-12-31", f"{year + 1}-01-01"
    sel = with_accounts(
        distinct_lines(
            lines.filter((F.col("status") == "accounted") & in_years("date", year) & (F.col("journal") != "AN"))
        ),
        accounts,
        ["use_for_partner_balance"],
    )
    part = F.when(F.coalesce(F.col("use_for_partner_balance"), F.lit(False)), F.col("partner_id"))
    bal = sel.groupBy("company", "account", part.alias("partner_id")).agg((F.sum("debit") - F.sum("credit")).alias("b"))
    bal = bal.filter(F.col("b") != 0)
    pl = bal.filter(account_class().isin("6", "7"))
    r = pl.groupBy("company").agg((-F.sum("b")).alias("r"))
    result_line = r.filter(F.col("r") != 0).select(
        "company",
        F.when(F.col("r") >= 0, F.lit(profit)).otherwise(F.lit(loss)).alias("account"),
        F.lit(None).cast("bigint").alias("partner_id"),
        (-F.col("r")).alias("b"),  # effect on debit - credit of the result line
    )

    def clear(df: DataFrame, entry: str, date: str) -> DataFrame:
        return df.select(
            "company", F.lit(entry).alias("entry"), F.lit(date).cast("date").alias("date"), "account", "partner_id",
            F.when(F.col("b") < 0, -F.col("b")).otherwise(0).cast(MONEY).alias("debit"),
            F.when(F.col("b") > 0, F.col("b")).otherwise(0).cast(MONEY).alias("credit"),
        )

    result_entry = clear(pl, "result", start).unionByName(
        result_line.select(
            "company", F.lit("result").alias("entry"), F.lit(start).cast("date").alias("date"), "account", "partner_id",
            F.when(F.col("b") > 0, F.col("b")).otherwise(0).cast(MONEY).alias("debit"),
            F.when(F.col("b") < 0, -F.col("b")).otherwise(0).cast(MONEY).alias("credit"),
        )
    )
    sheet = bal.filter(account_class().isin("1", "2", "3", "4", "5")).unionByName(result_line)
    sheet = sheet.groupBy("company", "account", "partner_id").agg(F.sum("b").alias("b")).filter(F.col("b") != 0)
    closing = clear(sheet, "closing", start)
    opening = sheet.select(
        "company", F.lit("opening").alias("entry"), F.lit(end).cast("date").alias("date"), "account", "partner_id",
        F.when(F.col("b") > 0, F.col("b")).otherwise(0).cast(MONEY).alias("debit"),
        F.when(F.col("b") < 0, -F.col("b")).otherwise(0).cast(MONEY).alias("credit"),
    )
    return result_entry.unionByName(closing).unionByName(opening)
