"""Receivables and payables: balances, matching, payment runs, blocking.

Matching works per (company, account, partner), and one partner may hold a
large share of all lines, so every ordered step goes through the skew-safe
``keyed_running`` helper instead of a per-partner window, and matches are
found by equi-joins on computed positions rather than by pairing all lines
of a partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY, share_of
from tessera.operators.allocation import overlap_allocation
from tessera.operators.components import connected_components
from tessera.operators.ledger import POSTED, distinct_lines, with_accounts
from tessera.operators.ranking import keyed_running
from tessera.session import cut_lineage

MATCH_KEYS = ["company", "account", "partner_id"]


def partner_balances(lines: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """Balance, open amount and amount due per partner and company on partner-balance accounts."""
    a = F.lit(as_of).cast("date")
    sel = with_accounts(
        distinct_lines(lines.filter(F.col("status").isin(POSTED) & F.col("partner_id").isNotNull() & (F.col("date") <= a))),
        accounts,
        ["use_for_partner_balance"],
    ).filter(F.col("use_for_partner_balance"))
    due = F.coalesce(F.col("due_date"), F.col("date")) <= a
    agg = sel.groupBy("partner_id", "company").agg(
        (F.sum("debit") - F.sum("credit")).alias("balance"),
        F.sum("amount_remaining").alias("open"),
        F.sum(F.when(due, F.col("amount_remaining")).otherwise(0)).alias("due"),
    )
    return agg.select("partner_id", "company", *[F.col(c).cast(MONEY).alias(c) for c in ["balance", "open", "due"]])


def payment_run(lines: DataFrame, partners: DataFrame, session_date: str, margin_days: int = 0, account: str = "401000") -> DataFrame:
    """Supplier terms due by the session date, merged per company, partner and currency.

    Blocked partners are left out, open debits of the same key are netted,
    and groups that net to zero or less are dropped.
    """
    limit = F.date_add(F.lit(session_date).cast("date"), margin_days)
    base = distinct_lines(lines.filter((F.col("status") == "accounted") & (F.col("account") == account)))
    blocked = partners.filter(F.col("blocked_until") >= F.lit(session_date).cast("date")).select("partner_id")
    base = base.join(blocked, "partner_id", "left_anti")
    is_term = (F.col("amount_remaining") < 0) & (F.coalesce(F.col("due_date"), F.col("date")) <= limit)
    is_debit = F.col("amount_remaining") > 0
    agg = base.filter(is_term | is_debit).groupBy("company", "partner_id", "currency").agg(
        (-F.sum("amount_remaining")).alias("amount"),
        F.count(F.when(is_term, 1)).alias("term_count"),
    )
    return agg.filter((F.col("term_count") > 0) & (F.col("amount") > 0)).select(
        "company", "partner_id", "currency", F.col("amount").cast(MONEY).alias("amount"), F.col("term_count").cast("bigint")
    )


def block_late_customers(lines: DataFrame, partners: DataFrame, as_of: str, grace_days: int = 30, account: str = "411000") -> DataFrame:
    """Partners with an invoice overdue past the grace period ('late'), and their direct children ('parent late')."""
    a = F.lit(as_of).cast("date")
    late = (
        distinct_lines(
            lines.filter(
                F.col("status").isin(POSTED)
                & (F.col("account") == account)
                & (F.col("amount_remaining") > 0)
                & (F.date_add(F.col("due_date"), grace_days) <= a)
            )
        )
        .select("partner_id")
        .distinct()
    )
    known = partners.select("partner_id", "parent_id")
    late_known = known.join(late, "partner_id", "left_semi")
    children = (
        known.join(late.withColumnRenamed("partner_id", "parent_id"), "parent_id", "left_semi")
        .join(late, "partner_id", "left_anti")
    )
    return late_known.select("partner_id", F.lit("late").alias("reason")).unionByName(
        children.select("partner_id", F.lit("parent late").alias("reason"))
    )


def prorate_payments(lines: DataFrame, accounts_: tuple[str, ...] = ("411000", "401000")) -> DataFrame:
    """Spread each payment over the lines of the one invoice whose partner line carries its origin."""
    pay = distinct_lines(lines.filter(
        (F.col("journal") == "BNK")
        & F.col("account").isin(list(accounts_))
        & (F.col("status") == "accounted")
        & F.col("origin").isNotNull()
        & (F.trim(F.col("origin")) != "")
    )).select(
        F.col("line_id").alias("payment_line_id"), "company", "partner_id", "account", "origin",
        (F.col("debit") + F.col("credit")).alias("paid"),
    )
    inv_partner = distinct_lines(lines.filter(F.col("journal").isin("SAL", "PUR") & F.col("account").isin(list(accounts_)) & F.col("origin").isNotNull()))
    key = ["company", "partner_id", "account", "origin"]
    invoices = inv_partner.groupBy(*key).agg(
        F.count_distinct("move_id").alias("n_moves"),
        F.min("move_id").alias("move_id"),
        F.sum(F.col("debit") + F.col("credit")).alias("total"),
    ).filter(F.col("n_moves") == 1)
    matched = pay.join(invoices, key)
    inv_lines = distinct_lines(lines).select(F.col("move_id"), F.col("line_id").alias("invoice_line_id"), F.col("account").alias("inv_account"), (F.col("debit") + F.col("credit")).alias("amt"))
    j = matched.join(inv_lines, "move_id").filter(F.col("inv_account") != F.col("account"))
    share = share_of("amt", "paid", "total")
    return j.filter(F.col("total") != 0).select(
        "payment_line_id", "invoice_line_id", F.col("inv_account").alias("account"), share.cast(MONEY).alias("share")
    )


def open_items(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct posted lines with a partner on reconcilable accounts."""
    return with_accounts(
        distinct_lines(lines.filter(F.col("status").isin(POSTED) & F.col("partner_id").isNotNull())),
        accounts,
        ["reconcilable"],
    ).filter(F.col("reconcilable"))


def allocate_fifo(items: DataFrame) -> DataFrame:
    """Open credits applied to the oldest open debits per (company, account, partner).

    Debits and credits are laid end to end by (date, line_id); each pair is
    allocated the overlap of their cumulative intervals (see
    ``operators.allocation``), found by equi-joins rather than by comparing
    all lines of a partner.
    """
    base = items.filter(F.col("amount_remaining") != 0)
    debits = base.filter(F.col("amount_remaining") > 0).select(
        *MATCH_KEYS, F.col("line_id").alias("debit_line_id"), "date", F.abs("amount_remaining").alias("qty")
    )
    credits = base.filter(F.col("amount_remaining") < 0).select(
        *MATCH_KEYS, F.col("line_id").alias("credit_line_id"), "date", F.abs("amount_remaining").alias("qty")
    )
    pairs = overlap_allocation(
        credits, debits, MATCH_KEYS, [F.col("date"), F.col("credit_line_id")], [F.col("date"), F.col("debit_line_id")], "credit_line_id", "debit_line_id"
    )
    return pairs.select("debit_line_id", "credit_line_id", "company", "account", "partner_id", F.col("amount").cast(MONEY).alias("amount"))


def auto_letter(items: DataFrame) -> DataFrame:
    """Pair open debits and credits of one partner sharing an origin and an equal open amount.

    Within (company, account, partner, origin, amount) the k-th debit by
    (date, line_id) pairs with the k-th credit; unpaired lines stay open.
    """
    base = items.filter(
        (F.col("amount_remaining") != 0) & F.col("origin").isNotNull() & (F.trim(F.col("origin")) != "")
    ).select(
        *MATCH_KEYS, F.trim(F.col("origin")).alias("origin"), "line_id", "date",
        F.when(F.col("amount_remaining") > 0, F.lit("d")).otherwise(F.lit("c")).alias("side"),
        F.abs("amount_remaining").alias("amt"),
    )
    keys = MATCH_KEYS + ["origin", "amt"]
    ranked = keyed_running(base, keys + ["side"], [F.col("date"), F.col("line_id")], row_number="k")
    d = ranked.filter(F.col("side") == "d").select(*keys, "k", F.col("line_id").alias("debit_line_id"))
    c = ranked.filter(F.col("side") == "c").select(*[F.col(k).alias(f"c_{k}") for k in keys], F.col("k").alias("c_k"), F.col("line_id").alias("credit_line_id"))
    cond = F.col("k") == F.col("c_k")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"c_{k}"))
    return d.join(c, cond).select(
        "debit_line_id", "credit_line_id", "company", "account", "partner_id", "origin", F.col("amt").cast(MONEY).alias("amount")
    )


def reconcile_groups(matches: DataFrame) -> DataFrame:
    """Lines joined by any chain of matches form one group, identified by its smallest line id."""
    comp = connected_components(matches, "debit_line_id", "credit_line_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("line_id"), F.col("component").alias("group_id"), F.col("group_size").cast("bigint")
    )


def fx_gain_loss(pairs: DataFrame, lines: DataFrame, company_currency: str = "EUR") -> DataFrame:
    """Exchange gap on matched foreign-currency pairs; over 0.01 either way it is booked as loss or gain."""
    dl = distinct_lines(lines).select("line_id", "currency", "currency_amount", "currency_rate")
    d = dl.select(*[F.col(c).alias(f"d_{c}") for c in dl.columns])
    c = dl.select(*[F.col(x).alias(f"c_{x}") for x in dl.columns])
    j = pairs.join(d, pairs["debit_line_id"] == d["d_line_id"]).join(c, pairs["credit_line_id"] == c["c_line_id"])
    j = j.filter((F.col("d_currency") == F.col("c_currency")) & (F.col("d_currency") != company_currency))
    gap = (
        F.when(F.col("account") == "411000", F.round(F.abs("c_currency_amount") * F.col("d_currency_rate"), 2) - F.col("amount"))
        .when(F.col("account") == "401000", F.round(F.abs("d_currency_amount") * F.col("c_currency_rate"), 2) - F.col("amount"))
    )
    j = j.withColumn("gap", gap).filter(F.abs(F.col("gap")) > F.lit(0.01))
    return j.select(
        "debit_line_id", "credit_line_id", F.col("d_currency").alias("currency"),
        F.when(F.col("gap") > 0, F.lit("loss")).otherwise(F.lit("gain")).alias("kind"),
        F.when(F.col("gap") > 0, F.lit("666000")).otherwise(F.lit("766000")).alias("account"),
        F.abs(F.col("gap")).cast(MONEY).alias("amount"),
    )


def letter_balanced_runs(items: DataFrame) -> DataFrame:
    """Consecutive open lines of a partner account whose signed open amounts sum to zero.

    With prefix sums P (P_0 = 0) over the lines in (date, line_id) order, a
    scan from base i matches rows i+1 .. L(i), where L(i) is the last index
    with P = P_i, and the next base is L(i) + 1 either way.  The visited bases
    are the path of 0 under that pointer; the path is found by pointer
    doubling (a self-join per round on (key, index), which has no hot keys)
    instead of walking each partner's lines in one task.
    """
    keys = MATCH_KEYS
    base = items.filter(F.col("amount_remaining") != 0).select(*keys, "line_id", "date", "amount_remaining")
    rows = keyed_running(base, keys, [F.col("date"), F.col("line_id")], {"P": "amount_remaining"}, row_number="r")
    rows = cut_lineage(rows.select(*keys, "line_id", F.col("r").cast("long").alias("r"), F.col("P").cast("decimal(38,2)").alias("P")))
    zero = rows.select(*keys).distinct().select(*keys, F.lit(0).cast("long").alias("r"), F.lit(0).cast("decimal(38,2)").alias("P"))
    nodes = rows.select(*keys, "r", "P").unionByName(zero)
    last = nodes.groupBy(*keys, "P").agg(F.max("r").alias("L"))
    nodes = cut_lineage(nodes.join(last, [*keys, "P"]))
    jump = nodes.select(*keys, F.col("r").alias("i"), (F.col("L") + 1).alias("j"))
    visited = zero.select(*keys, F.col("r").alias("i"))
    size = visited.count()
    while True:
        step = visited.join(jump, [*keys, "i"]).select(*keys, F.col("j").alias("i"))
        grown = cut_lineage(visited.unionByName(step).join(nodes.select(*keys, F.col("r").alias("i")), [*keys, "i"], "left_semi").distinct())
        a, b = jump.alias("a"), jump.alias("b")
        cond = F.col("a.j") == F.col("b.i")
        for k in keys:
            cond = cond & (F.col(f"a.{k}") == F.col(f"b.{k}"))
        jump = cut_lineage(a.join(b, cond).select(*[F.col(f"a.{k}") for k in keys], F.col("a.i").alias("i"), F.col("b.j").alias("j")))
        new_size = grown.count()
        visited = grown
        if new_size == size:
            break
        size = new_size
    starts = visited.join(nodes.select(*keys, F.col("r").alias("i"), "L"), [*keys, "i"]).filter(F.col("L") > F.col("i"))
    starts = starts.select(*keys, (F.col("i") + 1).alias("r"), F.col("L").alias("run_end"))
    tagged = rows.join(starts, [*keys, "r"], "left").withColumn("is_start", F.when(F.col("run_end").isNotNull(), 1).otherwise(0))
    counted = keyed_running(tagged, keys, [F.col("r")], {"ord": "is_start"})
    runs = counted.filter(F.col("is_start") == 1).select(
        *keys, "ord", F.col("run_end").alias("_end"), F.col("line_id").alias("run_id")
    )
    labelled = counted.filter(F.col("ord") > 0).join(runs, [*keys, "ord"]).filter(F.col("r") <= F.col("_end"))
    return labelled.select("line_id", "run_id", "company", "account", "partner_id")
