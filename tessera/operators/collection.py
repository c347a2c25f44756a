"""Credit collection: dunning levels, payer quality scores and clearing of residual credits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY
from tessera.operators.ledger import POSTED, distinct_lines

# Dunning levels: level, delay in days after the reference date, minimum amount due, manual.
DEFAULT_LEVELS = [(1, 15, 0.0, False), (2, 30, 100.0, False), (3, 60, 1000.0, True)]


def overdue_by_partner(lines: DataFrame, as_of: str, account: str = "411000") -> DataFrame:
    """Oldest due date and amount due per (partner, company) over open posted customer items."""
    a = F.lit(as_of).cast("date")
    items = distinct_lines(
        lines.filter(F.col("status").isin(POSTED) & (F.col("account") == account) & (F.col("amount_remaining") > 0) & F.col("partner_id").isNotNull())
    )
    due = F.coalesce(F.col("due_date"), F.col("date"))
    return items.filter(due < a).groupBy("partner_id", "company").agg(
        F.min(due).alias("oldest_due"), F.sum("amount_remaining").alias("amount_due")
    )


def dunning(overdue: DataFrame, history: DataFrame, as_of: str, levels: Sequence[tuple[int, int, float, bool]] = DEFAULT_LEVELS) -> DataFrame:
    """Next reminder level per customer.

    The reference date is the later of the oldest due date and the last
    reminder.  A customer rises one level (capped at the last) once that
    level's delay has passed and the amount due exceeds its threshold; a
    manual level waits for a person; nothing due resets the level to 0.
    ``history``: ``partner_id, company, level, last_reminder``.
    """
    a = F.lit(as_of).cast("date")
    j = overdue.join(history, ["partner_id", "company"], "full")
    cur = F.coalesce(F.col("level"), F.lit(0))
    top = max(lv for lv, *_ in levels)
    nxt = F.least(cur + 1, F.lit(top))

    def level_attr(i: int):
        expr = F.lit(None)
        for lv, delay, threshold, manual in levels:
            expr = F.when(nxt == lv, F.lit((delay, threshold, manual)[i])).otherwise(expr)
        return expr

    ref = F.greatest(F.col("oldest_due"), F.coalesce(F.col("last_reminder"), F.col("oldest_due")))
    due_now = F.col("amount_due").isNotNull() & (F.col("amount_due") > 0)
    ready = due_now & (nxt > cur) & (F.date_add(ref, level_attr(0).cast("int")) <= a) & (F.col("amount_due") > level_attr(1))
    action = (
        F.when(~due_now, F.lit("reset"))
        .when(ready & level_attr(2), F.lit("waiting manual"))
        .when(ready, F.lit("raised"))
        .otherwise(F.lit("kept"))
    )
    new_level = F.when(~due_now, F.lit(0)).when(action == "raised", nxt).otherwise(cur)
    return j.select(
        "partner_id", "company", cur.cast("int").alias("previous_level"), new_level.cast("int").alias("level"),
        F.coalesce(F.col("amount_due"), F.lit(0)).cast(MONEY).alias("amount_due"), "oldest_due", ref.alias("reference_date"), action.alias("action"),
    )


# Payer quality weights: reminder levels 1, 2, 3, and a non-technical payment reject.
DEFAULT_WEIGHTS = {"reminder_1": 1.0, "reminder_2": 3.0, "reminder_3": 6.0, "reject": 10.0}


def payer_quality(incidents: DataFrame, as_of: str, weights: dict[str, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Sum of configured weights of a customer's incidents in the year before ``as_of``; positive scores only.

    ``incidents``: ``partner_id, kind, date`` with kinds as in ``weights``.
    """
    a = F.lit(as_of).cast("date")
    recent = incidents.filter((F.col("date") > F.add_months(a, -12)) & (F.col("date") <= a))
    w = F.lit(0.0)
    for kind, weight in weights.items():
        w = F.when(F.col("kind") == kind, F.lit(weight)).otherwise(w)
    scores = recent.groupBy("partner_id").agg(F.sum(w).alias("score"), F.count(F.lit(1)).alias("incidents"))
    return scores.filter(F.col("score") > 0)


def payment_rejects(rejects: DataFrame, lines: DataFrame) -> DataFrame:
    """(partner_id, kind, date) of every payment that the bank sent back, for ``payer_quality``.

    A statement line with a reject code is a reject of the customer whose
    journal lines have its reference as their origin.
    """
    sent_back = rejects.filter(F.trim("reject_code") != "").select(F.trim("reference").alias("origin"), F.col("operation_date").alias("date"), "file_name", "line_no")
    owners = lines.filter("partner_id is not null").groupBy(F.trim("origin").alias("origin")).agg(F.min("partner_id").alias("partner_id")).filter("origin != ''")
    return sent_back.join(owners, "origin").select("partner_id", F.lit("reject").alias("kind"), "date")


def settle_residuals(
    lines: DataFrame,
    partners: DataFrame,
    as_of: str,
    small_limit: float = 10.0,
    min_age_months: int = 6,
    refund_min: float = 10.0,
    approval_limit: float = 1000.0,
    tax_rate: float = 0.20,
    account: str = "411000",
) -> DataFrame:
    """Clear small old customer credits to income and tax; refund larger partner credits.

    Clearance rows: one per open credit line of at most ``small_limit`` older
    than ``min_age_months``, split into income and tax at ``tax_rate``.
    Refund rows: per partner and company, the remaining credit above
    ``refund_min``; approval is needed above ``approval_limit`` or when the
    partner has no bank account.
    """
    a = F.lit(as_of).cast("date")
    credits = distinct_lines(
        lines.filter(F.col("status").isin(POSTED) & (F.col("account") == account) & (F.col("amount_remaining") < 0) & F.col("partner_id").isNotNull())
    )
    small = (F.abs("amount_remaining") <= small_limit) & (F.col("date") <= F.add_months(a, -min_age_months))
    amt = F.abs(F.col("amount_remaining"))
    income = F.round(amt / F.lit(1 + tax_rate), 2)
    clear = credits.filter(small).select(
        "partner_id", "company", F.lit("clearance").alias("kind"), "line_id", amt.cast(MONEY).alias("amount"),
        income.cast(MONEY).alias("income"), (amt - income).cast(MONEY).alias("tax"), F.lit(False).alias("needs_approval"),
    )
    rest = credits.filter(~small).groupBy("partner_id", "company").agg(F.sum(amt).alias("amount")).filter(F.col("amount") > refund_min)
    banks = partners.select("partner_id", F.col("iban"))
    refund = rest.join(banks, "partner_id", "left").select(
        "partner_id", "company", F.lit("refund").alias("kind"), F.lit(None).cast("bigint").alias("line_id"), F.col("amount").cast(MONEY).alias("amount"),
        F.lit(None).cast(MONEY).alias("income"), F.lit(None).cast(MONEY).alias("tax"),
        ((F.col("amount") > approval_limit) | F.col("iban").isNull() | (F.trim(F.col("iban")) == "")).alias("needs_approval"),
    )
    return clear.unionByName(refund)
