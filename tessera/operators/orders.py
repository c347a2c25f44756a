"""Sales and purchase orders: line amounts, totals, taxes, discounts, margins,
invoicing figures, payment terms and ABC classes.

Order lines carry their header.  A re-imported copy repeats ``(order_id,
sequence)`` and is counted once.  Only ``normal`` lines carry products and
amounts; title and pack markers structure the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY, QTY, drop_digits, exact_product, ratio, share_of
from tessera.operators.lookups import rate_to_company
from tessera.operators.ranking import global_row_number, global_running_sums

COMPANY_CURRENCY = "EUR"


def distinct_order_lines(lines: DataFrame, where: Column | None = None) -> DataFrame:
    """Order lines without repeats, of those that meet ``where``; copies are alike, so the filter goes first and reaches the scan."""
    return (lines if where is None else lines.filter(where)).dropDuplicates(["order_id", "sequence"])


def net_price() -> Column:
    """Unit price after the line discount: percent points, a fixed amount per unit, or none."""
    return (
        F.when(F.col("discount_type") == "percent", F.col("price") * (F.lit(1) - F.col("discount") / F.lit(100)))
        .when(F.col("discount_type") == "fixed", F.col("price") - F.col("discount"))
        .otherwise(F.col("price"))
    )


AMOUNT_PLACES = 14


def line_units(quantity: Column | None = None) -> Column:
    """Exact ``quantity x net price`` (quantity defaults to the line's qty) as a whole number of 10^-14.

    Whole numbers keep every digit; the product of wide decimals would be cut
    to 6 places before it is rounded.
    """
    q, p, d = ((c * 10000).cast("decimal(20,0)") for c in (F.col("qty") if quantity is None else quantity, F.col("price"), F.coalesce("discount", F.lit(0))))
    p = p.cast("decimal(17,0)")
    percent = q * p * (1000000 - d).cast("decimal(10,0)")
    fixed = q * F.when(F.col("discount_type") == "fixed", p - d).otherwise(p).cast("decimal(17,0)") * 1000000
    return F.when(F.col("discount_type") == "percent", percent).otherwise(fixed)


def line_ex_tax(quantity: Column | None = None) -> Column:
    """round_half_up(qty x net price, 2)."""
    return (drop_digits(line_units(quantity), AMOUNT_PLACES - 2) / 100).cast(MONEY)


def not_invoiced() -> Column:
    """The line's quantity still to be invoiced."""
    return F.col("qty") - F.coalesce(F.col("invoiced_qty"), F.lit(0))


def uninvoiced_in_tax() -> Column:
    """round_half_up(quantity still to be invoiced x net price x (1 + tax rate), 2)."""
    units = line_units(not_invoiced()) * (10000 + F.col("tax_rate") * 10000).cast("decimal(10,0)")
    return (drop_digits(units, AMOUNT_PLACES + 2) / 100).cast(MONEY)


def normal_lines(lines: DataFrame, where: Column | None = None) -> DataFrame:
    """Product lines without repeats, of those that meet ``where``."""
    normal = F.col("line_type") == "normal"
    return distinct_order_lines(lines, normal if where is None else normal & where)


def invoice_entries(lines: DataFrame) -> DataFrame:
    """Invoice journal lines per order: revenue per tax rate, tax per non-zero rate, and the customer debit."""
    per_rate = normal_lines(lines).groupBy("order_id", "tax_rate").agg(F.sum(line_ex_tax()).alias("base"))
    revenue = per_rate.select("order_id", F.lit("701000").alias("account"), "tax_rate", F.col("base").alias("amount"))
    tax = per_rate.filter(F.col("tax_rate") != 0).select(
        "order_id", F.lit("445710").alias("account"), "tax_rate", F.round(F.col("tax_rate") * F.col("base"), 2).alias("amount")
    )
    credits = revenue.unionByName(tax)
    customer = credits.groupBy("order_id").agg(F.sum("amount").alias("amount")).select(
        "order_id", F.lit("411000").alias("account"), F.lit(None).cast("decimal(6,4)").alias("tax_rate"), "amount"
    )
    credit_lines = credits.select(
        "order_id", "account", "tax_rate",
        F.when(F.col("amount") < 0, -F.col("amount")).otherwise(0).cast(MONEY).alias("debit"),
        F.when(F.col("amount") > 0, F.col("amount")).otherwise(0).cast(MONEY).alias("credit"),
    )
    debit_lines = customer.select(
        "order_id", "account", "tax_rate",
        F.when(F.col("amount") > 0, F.col("amount")).otherwise(0).cast(MONEY).alias("debit"),
        F.when(F.col("amount") < 0, -F.col("amount")).otherwise(0).cast(MONEY).alias("credit"),
    )
    out = credit_lines.unionByName(debit_lines)
    return out.filter((F.col("debit") != 0) | (F.col("credit") != 0))


def order_amounts(lines: DataFrame) -> DataFrame:
    """Per order: currency, date, ex-tax total and tax computed per rate on summed bases."""
    dl = distinct_order_lines(lines)
    headers = dl.groupBy("order_id").agg(F.max("currency").alias("currency"), F.max("order_date").alias("order_date"))
    per_rate = dl.filter(F.col("line_type") == "normal").groupBy("order_id", "tax_rate").agg(F.sum(line_ex_tax()).alias("base"))
    sums = per_rate.groupBy("order_id").agg(
        F.sum("base").alias("ex_tax"), F.sum(F.round(F.col("tax_rate") * F.col("base"), 2)).alias("tax")
    )
    return headers.join(sums, "order_id", "left").select(
        "order_id", "currency", "order_date",
        F.coalesce("ex_tax", F.lit(0)).alias("ex_tax"), F.coalesce("tax", F.lit(0)).alias("tax"),
    )


def order_totals(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Order totals ex and in tax, in order currency and (at the rate of the order date) in company currency."""
    amounts = rate_to_company(order_amounts(lines), rates, F.col("currency"), F.col("order_date"))
    in_tax = F.col("ex_tax") + F.col("tax")
    return amounts.select(
        "order_id", "currency",
        F.col("ex_tax").cast(MONEY).alias("ex_tax"), F.col("tax").cast(MONEY).alias("tax"), in_tax.cast(MONEY).alias("in_tax"),
        "rate", F.round(in_tax * F.col("rate"), 2).cast(MONEY).alias("company_in_tax"),
    )


def tax_breakdown(lines: DataFrame) -> DataFrame:
    """Taxable base per order and rate, and the tax computed on that summed base."""
    per_rate = normal_lines(lines).groupBy("order_id", "tax_rate").agg(F.sum(line_ex_tax()).alias("base"))
    return per_rate.select(
        "order_id", "tax_rate", F.col("base").cast(MONEY).alias("base"),
        F.round(F.col("base") * F.col("tax_rate"), 2).cast(MONEY).alias("tax"),
    )


def spread_discount(lines: DataFrame) -> DataFrame:
    """Header discount spread over normal lines by amount; the last line takes the rounding difference."""
    nl = normal_lines(lines, F.col("header_discount_type").isin("percent", "fixed")).withColumn("line_amt", line_ex_tax())
    per_order = Window.partitionBy("order_id")
    nl = nl.withColumn("order_amt", F.sum("line_amt").over(per_order)).withColumn("last_seq", F.max("sequence").over(per_order))
    nl = nl.filter(F.col("order_amt") != 0)
    total = F.when(
        F.col("header_discount_type") == "percent", F.round(F.col("order_amt") * F.col("header_discount") / F.lit(100), 2)
    ).otherwise(F.least(F.col("header_discount"), F.col("order_amt")))
    nl = nl.withColumn("order_disc", total).withColumn("share", share_of("order_disc", "line_amt", "order_amt"))
    others = F.sum(F.when(F.col("sequence") != F.col("last_seq"), F.col("share")).otherwise(0)).over(per_order)
    disc = F.when(F.col("sequence") == F.col("last_seq"), F.col("order_disc") - others).otherwise(F.col("share"))
    nl = nl.withColumn("line_disc", disc)
    return nl.select(
        "order_id", "sequence", F.col("line_amt").cast(MONEY).alias("amount"), F.col("line_disc").cast(MONEY).alias("discount"),
        (F.col("line_amt") - F.col("line_disc")).cast(MONEY).alias("new_amount"),
    )


def pack_subtotals(lines: DataFrame) -> DataFrame:
    """Subtotal of the normal lines since the previous pack marker, on each end-of-pack line."""
    dl = distinct_order_lines(lines)
    marker = F.col("line_type").isin("start_of_pack", "end_of_pack")
    w = Window.partitionBy("order_id").orderBy("sequence").rowsBetween(Window.unboundedPreceding, -1)
    tagged = dl.withColumn("seg", F.coalesce(F.sum(F.when(marker, 1).otherwise(0)).over(w), F.lit(0)))
    sums = tagged.filter(F.col("line_type") == "normal").groupBy("order_id", "seg").agg(F.sum(line_ex_tax()).alias("subtotal"))
    ends = tagged.filter(F.col("line_type") == "end_of_pack").select("order_id", "sequence", "seg")
    return ends.join(sums, ["order_id", "seg"], "left").select(
        "order_id", "sequence", F.coalesce("subtotal", F.lit(0)).cast(MONEY).alias("subtotal")
    )


def margins(lines: DataFrame) -> DataFrame:
    """Margin of sale order lines with a positive cost, as a share of revenue and of cost."""
    nl = normal_lines(lines, (F.col("order_kind") == "sale") & F.col("cost").isNotNull() & (F.col("cost") > 0))
    rev = line_ex_tax()
    cost_total = F.round(exact_product("cost", "qty"), 2)
    out = nl.select("order_id", "sequence", "partner_id", "status", "order_date", "qty", rev.alias("revenue"), cost_total.alias("cost_total"))
    m = F.col("revenue") - F.col("cost_total")
    return out.select(
        "order_id", "sequence", "partner_id", "status", "order_date", "qty",
        F.col("revenue").cast(MONEY).alias("revenue"), F.col("cost_total").cast(MONEY).alias("cost_total"), m.cast(MONEY).alias("margin"),
        F.when(F.col("revenue") == 0, F.lit(0)).otherwise(F.round(F.lit(100) * m / F.col("revenue"), 2)).cast("decimal(10,2)").alias("margin_rate"),
        F.when(F.col("cost_total") == 0, F.lit(0)).otherwise(F.round(F.lit(100) * m / F.col("cost_total"), 2)).cast("decimal(10,2)").alias("markup_rate"),
    )


def customer_sales(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Quantity, revenue and mean margin rate per customer; customers ranked by that rate."""
    sel = normal_lines(lines, (F.col("order_kind") == "sale")
        & F.col("status").isin("confirmed", "completed")
        & (F.col("order_date") >= F.lit(start).cast("date"))
        & (F.col("order_date") <= F.lit(end).cast("date"))
    )
    rate = F.when(
        F.col("cost").isNotNull() & (F.col("cost") > 0),
        F.when(line_ex_tax() == 0, F.lit(0)).otherwise(
            F.round(F.lit(100) * (line_ex_tax() - F.round(exact_product("cost", "qty"), 2)) / line_ex_tax(), 2)
        ),
    )
    agg = sel.groupBy("partner_id").agg(
        F.sum("qty").alias("qty"), F.sum(line_ex_tax()).alias("revenue"), F.avg(rate.cast("double")).alias("avg_margin_rate")
    )
    ranked = global_row_number(agg, [F.col("avg_margin_rate").desc_nulls_last(), F.col("partner_id").asc()], name="rank")
    return ranked.select(
        "partner_id", F.col("qty").cast(QTY).alias("qty"), F.col("revenue").cast(MONEY).alias("revenue"),
        "avg_margin_rate", F.col("rank").cast("int").alias("rank"),
    )


def invoiced_amounts(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Invoiced amount and share per order, scaled into company currency for foreign orders."""
    inv = normal_lines(lines).groupBy("order_id").agg(
        F.sum(line_ex_tax(F.coalesce(F.col("invoiced_qty"), F.lit(0)))).alias("invoiced")
    )
    amounts = rate_to_company(order_amounts(lines), rates, F.col("currency"), F.col("order_date"))
    j = amounts.join(inv, "order_id", "left").withColumn("invoiced", F.coalesce("invoiced", F.lit(0)))
    share = F.when(F.col("ex_tax") != 0, F.round(F.col("invoiced") / F.col("ex_tax"), 4))
    company_ex = F.round(F.col("ex_tax") * F.col("rate"), 2)
    is_eur = F.upper(F.trim(F.col("currency"))) == COMPANY_CURRENCY
    return j.select(
        "order_id", F.col("invoiced").cast(MONEY).alias("invoiced"), share.cast("decimal(10,4)").alias("share"),
        F.when(is_eur, F.col("invoiced")).otherwise(F.round(company_ex * share, 2)).cast(MONEY).alias("company_invoiced"),
    )


def accrue_uninvoiced(lines: DataFrame) -> DataFrame:
    """Delivered but not invoiced quantities of open orders, valued at the line's net amount."""
    sel = normal_lines(lines, F.col("status").isin("confirmed", "completed") & (F.col("qty") > 0) & (F.col("delivered_qty") > F.col("invoiced_qty"))
    )
    # line total x (delivered - invoiced) / qty is exactly (delivered - invoiced) x net price
    accrual = line_ex_tax(F.col("delivered_qty") - F.col("invoiced_qty"))
    return sel.select(
        "order_id", "sequence", "order_kind", "product", accrual.cast(MONEY).alias("accrual"),
        F.when(F.col("order_kind") == "sale", F.lit("credit")).otherwise(F.lit("debit")).alias("side"),
    )


def backorders(lines: DataFrame) -> DataFrame:
    """Planned deliveries for the undelivered remainder of partly delivered lines."""
    sel = normal_lines(lines, F.col("status").isin("confirmed", "completed") & (F.col("delivered_qty") > 0) & (F.col("delivered_qty") < F.col("qty"))
    )
    return sel.select("order_id", "sequence", "order_kind", "product", (F.col("qty") - F.col("delivered_qty")).cast(QTY).alias("backorder_qty"))


def due_date(t: Column, kind: Column, n: Column, unit: Column, day: Column) -> Column:
    """Due date of a payment condition line for invoice date ``t``."""
    m = F.when(unit == "months", F.add_months(t, n)).otherwise(F.date_add(t, n))
    eom_plus = F.when(unit == "months", F.add_months(F.last_day(t), n)).otherwise(F.date_add(F.last_day(t), n))
    return (
        F.when(kind == "net", m)
        .when(kind == "end_of_month_n_days", eom_plus)
        .when(kind == "n_days_end_of_month", F.last_day(m))
        .when(kind == "n_days_end_of_month_at", F.date_add(F.last_day(m), F.coalesce(day, F.lit(0))))
    )


def invoice_terms(invoices: DataFrame, conditions: DataFrame) -> DataFrame:
    """Payment terms per invoice: shares by percentage (the last takes the remainder) and due dates.

    ``invoices``: ``order_id, total, invoice_date, condition``.  The
    condition table is a fixed dimension and is broadcast.
    """
    cond = conditions.withColumn("condition", F.trim("condition"))
    j = invoices.join(F.broadcast(cond), "condition")
    w = Window.partitionBy("order_id")
    j = j.withColumn("last_seq", F.max("sequence").over(w)).withColumn(
        "part", F.round(F.col("total") * F.col("percentage") / F.lit(100), 2)
    )
    others = F.sum(F.when(F.col("sequence") != F.col("last_seq"), F.col("part")).otherwise(0)).over(w)
    amount = F.when(F.col("sequence") == F.col("last_seq"), F.col("total") - others).otherwise(F.col("part"))
    return j.select(
        "order_id", F.col("sequence").cast("int").alias("sequence"), amount.cast(MONEY).alias("amount"),
        due_date(F.col("invoice_date"), F.col("type"), F.col("n"), F.col("unit"), F.col("day")).alias("due_date"),
    )


def installments(schedules: DataFrame, n: int) -> DataFrame:
    """``n`` monthly instalments of round(total / n, 2); the last takes the remainder.

    ``schedules``: ``order_id, total, start``.
    """
    part = F.round(F.col("total") / F.lit(n), 2)
    ex = schedules.select("order_id", "total", "start", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("term"))
    amount = F.when(F.col("term") < n, part).otherwise(F.col("total") - part * F.lit(n - 1))
    return ex.select(
        "order_id", F.col("term").cast("int").alias("term"), F.add_months(F.col("start"), F.col("term") - 1).alias("due_date"),
        amount.cast(MONEY).alias("amount"),
    )


ABC_CLASSES = [("A", 20, 80), ("B", 50, 95), ("C", 100, 100)]


def abc_analysis(facts: DataFrame, classes: Sequence[tuple[str, int, int]] = ABC_CLASSES) -> DataFrame:
    """ABC classes from cumulative rounded shares of quantity and worth.

    ``facts``: ``product, qty, worth`` rows.  Products are ordered by worth
    descending then product; the cumulative shares run on the distributed
    running-sum helper, and the two grand totals are one small aggregate.
    """
    per = facts.groupBy("product").agg(F.sum("qty").alias("qty"), F.sum("worth").alias("worth"))
    per = per.filter((F.col("qty") != 0) | (F.col("worth") != 0))
    tot = per.agg(F.sum("qty").alias("tq"), F.sum("worth").alias("tw")).first()
    tq, tw = tot["tq"] or 0, tot["tw"] or 0

    def share(c: str, total) -> Column:
        if total == 0:
            return F.lit(0).cast("decimal(10,3)")
        return ratio(100 * F.col(c), F.lit(total), 3, 4, 4).cast("decimal(10,3)")

    per = per.withColumn("qty_share", share("qty", tq)).withColumn("worth_share", share("worth", tw))
    run = global_running_sums(
        per, [F.col("worth").desc(), F.col("product").asc()], {"cum_qty": "qty_share", "cum_worth": "worth_share"}
    )
    cls = F.lit(None).cast("string")
    for name, lq, lw in reversed(list(classes)):
        ok = (F.round(F.col("cum_qty"), 2) <= lq) & (F.round(F.col("cum_worth"), 2) <= lw)
        cls = F.when(ok, F.lit(name)).otherwise(cls)
    return run.select(
        "product", F.col("qty").cast(QTY).alias("qty"), F.col("worth").cast(MONEY).alias("worth"), "qty_share", "worth_share",
        F.col("cum_qty").cast("decimal(10,3)").alias("cum_qty"), F.col("cum_worth").cast("decimal(10,3)").alias("cum_worth"),
        cls.alias("abc_class"),
    )


def sales_facts(lines: DataFrame) -> DataFrame:
    """Quantity and worth of each confirmed or completed sale line, for the sales ABC analysis."""
    sel = normal_lines(lines, (F.col("order_kind") == "sale") & F.col("status").isin("confirmed", "completed"))
    return sel.select("product", "qty", line_ex_tax().alias("worth"))


def credit_exposure(ledger_lines: DataFrame, order_lines: DataFrame, partners: DataFrame, account: str = "411000") -> DataFrame:
    """Customer exposure per partner and company: ledger balance + uninvoiced open orders - unposted payments.

    Each part is aggregated on its own table first; the three small
    aggregates are then joined, and flagged against the partner's credit limit.
    """
    dl = ledger_lines.dropDuplicates(["line_id"]).filter(F.col("account") == account)
    led = dl.groupBy("partner_id", "company").agg(
        F.sum(F.when(F.col("status").isin("accounted", "daybook"), F.col("debit") - F.col("credit")).otherwise(0)).alias("balance"),
        F.sum(F.when((F.col("journal") == "BNK") & (F.col("status") == "draft"), F.col("credit")).otherwise(0)).alias("unposted"),
    )
    ol = normal_lines(order_lines, (F.col("order_kind") == "sale") & (F.col("status") == "confirmed") & (not_invoiced() > 0))
    orders = ol.groupBy("partner_id", "company").agg(F.sum(uninvoiced_in_tax()).alias("uninvoiced"))
    customers = partners.filter(F.col("is_customer")).select("partner_id", "credit_limit")
    j = led.join(orders, ["partner_id", "company"], "full").join(customers, "partner_id", "inner")
    bal, uninv, unp = (F.coalesce(F.col(c), F.lit(0)) for c in ["balance", "uninvoiced", "unposted"])
    exposure = bal + uninv - unp
    out = j.select(
        "partner_id", "company", bal.cast(MONEY).alias("balance"), uninv.cast(MONEY).alias("uninvoiced"),
        unp.cast(MONEY).alias("unposted"), exposure.cast(MONEY).alias("exposure"),
        (F.col("credit_limit").isNotNull() & (exposure > F.col("credit_limit"))).alias("over_limit"),
    )
    return out.filter((F.col("balance") != 0) | (F.col("uninvoiced") != 0) | (F.col("unposted") != 0))


def early_payment_discount(terms: DataFrame, invoices: DataFrame, rate: str = "0.02", delay_days: int = 10) -> DataFrame:
    """Spread each invoice's early-payment discount over its terms by share, with the discount deadline.

    Invoice discount = round(total x rate, 2); each term but the last gets
    round(discount x term amount / total, 2), the last the rest; deadline =
    max(due date - delay, invoice date).
    """
    j = terms.join(invoices.select("order_id", "total", "invoice_date"), "order_id").filter(F.col("total") != 0)
    w = Window.partitionBy("order_id")
    disc = F.round(F.col("total") * F.lit(rate).cast("decimal(6,4)"), 2)
    j = j.withColumn("inv_disc", disc).withColumn("last_seq", F.max("sequence").over(w))
    j = j.withColumn("part", share_of("inv_disc", "amount", "total"))
    others = F.sum(F.when(F.col("sequence") != F.col("last_seq"), F.col("part")).otherwise(0)).over(w)
    share = F.when(F.col("sequence") == F.col("last_seq"), F.col("inv_disc") - others).otherwise(F.col("part"))
    return j.select(
        "order_id", "sequence", "amount", "due_date", share.cast(MONEY).alias("discount"),
        F.greatest(F.date_sub(F.col("due_date"), delay_days), F.col("invoice_date")).alias("discount_deadline"),
    )


def merge_documents(lines: DataFrame, statuses: Sequence[str] = ("draft", "confirmed")) -> DataFrame:
    """Open orders of one kind that agree on partner, currency, company and tax rates, as proposals to merge.

    One row per order: merged_order_id is the order it would become part of,
    the one with the smallest id, which then bears the order numbers of all its
    rows.  ``conflicts`` names header fields (payment condition, header
    discount) whose values differ in the group, which blocks the merge.
    """
    dl = distinct_order_lines(lines, F.col("status").isin(list(statuses)))
    discount = F.concat_ws(":", F.coalesce("header_discount_type", F.lit("")), F.coalesce(F.col("header_discount").cast("string"), F.lit("")))
    rates = F.array_sort(F.collect_set(F.when(F.col("line_type") == "normal", F.col("tax_rate"))))  # a few per order
    same = ["order_kind", "partner_id", "currency", "company"]
    orders = dl.groupBy("order_id", *same).agg(
        F.max("order_number").alias("order_number"), F.coalesce(F.max("payment_condition"), F.lit("")).alias("payment_condition"),
        F.max(discount).alias("header_discount"), rates.cast("string").alias("tax_rates"), F.count(F.lit(1)).alias("line_count"),
    ).filter("partner_id is not null and currency is not null and company is not null")
    same.append("tax_rates")
    blocks = [F.when(F.min(c) != F.max(c), F.lit(c)) for c in ("payment_condition", "header_discount")]
    groups = orders.groupBy(*same).agg(F.min("order_id").alias("merged_order_id"), F.count(F.lit(1)).alias("order_count"), F.array_compact(F.array(*blocks)).alias("conflicts"))
    found = orders.join(groups.filter("order_count > 1"), same)
    return found.select("merged_order_id", "order_id", "order_number", *same, "line_count", "order_count", "conflicts", (F.size("conflicts") == 0).alias("mergeable"))


def in_company_currency(amount: str | Column) -> Column:
    """``amount`` at the row's ``rate``, rounded half-up to cents from the exact product."""
    return F.round((F.col(amount) if isinstance(amount, str) else amount).cast("decimal(19,2)") * F.col("rate"), 2).cast(MONEY)


def open_orders(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Confirmed orders still to be invoiced: (order_id, order_kind, company, currency, condition, uninvoiced, rate, total).

    uninvoiced includes tax; total is the same in company currency at the rate
    of the order date, null where there is no rate.  condition is the payment
    condition of the first line that has one.
    """
    dl = distinct_order_lines(lines, F.col("status") == "confirmed")
    waits = (F.col("line_type") == "normal") & (not_invoiced() > 0)
    condition = F.nullif(F.trim("payment_condition"), F.lit(""))
    orders = dl.groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in ("order_kind", "company", "currency", "order_date")],
        F.min_by(condition, F.when(condition.isNotNull(), F.col("sequence"))).alias("condition"),
        F.sum(F.when(waits, uninvoiced_in_tax())).alias("uninvoiced"),
    ).filter("uninvoiced is not null")
    rated = rate_to_company(orders, rates, F.col("currency"), F.col("order_date"))
    return rated.select("order_id", "order_kind", "company", "currency", "condition", F.col("uninvoiced").cast(MONEY).alias("uninvoiced"), "rate", in_company_currency("uninvoiced").alias("total"))


def order_accruals(lines: DataFrame, rates: DataFrame, as_of: str) -> DataFrame:
    """The accruals of orders dated by ``as_of``, with company, currency, rate and ``amount`` in company currency (null without a rate)."""
    headers = lines.groupBy("order_id").agg(*[F.max(c).alias(c) for c in ("company", "currency", "order_date")])
    due = accrue_uninvoiced(lines).join(headers.filter(F.col("order_date") <= F.lit(as_of).cast("date")), "order_id")
    rated = rate_to_company(due, rates, F.col("currency"), F.col("order_date"))
    return rated.select("order_id", "sequence", "order_kind", "company", "currency", "accrual", "rate", in_company_currency("accrual").alias("amount"))


def delivery_states(lines: DataFrame, moves: DataFrame, products: DataFrame) -> DataFrame:
    """What the realized moves delivered or received of every order and storable product, with the states that follow.

    Returned goods count against the deliveries.  Products are a fixed
    dimension; an order has at most one row for each, so its window is small.
    """
    ordered = normal_lines(lines, F.col("status").isin("confirmed", "completed") & (F.col("qty") != 0))
    storable = products.filter(F.col("product_type") == "storable").select("product")
    ordered = ordered.join(F.broadcast(storable), "product", "left_semi").groupBy("order_id", "product").agg(
        F.max("order_kind").alias("order_kind"), F.sum("qty").cast(QTY).alias("ordered_qty"),
        F.sum(F.coalesce("delivered_qty", F.lit(0))).cast(QTY).alias("recorded_qty"),
    )

    def net(into: str, out_of: str, place: str) -> Column:
        return F.sum(F.when(F.col(into) == place, F.col("qty")).otherwise(0) - F.when(F.col(out_of) == place, F.col("qty")).otherwise(0))

    realized = moves.filter((F.col("status") == "realized") & F.col("order_id").isNotNull()).dropDuplicates(["line_id"])
    moved = realized.groupBy("order_id", "product").agg(
        net("to_location", "from_location", "CUSTOMERS").alias("delivered"), net("from_location", "to_location", "SUPPLIERS").alias("received")
    )
    both = ordered.join(moved, ["order_id", "product"], "left")
    both = both.withColumn("moved_qty", F.coalesce(F.when(F.col("order_kind") == "sale", F.col("delivered")).otherwise(F.col("received")), F.lit(0)).cast(QTY))
    state = F.when(F.col("moved_qty") == 0, "none").when(F.col("moved_qty") < F.col("ordered_qty"), "partial").otherwise("full")
    both = both.withColumn("product_state", state)
    order = Window.partitionBy("order_id")
    alike = F.min("product_state").over(order) == F.max("product_state").over(order)
    return both.select("order_id", "product", "ordered_qty", "recorded_qty", "moved_qty", "product_state", F.when(alike, F.col("product_state")).otherwise("partial").alias("order_state"))
