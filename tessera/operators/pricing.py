"""Lookups that price and tax lines: unit conversion, tax resolution, price lists,
pricing grids, and values inherited down a category tree.

Configuration (conversions, tax sets, price rules, grids) is small and is
either broadcast or turned into CASE chains; fact rows never meet each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.decimals import QTY
from tessera.session import cut_lineage


def convert_units(df: DataFrame, conversions: DataFrame, qty: str, from_unit: str, to_unit: str) -> DataFrame:
    """Convert ``qty`` from ``from_unit`` to ``to_unit``.

    ``conversions``: ``from_unit, to_unit, coefficient, product, formula``.
    A product's own formula (a SQL expression over ``qty``) wins, then the
    direct coefficient, then 1 / the reverse coefficient at 12 places; no
    chaining.  Same units convert unchanged; a zero coefficient or no
    conversion gives a null quantity and a ``reason``.  Coefficients arrive by
    broadcast equi-joins; formulas become one CASE over their distinct texts.
    """
    conv = conversions.select(
        F.col("from_unit").alias("_f"), F.col("to_unit").alias("_t"), F.col("coefficient").cast("decimal(20,8)").alias("_c"), "product", "formula"
    )
    generic = conv.filter(F.col("product").isNull())
    direct = generic.select(F.col("_f").alias(from_unit), F.col("_t").alias(to_unit), F.col("_c").alias("_direct"))
    reverse = generic.select(F.col("_t").alias(from_unit), F.col("_f").alias(to_unit), F.col("_c").alias("_reverse"))
    own = conv.filter(F.col("product").isNotNull() & F.col("formula").isNotNull()).select(
        "product", F.col("_f").alias(from_unit), F.col("_t").alias(to_unit), F.col("formula").alias("_formula")
    )
    j = df.join(F.broadcast(direct), [from_unit, to_unit], "left").join(F.broadcast(reverse), [from_unit, to_unit], "left")
    j = j.join(F.broadcast(own), ["product", from_unit, to_unit], "left")
    q = F.col(qty).cast("decimal(20,4)")
    by_formula = F.lit(None).cast("decimal(38,12)")
    for (text,) in own.select("_formula").distinct().collect():
        by_formula = F.when(F.col("_formula") == text, F.expr(text.replace("qty", f"`{qty}`")).cast("decimal(38,12)")).otherwise(by_formula)
    value = (
        F.when(F.col(from_unit) == F.col(to_unit), q)
        .when(F.col("_formula").isNotNull(), by_formula)
        .when(F.col("_direct") != 0, q * F.col("_direct"))
        .when(F.col("_direct").isNull() & (F.col("_reverse") != 0), q * F.round(F.lit(1) / F.col("_reverse"), 12))
    )
    reason = (
        F.when((F.col(from_unit) == F.col(to_unit)) | F.col("_formula").isNotNull(), F.lit(None))
        .when((F.col("_direct") == 0) | (F.col("_direct").isNull() & (F.col("_reverse") == 0)), F.lit("zero coefficient"))
        .when(F.col("_direct").isNull() & F.col("_reverse").isNull(), F.lit("no conversion"))
    )
    return j.withColumn("converted_qty", F.round(value, 4).cast(QTY)).withColumn("reason", reason.cast("string")).drop("_direct", "_reverse", "_formula")


def resolve_taxes(lines: DataFrame, product_taxes: DataFrame, family_taxes: DataFrame, positions: DataFrame, tax_lines: DataFrame, at: Column) -> DataFrame:
    """Tax set and rate of each line.

    The set comes from the product, else its family (category); the line's
    fiscal position replaces a set it maps exactly (sets compare sorted); the
    rate is the tax line valid at ``at`` (latest start wins).  Inputs:
    ``product_taxes(product, taxes)``, ``family_taxes(category, taxes)``,
    ``positions(position, from_taxes, to_taxes)``, ``tax_lines(tax, valid_from,
    valid_to, rate)``; ``lines`` carry ``product``, ``category`` and ``position``.
    """
    j = lines.join(F.broadcast(product_taxes.select("product", F.array_sort("taxes").alias("p_taxes"))), "product", "left")
    j = j.join(F.broadcast(family_taxes.select("category", F.array_sort("taxes").alias("f_taxes"))), "category", "left")
    j = j.withColumn("taxes", F.coalesce("p_taxes", "f_taxes"))
    pos = positions.select("position", F.array_sort("from_taxes").alias("taxes"), F.array_sort("to_taxes").alias("mapped"))
    j = j.join(F.broadcast(pos), ["position", "taxes"], "left").withColumn("taxes", F.coalesce("mapped", "taxes")).drop("mapped", "p_taxes", "f_taxes")
    rated = j.withColumn("_at", at).select("*", F.explode_outer("taxes").alias("tax"))
    tl = tax_lines.select("tax", "valid_from", "valid_to", "rate")
    cond = (F.col("r.tax") == F.col("l.tax")) & (F.col("r.valid_from") <= F.col("l._at")) & (F.col("r.valid_to").isNull() | (F.col("l._at") <= F.col("r.valid_to")))
    m = rated.alias("l").join(F.broadcast(tl.alias("r")), cond, "left").select("l.*", F.col("r.rate").alias("rate"), F.col("r.valid_from").alias("_vf"))
    keys = [c for c in rated.columns if c not in ("tax", "_at")]
    best = m.groupBy(*keys, "tax").agg(F.max_by("rate", "_vf").alias("rate"))
    return best.groupBy(*keys).agg(F.sum("rate").alias("tax_rate"), F.count(F.when(F.col("tax").isNotNull() & F.col("rate").isNull(), 1)).alias("missing_rates"))


def apply_price_list(lines: DataFrame, line_key: Sequence[str], partner_lists: DataFrame, lists: DataFrame, rules: DataFrame) -> DataFrame:
    """Price each line from its partner's active price list.

    Rules with ``min_qty <= qty`` for the product apply; without any, those
    for its category.  Each rule gives a price (increase %, discount % or
    fixed, or replace); the lowest wins, ties to the larger ``min_qty``; the
    list's general discount (%) applies last, also to lines no rule prices.
    Inputs: ``lines`` with ``line_key``, ``partner_id, product, category,
    qty, base_price``; ``partner_lists(partner_id, list)``, ``lists(list,
    general_discount)``, ``rules(list, product, category, min_qty, kind, amount)``.
    """
    key = list(line_key)
    base = lines.join(partner_lists, "partner_id", "left").join(F.broadcast(lists), "list", "left")
    prod_rules = rules.filter(F.col("product").isNotNull()).select("list", "product", F.col("min_qty").alias("r_min"), "kind", "amount", F.lit(0).alias("scope"))
    cat_rules = rules.filter(F.col("product").isNull()).select("list", "category", F.col("min_qty").alias("r_min"), "kind", "amount", F.lit(1).alias("scope"))
    slim = base.select(*key, "list", "product", "category", "qty", "base_price")
    p = slim.join(F.broadcast(prod_rules), ["list", "product"]).filter(F.col("r_min") <= F.col("qty"))
    c = slim.join(F.broadcast(cat_rules), ["list", "category"]).filter(F.col("r_min") <= F.col("qty"))
    cand = p.unionByName(c)
    price = F.col("base_price")
    result = (
        F.when(F.col("kind") == "increase", price * (F.lit(1) + F.col("amount") / 100))
        .when(F.col("kind") == "discount_percent", price * (F.lit(1) - F.col("amount") / 100))
        .when(F.col("kind") == "discount_fixed", price - F.col("amount"))
        .when(F.col("kind") == "replace", F.col("amount"))
    )
    cand = cand.withColumn("_price", F.round(result, 4))
    best = cand.groupBy(*key).agg(F.min_by(F.struct("_price", "r_min"), F.struct(F.col("scope"), F.col("_price"), -F.col("r_min"))).alias("_w"))
    j = base.join(best, key, "left")
    chosen = F.coalesce(F.col("_w._price"), F.col("base_price"))
    final = F.round(chosen * (F.lit(1) - F.coalesce(F.col("general_discount"), F.lit(0)) / 100), 4)
    return j.select(*key, "partner_id", "product", "qty", "base_price", "list", F.col("_w.r_min").alias("rule_min_qty"), final.cast("decimal(20,4)").alias("list_price"))


def apply_pricing_rules(df: DataFrame, criteria: Sequence[tuple[str, str]], grid: Sequence[tuple[Sequence, dict]], results: Sequence[tuple[str, str]]) -> DataFrame:
    """Fill fields from a pricing grid.

    ``criteria``: up to four (column, operator), the operator ``>``, ``<`` or
    ``=`` comparing the column with a threshold.  ``grid``: rows of one
    threshold per criterion and named parameters.  Of the grid rows that meet
    all criteria, those with the nearest threshold of the last criterion win,
    among them those nearest in the criterion before, and so on; then the first
    in the grid.  Criteria after the last column with a value don't count.
    ``results``: (field, SQL expression), which may read the row's parameters
    and fields filled before it.  ``grid_row`` is the row chosen, from 0;
    without one the fields are null.
    """

    def passes(k: int, threshold: object) -> Column:
        value, operator = F.col(criteria[k][0]), criteria[k][1]
        return value > threshold if operator == ">" else value < threshold if operator == "<" else value == threshold

    chosen = F.lit(None).cast("int")
    for used in range(1, len(criteria) + 1):  # the first ``used`` criteria have the say
        order = list(range(len(grid)))
        for k in range(used):
            if criteria[k][1] != "=":
                order.sort(key=lambda i: grid[i][0][k], reverse=criteria[k][1] == ">")
        pick = [F.when(reduce(and_, [passes(k, grid[i][0][k]) for k in range(used)]), F.lit(i)) for i in order]
        chosen = F.when(F.col(criteria[used - 1][0]).isNotNull(), F.coalesce(*pick)).otherwise(chosen)
    out = df.withColumn("grid_row", chosen)
    names = list(dict.fromkeys(name for _, parameters in grid for name in parameters))
    for name in names:
        out = out.withColumn(name, F.get(F.array(*[F.lit(parameters.get(name)) for _, parameters in grid]), F.col("grid_row")))
    for field, expression in results:
        out = out.withColumn(field, F.when(F.col("grid_row").isNotNull(), F.expr(expression)))
    return out.drop(*names)


def inherit_from_ancestor(nodes: DataFrame, value: str, node: str = "node", parent: str = "parent") -> DataFrame:
    """Each node with the value of its nearest ancestor (itself included) that has one, and that ancestor.

    Every round doubles the number of ancestors looked at, so a chain of a
    million nodes takes about twenty.  Nodes whose chain ends or goes in a
    circle without a value get none.
    """
    own = nodes.dropDuplicates([node]).select(F.col(node).alias("node"), F.col(value).alias("value"), F.when(F.col(value).isNotNull(), F.col(node)).alias("source"), F.col(parent).alias("next"))
    state = cut_lineage(own.withColumn("next", F.when(F.col("value").isNull(), F.col("next"))))
    looked_at, total = 1, state.count()
    while looked_at <= total and not state.filter("next is not null").isEmpty():
        above = state.select(F.col("node").alias("next"), F.col("value").alias("value2"), F.col("source").alias("source2"), F.col("next").alias("next2"))
        waiting = state.filter("next is not null").join(above, "next", "left").select("node", F.col("value2").alias("value"), F.col("source2").alias("source"), F.col("next2").alias("next"))
        state = cut_lineage(state.filter("next is null").union(waiting))
        looked_at *= 2
    return state.select(F.col("node").alias(node), F.col("value").alias(value), F.col("source").alias("from_node"))
