"""Inventory: stock levels on the location tree, history, availability,
valuation, replenishment, allocation, projections and demand forecasts.

A stock move goes from one location to another.  Locations are paths such as
``WH1/STOCK/A``; the virtual locations (suppliers, customers, losses,
production) are outside the stock.  Copies of a move line share its
``line_id`` and count once.  One product can carry a large share of the moves,
so ordered per-product work uses the skew-safe ``keyed_running`` helper.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.decimals import MONEY, QTY, exact_product, ratio
from tessera.operators.costing import running_average
from tessera.operators.hierarchy import path_prefixes
from tessera.operators.ledger import in_years
from tessera.operators.ranking import keyed_running
from tessera.session import cut_lineage

VIRTUAL = ["SUPPLIERS", "CUSTOMERS", "INVENTORY_LOSS", "PRODUCTION"]


def is_internal(c: str) -> Column:
    return ~F.col(c).isin(VIRTUAL)


def distinct_moves(moves: DataFrame, where: Column | None = None) -> DataFrame:
    """Moves without repeats, of those that meet ``where``; copies are alike, so the filter goes first and reaches the scan."""
    return (moves if where is None else moves.filter(where)).dropDuplicates(["line_id"])


def receipt() -> Column:
    return ~is_internal("from_location") & is_internal("to_location")


def issue() -> Column:
    return is_internal("from_location") & ~is_internal("to_location")


def location_deltas(moves: DataFrame) -> DataFrame:
    """One row per internal end of a move: ``+qty`` at the destination, ``-qty`` at the source."""
    ends = F.array(
        F.struct(F.col("to_location").alias("location"), F.col("qty").alias("delta"), is_internal("to_location").alias("inside")),
        F.struct(F.col("from_location").alias("location"), (-F.col("qty")).alias("delta"), is_internal("from_location").alias("inside")),
    )
    return moves.select("*", F.inline(ends)).filter("inside").drop("inside")


def stock_levels(moves: DataFrame) -> DataFrame:
    """Current (realized) and future (plus planned) quantity per product and location node.

    Moves are summed per leaf location first; only those sums are copied to
    every ancestor prefix of the path.
    """
    dm = distinct_moves(moves, F.col("status").isin("realized", "planned"))
    leaf = location_deltas(dm).groupBy("product", "location").agg(
        F.sum(F.when(F.col("status") == "realized", F.col("delta")).otherwise(0)).alias("cur"),
        F.sum("delta").alias("fut"),
    )
    nodes = leaf.select("product", F.explode(path_prefixes("location")).alias("node"), "cur", "fut")
    agg = nodes.groupBy("product", "node").agg(F.sum("cur").alias("cur"), F.sum("fut").alias("fut"))
    return agg.select(
        "product", F.col("node").alias("location"), F.col("cur").cast(QTY).alias("current_qty"), F.col("fut").cast(QTY).alias("future_qty")
    )


def product_stock(moves: DataFrame, as_of: str | None = None) -> DataFrame:
    """Current (realized) and future quantity per product over all internal locations."""
    dm = distinct_moves(moves, F.col("status").isin("realized", "planned"))
    if as_of is not None:
        dm = dm.filter(F.col("date") <= F.lit(as_of).cast("date"))
    return location_deltas(dm).groupBy("product").agg(
        F.sum(F.when(F.col("status") == "realized", F.col("delta")).otherwise(0)).alias("real"),
        F.sum("delta").alias("future"),
    )


def stock_history(moves: DataFrame, year: int) -> DataFrame:
    """Monthly in/out moves, quantities and prices per product, the prior-12-month average outflow,
    and Total and Average rows.

    Each product gets a 24-month series (the year and the one before) from an
    exploded literal month list; the trailing average is a 12-row window over
    that bounded series.
    """
    dm = distinct_moves(moves, F.col("status") == "realized")
    products = dm.select("product").distinct()
    months = [f"{y:04d}-{m:02d}" for y in (year - 1, year) for m in range(1, 13)]
    flows = dm.filter(receipt() | issue()).withColumn("month", F.date_format("date", "yyyy-MM")).filter(F.col("month").isin(months))
    rin, rout = receipt(), issue()
    monthly = flows.groupBy("product", "month").agg(
        F.count_distinct(F.when(rin, F.col("move_id"))).alias("in_moves"),
        F.count_distinct(F.when(rout, F.col("move_id"))).alias("out_moves"),
        F.sum(F.when(rin, F.col("qty")).otherwise(0)).alias("in_qty"),
        F.sum(F.when(rout, F.col("qty")).otherwise(0)).alias("out_qty"),
        F.sum(F.when(rin, F.col("unit_price")).otherwise(0)).alias("in_price"),
        F.sum(F.when(rout, F.col("unit_price")).otherwise(0)).alias("out_price"),
    )
    spine = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(i).alias("mi")) for i, m in enumerate(months)])
    series = products.select("product", F.inline(spine)).join(monthly, ["product", "month"], "left")
    cols = ["in_moves", "out_moves", "in_qty", "out_qty", "in_price", "out_price"]
    series = series.select("product", "month", "mi", *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,4)").alias(c) for c in cols])
    w = Window.partitionBy("product").orderBy("mi").rowsBetween(-12, -1)
    series = series.withColumn("avg_out_12", F.round(F.coalesce(F.sum("out_qty").over(w), F.lit(0)) / F.lit(12), 4).cast(QTY))
    cur = series.filter(F.col("mi") >= 12).drop("mi")
    totals = cur.groupBy("product").agg(*[F.sum(c).alias(c) for c in cols])
    total_rows = totals.select("product", F.lit("Total").alias("month"), *[F.col(c).cast(QTY).alias(c) for c in cols], F.lit(None).cast(QTY).alias("avg_out_12"))
    avg_rows = totals.select("product", F.lit("Average").alias("month"), *[F.round(F.col(c) / F.lit(12), 4).cast(QTY).alias(c) for c in cols], F.lit(None).cast(QTY).alias("avg_out_12"))
    return cur.unionByName(total_rows).unionByName(avg_rows)


def stock_availability(moves: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Real, future, reserved, undelivered, unreceived and available quantity per product."""
    stock = product_stock(moves)
    dm = distinct_moves(moves)
    reserved = dm.filter((F.col("status") == "planned") & is_internal("from_location") & (F.col("to_location") == "CUSTOMERS")).groupBy(
        "product"
    ).agg(F.sum("qty").alias("reserved"))
    ol = order_lines.dropDuplicates(["order_id", "sequence"])
    open_q = F.col("qty") - F.coalesce(F.col("delivered_qty"), F.lit(0))
    conf = ol.filter((F.col("status") == "confirmed") & (F.col("line_type") == "normal") & (open_q > 0))
    orders = conf.groupBy("product").agg(
        F.sum(F.when(F.col("order_kind") == "sale", open_q).otherwise(0)).alias("undelivered"),
        F.sum(F.when(F.col("order_kind") == "purchase", open_q).otherwise(0)).alias("unreceived"),
    )
    products = (
        moves.select("product").unionByName(order_lines.select("product")).filter(F.col("product").isNotNull()).distinct()
    )
    j = products.join(stock, "product", "left").join(reserved, "product", "left").join(orders, "product", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    return j.select(
        "product",
        z("real").cast(QTY).alias("real_qty"),
        z("future").cast(QTY).alias("future_qty"),
        z("reserved").cast(QTY).alias("reserved_qty"),
        z("undelivered").cast(QTY).alias("undelivered_sales"),
        z("unreceived").cast(QTY).alias("unreceived_purchases"),
        (z("real") - z("reserved")).cast(QTY).alias("available_qty"),
    )


def moving_average_cost(moves: DataFrame) -> DataFrame:
    """Running weighted average unit cost per product, updated on every receipt in date order."""
    dm = distinct_moves(moves, (F.col("status") == "realized") & (receipt() | issue()))
    qty = F.coalesce("qty", F.lit(0)).cast(QTY)
    price = F.when(receipt(), F.coalesce("unit_price", F.lit(0)).cast(QTY))
    return running_average(dm.select("product", "line_id", "date", F.when(receipt(), qty).otherwise(-qty).cast(QTY).alias("delta"), price.alias("price")))


def weighted_average_price(moves: DataFrame) -> DataFrame:
    """Quantity-weighted average price of realized receipts per product."""
    rec = distinct_moves(moves, (F.col("status") == "realized") & receipt())
    agg = rec.groupBy("product").agg(F.sum(exact_product("unit_price", "qty")).alias("v"), F.sum("qty").alias("q"))
    return agg.select(
        "product", F.col("q").cast(QTY).alias("received_qty"),
        F.when(F.col("q") == 0, F.lit(0)).otherwise(ratio("v", "q", 4, 8, 4)).cast(QTY).alias("wap"),
    )


def stock_valuation(moves: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Stock per product and leaf location at a date, valued at the last purchase price (else cost price)."""
    a = F.lit(as_of).cast("date")
    dm = distinct_moves(moves, (F.col("status") == "realized") & (F.col("date") <= a))
    qty = location_deltas(dm).groupBy("product", "location").agg(F.sum("delta").alias("qty")).filter(F.col("qty") != 0)
    last = dm.filter(F.col("from_location") == "SUPPLIERS").groupBy("product").agg(
        F.max_by("unit_price", F.struct("date", "line_id")).alias("last_price")
    )
    cost = products.select("product", "cost_price")
    j = qty.join(last, "product", "left").join(F.broadcast(cost), "product", "left")
    price = F.coalesce(F.col("last_price"), F.col("cost_price"))
    return j.select(
        "product", "location", F.col("qty").cast(QTY).alias("qty"), price.cast(QTY).alias("price"),
        F.round(exact_product(price, "qty"), 2).cast(MONEY).alias("value"),
    )


def reorder_proposals(moves: DataFrame, products: DataFrame) -> DataFrame:
    """Replenishment for storable products whose stock is below the minimum rule."""
    stock = product_stock(moves).select("product", "real")
    p = products.filter(F.col("product_type") == "storable").join(stock, "product", "left")
    s = F.coalesce(F.col("real"), F.lit(0))
    target = F.when(F.col("ideal_qty") > 0, F.col("ideal_qty")).otherwise(F.col("min_qty"))
    prop = F.greatest(target - s, F.col("reorder_qty"))
    prop = F.when(F.col("max_qty").isNotNull(), F.least(prop, F.col("max_qty") - s)).otherwise(prop)
    return p.filter(s < F.col("min_qty")).select(
        "product", s.cast(QTY).alias("stock"), F.col("min_qty").cast(QTY).alias("min_qty"), prop.cast(QTY).alias("proposal")
    )


def allocate_stock(moves: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Available stock allocated to open sale demand, oldest first, per product."""
    supply = product_stock(moves).select("product", F.greatest(F.col("real"), F.lit(0)).alias("supply"))
    ol = order_lines.dropDuplicates(["order_id", "sequence"])
    need = F.col("qty") - F.coalesce(F.col("delivered_qty"), F.lit(0))
    dem = ol.filter(
        (F.col("order_kind") == "sale") & (F.col("status") == "confirmed") & (F.col("line_type") == "normal") & (need > 0)
    ).select("order_id", "sequence", "product", "order_date", need.alias("need"))
    run = keyed_running(dem, ["product"], [F.col("order_date"), F.col("order_id"), F.col("sequence")], {"cum": "need"})
    j = run.join(supply, "product", "left")
    before = F.col("cum") - F.col("need")
    alloc = F.least(F.col("need"), F.greatest(F.lit(0), F.coalesce(F.col("supply"), F.lit(0)) - before))
    return j.select("order_id", "sequence", "product", F.col("need").cast(QTY).alias("need"), alloc.cast(QTY).alias("allocated"))


def projected_stock(moves: DataFrame, as_of: str) -> DataFrame:
    """Stock after each planned receipt and delivery, cumulated from the current stock."""
    start = product_stock(moves, as_of).select("product", F.col("real").alias("start"))
    dm = distinct_moves(moves, (F.col("status") == "planned") & (receipt() | issue()))
    ev = dm.select(
        "product", "line_id", "date", F.when(receipt(), 0).otherwise(1).alias("kind"),
        F.when(receipt(), F.col("qty")).otherwise(-F.col("qty")).alias("change"),
    )
    run = keyed_running(ev, ["product"], [F.col("date"), F.col("kind"), F.col("line_id")], {"cum": "change"})
    j = run.join(start, "product", "left")
    return j.select(
        "product", "line_id", "date", F.col("change").cast(QTY).alias("change"),
        (F.coalesce(F.col("start"), F.lit(0)) + F.col("cum")).cast(QTY).alias("projected"),
    )


def forecast_demand(moves: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Next year's monthly demand: last year's shipments shifted by 12 months times the growth coefficient.

    The current month is scaled by the share of its days left (``as_of`` to
    month end, inclusive).
    """
    a = dt.date.fromisoformat(as_of)
    year = a.year
    nxt = dt.date(a.year + (a.month == 12), a.month % 12 + 1, 1)
    dim = (nxt - dt.date(a.year, a.month, 1)).days
    left = (nxt - a).days
    dm = distinct_moves(moves, (F.col("status") == "realized") & is_internal("from_location") & (F.col("to_location") == "CUSTOMERS") & in_years("date", year - 1)
    )
    hist = dm.groupBy("product", F.month("date").alias("m")).agg(F.sum("qty").cast("decimal(20,4)").alias("h"))
    coef = products.select("product", "growth_coef")
    j = hist.join(F.broadcast(coef), "product", "left")
    base = F.col("h") * F.coalesce(F.col("growth_coef"), F.lit(1).cast("decimal(8,4)"))
    scaled = F.when(
        F.col("m") == a.month, base * F.lit(left).cast("decimal(2,0)") / F.lit(dim).cast("decimal(2,0)")
    ).otherwise(base)
    return j.select(
        "product", F.format_string("%04d-%02d", F.lit(year), F.col("m")).alias("month"), F.round(scaled, 4).cast(QTY).alias("forecast_qty")
    ).filter(F.col("month") >= F.lit(f"{a.year:04d}-{a.month:02d}"))


def move_type() -> Column:
    return F.when(receipt(), F.lit("receipt")).when(issue(), F.lit("delivery")).otherwise(F.lit("transfer"))


def mrp_weekly(moves: DataFrame) -> DataFrame:
    """Weekly planned quantity per product and line type, every week of the planned range included."""
    dm = distinct_moves(moves, F.col("status") == "planned").withColumn("week_start", F.date_trunc("week", "date").cast("date"))
    bounds = dm.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).first()
    if bounds["lo"] is None:
        return dm.select("product", move_type().alias("line_type"), "week_start", F.col("qty").cast(QTY).alias("qty")).limit(0)
    agg = dm.groupBy("product", move_type().alias("line_type"), "week_start").agg(F.sum("qty").alias("qty"))
    pairs = agg.select("product", "line_type").distinct()
    weeks = F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 7 DAYS"))
    spine = pairs.select("product", "line_type", F.explode(weeks).alias("week_start"))
    return spine.join(agg, ["product", "line_type", "week_start"], "left").select(
        "product", "line_type", "week_start", F.coalesce(F.col("qty"), F.lit(0)).cast(QTY).alias("qty")
    )


def supplier_rating(moves: DataFrame) -> DataFrame:
    """Supplier quality rating from conforming versus received quantities, with stars to the half."""
    rec = distinct_moves(moves, (F.col("status") == "realized") & (F.col("from_location") == "SUPPLIERS") & F.col("partner_id").isNotNull() & F.col("conforming").isNotNull()
    )
    per = rec.groupBy("partner_id", "product").agg(
        F.sum("qty").alias("received"), F.sum(F.when(F.col("conforming"), F.col("qty")).otherwise(0)).alias("ok")
    ).filter(F.col("received") > 0)
    per = per.withColumn("prating", ratio(5 * F.col("ok"), "received", 2, 4, 4))
    sup = per.groupBy("partner_id").agg(
        F.sum(F.col("prating") * F.col("received")).alias("w"), F.sum("received").alias("received")
    )
    rating = ratio("w", "received", 2, 6, 4)
    return sup.select(
        "partner_id", F.col("received").cast(QTY).alias("received"), rating.cast("decimal(10,2)").alias("rating"),
        (F.round(rating * 2, 0) / 2).cast("decimal(10,1)").alias("stars"),
    )


def assign_lots(moves: DataFrame, method: str = "fifo", shelf_life_days: int = 365) -> DataFrame:
    """Split realized outgoing lines across the lots received for their product, FIFO or LIFO by lot.

    Lots are the quantities received per (product, lot); a lot expires
    ``shelf_life_days`` after its first receipt.  The split is the interval
    overlap of lot quantities (in lot order) and outgoing quantities (by date,
    line); any part without a lot left is returned with a null lot.
    """
    from tessera.operators.allocation import overlap_allocation

    dm = distinct_moves(moves, F.col("status") == "realized")
    lots = dm.filter(receipt() & F.col("lot").isNotNull()).groupBy("product", "lot").agg(
        F.sum("qty").alias("qty"), F.min("date").alias("received")
    )
    out = dm.filter(issue()).select("product", "line_id", "date", "qty")
    pairs = overlap_allocation(lots, out, ["product"], [F.col("lot")], [F.col("date"), F.col("line_id")], "lot", "line_id", supply_desc=method != "fifo")
    with_info = pairs.join(lots.select("product", "lot", "received"), ["product", "lot"]).join(out.select("line_id", "date"), "line_id")
    split = with_info.select(
        "line_id", "product", "lot", F.col("amount").cast(QTY).alias("qty"),
        (F.col("date") > F.date_add(F.col("received"), shelf_life_days)).alias("expired"),
    )
    taken = pairs.groupBy("line_id").agg(F.sum("amount").alias("taken"))
    rest = out.join(taken, "line_id", "left").withColumn("left", F.col("qty") - F.coalesce(F.col("taken"), F.lit(0)))
    rest = rest.filter(F.col("left") > 0).select(
        "line_id", "product", F.lit(None).cast("string").alias("lot"), F.col("left").cast(QTY).alias("qty"), F.lit(None).cast("boolean").alias("expired")
    )
    return split.unionByName(rest)


def lot_links(moves: DataFrame) -> DataFrame:
    """Parent -> child lot edges: lots consumed by a production move and lots it produced."""
    dm = distinct_moves(moves, (F.col("status") == "realized") & F.col("lot").isNotNull())
    used = dm.filter(F.col("to_location") == "PRODUCTION").select("move_id", F.col("lot").alias("parent"))
    made = dm.filter(F.col("from_location") == "PRODUCTION").select("move_id", F.col("lot").alias("child"))
    return used.join(made, "move_id").select("parent", "child").filter(F.col("parent") != F.col("child")).distinct()


def trace_lots(links: DataFrame) -> DataFrame:
    """Root ancestor lots of every lot that has parents (a lot may have several parents).

    Each round goes one link up from the pairs found last.  A lot and an
    ancestor are kept once, by however many ways they are linked, so the search
    also ends where links form a circle.
    """
    up = cut_lineage(links.select(F.col("child").alias("lot"), F.col("parent").alias("ancestor")).filter("lot != ancestor").distinct())
    steps = up.select(F.col("lot").alias("ancestor"), F.col("ancestor").alias("further"))
    found = latest = up
    while True:
        reached = latest.join(steps, "ancestor").select("lot", F.col("further").alias("ancestor")).filter("lot != ancestor").distinct()
        latest = cut_lineage(reached.join(found, ["lot", "ancestor"], "left_anti"))
        if latest.isEmpty():
            break
        found = found.union(latest)
    return found.join(up.select(F.col("lot").alias("ancestor")).distinct(), "ancestor", "left_anti").select("lot", F.col("ancestor").alias("root_lot"))


PROPOSALS = "product string, need_date date, order_date date, qty decimal(20,4), projected_after decimal(20,4)"


class _Plan:
    """Projected stock of one product and the purchases proposed for it."""

    def __init__(self, first: dict, as_of: dt.date, window_days: int) -> None:
        self.product, self.stock, self.today, self.window = first["product"], first["start"], as_of, window_days
        self.least, self.multiple, self.lead = first["min_qty"], first["purchase_multiple"], dt.timedelta(days=first["lead_time_days"])
        self.batch = max(first["reorder_qty"], first["supplier_min_qty"])
        self.proposals: list[list] = []

    def change(self, day: dt.date, qty: Decimal | None) -> None:
        self.stock += qty or 0
        if self.stock >= self.least:
            return
        need = max(self.least - self.stock, self.batch)
        if self.multiple > 0:
            whole, rest = divmod(need, self.multiple)
            need = (whole + (rest > 0)) * self.multiple
        if need <= 0:
            return
        self.stock += need
        order = max(day - self.lead, self.today)
        if self.proposals and (order - self.proposals[-1][2]).days < self.window:
            self.proposals[-1][3] += need
            self.proposals[-1][4] = self.stock
        else:
            self.proposals.append([self.product, day, order, need, self.stock])


def _planned(as_of: str, window_days: int):
    """Plans the products of a partition one after the other; rows come sorted by product and date."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan, today = None, dt.date.fromisoformat(as_of)
        for frame in frames:
            done = []
            for row in frame.to_dict("records"):
                if plan is None or row["product"] != plan.product:
                    done += plan.proposals if plan else []
                    plan = _Plan(row, today, window_days)
                plan.change(row["date"], row["change"])
            yield pd.DataFrame(done, columns=["product", "need_date", "order_date", "qty", "projected_after"])
        if plan:
            yield pd.DataFrame(plan.proposals, columns=["product", "need_date", "order_date", "qty", "projected_after"])

    return run


def mrp_run(moves: DataFrame, order_lines: DataFrame, products: DataFrame, as_of: str, window_days: int = 1) -> DataFrame:
    """Purchase proposals whenever projected stock falls below the product's minimum.

    Projection = current stock + planned receipts - planned deliveries + open
    purchase quantities - open sale quantities, in date order (past-dated
    events count at ``as_of``).  A proposal covers max(shortfall, reorder
    quantity, supplier minimum), rounded up to the purchase multiple, ordered
    lead time before it is needed but not before ``as_of``.  Projection
    continues with it; a later shortfall to be ordered less than
    ``window_days`` after the last proposal is added to that one; by default
    that is one to be ordered on the same day (0: never added).
    Products are planned one after the other over sorted partitions, so a task
    holds one product's proposals and a batch of its events.
    """
    a = F.lit(as_of).cast("date")
    start = product_stock(moves, as_of).select("product", F.col("real").alias("start"))
    dm = distinct_moves(moves, (F.col("status") == "planned") & (receipt() | issue()))
    planned = dm.select("product", F.greatest("date", a).alias("date"), F.when(receipt(), 0).otherwise(1).alias("kind"),
                        F.col("line_id").cast("string").alias("ref"), F.when(receipt(), F.col("qty")).otherwise(-F.col("qty")).alias("change"))
    ol = order_lines.dropDuplicates(["order_id", "sequence"]).filter((F.col("status") == "confirmed") & (F.col("line_type") == "normal"))
    open_q = F.col("qty") - F.coalesce(F.col("delivered_qty"), F.lit(0))
    orders = ol.filter(open_q > 0).select(
        "product", F.greatest("order_date", a).alias("date"), F.when(F.col("order_kind") == "purchase", 0).otherwise(1).alias("kind"),
        F.concat_ws("-", "order_id", "sequence").alias("ref"), F.when(F.col("order_kind") == "purchase", open_q).otherwise(-open_q).alias("change"),
    )
    events = planned.unionByName(orders)
    rules = products.filter(F.col("product_type") == "storable").select(
        "product", "min_qty", "reorder_qty", "supplier_min_qty", "purchase_multiple", "lead_time_days"
    )
    seeds = rules.select("product", a.alias("date"), F.lit(-1).alias("kind"), F.lit("").alias("ref"), F.lit(None).cast("decimal(21,4)").alias("change"))
    j = events.unionByName(seeds).join(rules, "product").join(start, "product", "left").withColumn("start", F.coalesce(F.col("start"), F.lit(0)))
    names = ["start", "min_qty", "reorder_qty", "supplier_min_qty", "purchase_multiple"]
    typed = j.withColumns({n: F.coalesce(F.col(n), F.lit(0)).cast(QTY) for n in names} | {"change": F.col("change").cast(QTY), "lead_time_days": F.coalesce("lead_time_days", F.lit(0))})
    return typed.repartition("product").sortWithinPartitions("product", "date", "kind", "ref").mapInPandas(_planned(as_of, window_days), PROPOSALS)


def replenishment_orders(proposals: DataFrame, offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Draft purchase orders for proposals of ``mrp_run``, and the proposals that nobody supplies, with a reason.

    A product goes to the supplier with its latest dated offer, among equals
    the cheapest, then the smallest partner_id; a supplier's proposals of one
    order date form one order.  ``offers``: partner_id, product, order_date,
    price.
    """
    rank = F.struct(F.datediff(F.lit("1970-01-01").cast("date"), "order_date"), "price", "partner_id")
    best = offers.filter("order_date is not null and price is not null").groupBy("product").agg(F.min_by(F.struct("partner_id", "price"), rank).alias("offer"))
    found = proposals.join(best, "product", "left")
    amount = F.round(exact_product("offer.price", "qty"), 2).cast(MONEY)
    lines = found.filter("offer is not null").select(
        "offer.partner_id", "order_date", "product", F.col("need_date").alias("needed_date"), "qty", F.col("offer.price").cast(QTY).alias("price"), amount.alias("amount")
    )
    total = F.sum("amount").over(Window.partitionBy("partner_id", "order_date")).cast(MONEY)
    unsupplied = found.filter("offer is null").select(*proposals.columns, F.lit("no supplier offers this product").alias("reason"))
    return lines.withColumn("order_total", total), unsupplied


# Member states of the European Union (ISO-2), for intra-area trade declarations.
EU_COUNTRIES = [
    "AT", "BE", "BG", "CY", "CZ", "DE", "DK", "EE", "ES", "FI", "FR", "GR", "HR", "HU",
    "IE", "IT", "LT", "LU", "LV", "MT", "NL", "PL", "PT", "RO", "SE", "SI", "SK",
]


def trade_declaration(moves: DataFrame, partners: DataFrame, products: DataFrame, home: str = "FR") -> DataFrame:
    """Intra-EU trade by month: one row per move, customs code and kind (goods or services).

    Arrivals have regime 11, dispatches 21.  The product category stands for
    the customs code; value is rounded to whole euros, and the mass of goods
    counted in kg is rounded up.
    """
    flow = F.when((F.col("from_location") == "SUPPLIERS") & is_internal("to_location"), F.lit("arrival")).when(is_internal("from_location") & (F.col("to_location") == "CUSTOMERS"), F.lit("dispatch"))
    dm = distinct_moves(moves, (F.col("status") == "realized") & F.col("partner_id").isNotNull()).withColumn("flow", flow).filter("flow is not null")
    country = partners.groupBy("partner_id").agg(F.upper(F.trim(F.min("country"))).alias("country"))
    j = dm.join(country.filter(F.col("country").isin([c for c in EU_COUNTRIES if c != home])), "partner_id")
    kind = F.when(F.col("product_type") == "service", F.lit("services")).otherwise(F.lit("goods"))
    j = j.join(products.select("product", F.col("category").alias("customs_code"), F.col("unit").alias("product_unit"), kind.alias("kind")), "product", "left")
    per = j.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "move_id", "flow", F.coalesce("kind", F.lit("goods")).alias("kind"), "customs_code", "country")
    agg = per.agg(F.sum(exact_product("unit_price", "qty")).alias("value"), F.sum(F.when((F.col("product_unit") == "kg") & (F.col("kind") == "goods"), F.col("qty"))).alias("mass"))
    return agg.select(
        "month", "move_id", "flow", "kind", "customs_code", "country", F.round("value", 0).cast("decimal(20,0)").alias("value"),
        F.ceil("mass").cast("bigint").alias("mass"), F.when(F.col("flow") == "arrival", F.lit("11")).otherwise(F.lit("21")).alias("regime"),
    )


def inventory_variance(counts: DataFrame, moves: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Counted against book stock per product and location, the gap's value and the adjustment it implies.

    The book holds the realized moves dated by ``as_of`` that were recorded
    (``created_at``) by the end of that day; moves entered later show up as
    gaps.  ``counts``: ``product, location, counted`` (null = not counted,
    gap 0).  Values use the product cost price.
    """
    a = F.lit(as_of).cast("date")
    recorded_by = F.date_add(a, 1).cast("timestamp_ntz")
    dm = distinct_moves(moves, (F.col("status") == "realized") & (F.col("date") <= a) & (F.col("created_at") < recorded_by))
    book = location_deltas(dm).groupBy("product", "location").agg(F.sum("delta").alias("book"))
    j = counts.join(book, ["product", "location"], "full").join(F.broadcast(products.select("product", "cost_price")), "product", "left")
    bk = F.coalesce(F.col("book"), F.lit(0))
    gap = F.when(F.col("counted").isNull(), F.lit(0)).otherwise(F.col("counted") - bk)
    price = F.coalesce(F.col("cost_price"), F.lit(0))
    return j.select(
        "product", "location", bk.cast(QTY).alias("book_qty"), F.col("counted").cast(QTY).alias("counted_qty"), gap.cast(QTY).alias("gap"),
        F.round(gap * price, 2).cast(MONEY).alias("gap_value"), F.round(F.coalesce(F.col("counted"), F.lit(0)) * price, 2).cast(MONEY).alias("counted_value"),
        F.when(gap > 0, F.lit("in")).when(gap < 0, F.lit("out")).alias("adjustment"),
    )
