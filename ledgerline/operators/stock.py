"""What the inventory ledger says about suppliers, months and missing stock.

All of these need running totals along a product's history.  One product may
hold a large share of all events, so histories are summed in parts of bounded
length, and each part is shifted by the totals of those before it.  Products are
told apart by ``product_code`` as staged; the empty code is one product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_EVENTS = 1 << 17


def with_totals_before(events: DataFrame, totals: dict[str, Column], part_events: int = PART_EVENTS) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its column over all earlier
    events of the product (by ``event_sequence``)."""
    parted = events.withColumns({"__part": F.floor(F.col("event_sequence") / part_events), **{f"__{name}": value for name, value in totals.items()}})
    inside = Window.partitionBy("product_code", "__part").orderBy("event_sequence").rowsBetween(Window.unboundedPreceding, -1)
    parts = parted.groupBy("product_code", "__part").agg(*(F.sum(f"__{name}").alias(name) for name in totals))
    earlier = Window.partitionBy("product_code").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("product_code", "__part", *(F.coalesce(F.sum(name).over(earlier), F.lit(0.0)).alias(f"__shift_{name}") for name in totals))
    summed = parted.withColumns({name: F.coalesce(F.sum(f"__{name}").over(inside), F.lit(0.0)) for name in totals})
    joined = summed.join(shifts, ["product_code", "__part"])
    return joined.select(*events.columns, *((F.col(name) + F.col(f"__shift_{name}")).alias(name) for name in totals))


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def matched_quantities(ledger: DataFrame, part_events: int = PART_EVENTS) -> DataFrame:
    """Which accepted purchase each accepted sale was served from, first in, first out.

    Purchases and sales of a product are each laid end to end by quantity.  Where
    a purchase and a sale overlap, the sale took that much of it.  The line of
    quantities is cut into stretches of about ``part_events`` events, each matched
    on its own.  Returns ``purchaseline_id``, ``qty``, ``revenue`` and ``cost``.
    """
    bought = (F.col("event_type") == "PURCHASE") & F.col("error_code").isNull()
    events = ledger.where(bought | F.col("valid_for_margin")).select(
        "product_code", "event_sequence", bought.alias("bought"), F.col("purchaseline_id_optional").alias("purchaseline_id"),
        F.when(bought, F.col("purchase_qty")).otherwise(F.col("sale_qty")).alias("qty"),
        F.when(bought, F.col("purchase_unit_price")).otherwise(F.col("sale_unit_price")).alias("price"),
    )
    own = {"purchases": F.when(F.col("bought"), F.col("qty")).otherwise(0.0), "sales": F.when(F.col("bought"), 0.0).otherwise(F.col("qty"))}
    laid = with_totals_before(events, own, part_events).withColumn("start", F.when(F.col("bought"), F.col("purchases")).otherwise(F.col("sales")))
    laid = laid.withColumn("end", F.col("start") + F.col("qty"))
    widths = laid.groupBy("product_code").agg((F.max("end") / F.ceil(F.count("*") / part_events)).alias("width"))
    first, last = F.floor(F.col("start") / F.col("width")), F.ceil(F.col("end") / F.col("width")) - 1
    cut = laid.join(widths, "product_code").withColumn("stretch", F.explode(F.sequence(first, F.greatest(first, last))))
    cut = cut.withColumns({
        "start": F.greatest("start", F.col("stretch") * F.col("width")), "end": F.least("end", (F.col("stretch") + 1) * F.col("width"))
    }).where("end > start")

    along = Window.partitionBy("product_code", "stretch").orderBy("start")
    upto = along.rangeBetween(Window.unboundedPreceding, Window.currentRow)  # all that start at the same place included
    piece = F.struct("purchaseline_id", "price", "end")
    met = cut.select(
        "start", F.lead("start").over(along).alias("next"),
        F.last(F.when(F.col("bought"), piece), ignorenulls=True).over(upto).alias("purchase"),
        F.last(F.when(~F.col("bought"), piece), ignorenulls=True).over(upto).alias("sale"),
    )
    taken = met.where("purchase IS NOT NULL AND sale IS NOT NULL").withColumn("qty", F.least("next", "purchase.end", "sale.end") - F.col("start"))
    return taken.where("qty > 0").select(
        "purchase.purchaseline_id", "qty", (F.col("qty") * F.col("sale.price")).alias("revenue"), (F.col("qty") * F.col("purchase.price")).alias("cost")
    )


def supplier_margin(ledger: DataFrame, fact_purchaseline: DataFrame, dim_supplier: DataFrame, part_events: int = PART_EVENTS) -> DataFrame:
    """What each supplier's goods earned: accepted sales at the price of the very
    purchases they were served from.  ``left_qty`` is still in stock."""
    accepted = ledger.where((F.col("event_type") == "PURCHASE") & F.col("error_code").isNull())
    lines = accepted.select(F.col("purchaseline_id_optional").alias("purchaseline_id"), F.col("purchase_qty").alias("purchased"))
    zero = F.lit(0.0)
    both = lines.select("*", zero.alias("qty"), zero.alias("revenue"), zero.alias("cost")).unionByName(
        matched_quantities(ledger, part_events).withColumn("purchased", zero)
    )
    suppliers = fact_purchaseline.select("purchaseline_id", "supplier_id").join(dim_supplier, "supplier_id", "left")
    sums = both.join(suppliers, "purchaseline_id").groupBy("supplier_name", "supplier_legal_form").agg(
        F.sum("purchased").alias("purchased_qty"), F.sum("qty").alias("sold_qty"), (F.sum("purchased") - F.sum("qty")).alias("left_qty"),
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"), (F.sum("revenue") - F.sum("cost")).alias("margin"),
    )
    return sums.withColumn("margin_pct", _ratio("margin", "revenue"))


def month_end_stock(ledger: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each product's stock at the end of every month of ``dim_date`` since its
    first dated event.  A month without events repeats the one before."""
    number = (F.col("year") * 12 + F.col("month_no")).alias("month")
    months = dim_date.select(number, "year_month").distinct()
    end = months.agg(F.max("month")).first()[0]
    state = F.struct("product_id", F.col("stock_qty_after").alias("stock_qty"), F.col("ppm_unit_cost_after").alias("unit_cost"))
    last = ledger.where("date IS NOT NULL").groupBy("product_code", number).agg(F.max_by(state, "event_sequence").alias("state"))
    following = F.lead("month", default=None).over(Window.partitionBy("product_code").orderBy("month"))  # a row a month at most
    spans = last.withColumn("until", F.coalesce(following - 1, F.lit(end)))
    filled = spans.withColumn("month", F.explode(F.sequence("month", "until"))).join(months, "month")
    value = F.coalesce(F.col("state.stock_qty") * F.col("state.unit_cost"), F.lit(0.0))
    return filled.select("product_code", "state.product_id", "year_month", "state.stock_qty", "state.unit_cost", value.alias("stock_value"))


def ledger_reconciliation(ledger: DataFrame) -> DataFrame:
    """Accepted purchases less cost of goods sold beside the closing stock value.
    What remains between the two is rounding of the moving average."""
    bought = (F.col("event_type") == "PURCHASE") & F.col("error_code").isNull()
    sums = ledger.groupBy("product_code").agg(
        F.max("product_id").alias("product_id"),
        F.coalesce(F.sum(F.when(bought, F.col("purchase_value"))), F.lit(0.0)).alias("purchase_value"),
        F.coalesce(F.sum(F.when(F.col("valid_for_margin"), F.col("cost_of_goods_sold"))), F.lit(0.0)).alias("cogs"),
        F.max_by("stock_value_after", "event_sequence").alias("closing_stock_value"),
    )
    expected = F.col("purchase_value") - F.col("cogs")
    return sums.select(
        "product_code", "product_id", "purchase_value", "cogs", expected.alias("expected_stock_value"), "closing_stock_value",
        (expected - F.col("closing_stock_value")).alias("residue"),
    )


def opening_stock(ledger: DataFrame, part_events: int = PART_EVENTS) -> DataFrame:
    """The stock each product must have had before its first event for every sale
    to be served, and when that stock was used up.  Lines with errors of their
    own say nothing about stock and are left out."""
    events = ledger.where(F.col("error_code").isNull() | F.col("error_code").isin("INSUFFICIENT_STOCK", "MISSING_PMP"))
    moved = F.col("purchase_qty") - F.col("sale_qty")
    level = with_totals_before(events, {"__before": moved}, part_events).withColumn("__level", F.round(F.col("__before") + moved, 6))
    lowest = F.min(F.struct("__level", "event_sequence", "date"))  # the first event that reaches it
    found = level.groupBy("product_code").agg(
        F.max("product_id").alias("product_id"), lowest.alias("lowest"), F.count("error_code").alias("rejected_sales"),
        F.coalesce(F.sum(F.when(F.col("error_code").isNotNull(), F.col("sale_revenue"))), F.lit(0.0)).alias("rejected_revenue"),
    )
    short = F.col("lowest.__level") < 0
    return found.select(
        "product_code", "product_id", F.when(short, -F.col("lowest.__level")).otherwise(0.0).alias("opening_qty"),
        F.when(short, F.col("lowest.date")).alias("short_date"), "rejected_sales", "rejected_revenue",
    )


def monthly_margin(ledger: DataFrame) -> DataFrame:
    """Revenue and cost of accepted sales per product code and month."""
    return ledger.where("valid_for_margin").groupBy("product_code", "year_month").agg(
        F.sum("sale_revenue").alias("revenue"), F.sum("cost_of_goods_sold").alias("cogs")
    )


def margin_restatement(then: DataFrame, now: DataFrame, before_month: str) -> DataFrame:
    """Two results of ``monthly_margin`` side by side, for months before ``before_month``."""
    keys, zero = ["product_code", "year_month"], F.lit(0.0)
    sides = [side.select(*keys, F.col("revenue").alias(f"revenue_{name}"), F.col("cogs").alias(f"cogs_{name}")) for name, side in (("then", then), ("now", now))]
    both = sides[0].join(sides[1], keys, "full").where(F.col("year_month") < before_month)
    money = {f"{column}_{name}": F.coalesce(f"{column}_{name}", zero) for name in ("then", "now") for column in ("revenue", "cogs")}
    both = both.withColumns(money).withColumns({f"margin_{name}": F.col(f"revenue_{name}") - F.col(f"cogs_{name}") for name in ("then", "now")})
    columns = [f"{column}_{name}" for name in ("then", "now") for column in ("revenue", "cogs", "margin")]
    return both.select(*keys, *columns, (F.col("margin_now") - F.col("margin_then")).alias("margin_change"))
