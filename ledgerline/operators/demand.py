"""What customers ask for: products bought together, and what to buy next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

AHEAD = 3  # months that a purchase plan covers
SPANS = (6, 12, 24, 48)  # months of memory that a forecast may have


def bought_together(sales: DataFrame) -> DataFrame:
    """How often two products stand in one order, and how that compares with chance.

    ``sales`` are analysis sales; an order is one sale type with one order number.
    ``lift`` is above 1 for pairs that meet more often than by chance.
    """
    order = ["typevente_code", "order_number_optional"]
    # stored, as the pairs, the products' own counts and the number of orders all read it
    baskets = materialize(sales.where("order_number_optional IS NOT NULL").select(*order, "product_code").distinct(), "baskets")
    orders = baskets.select(*order).distinct().count()
    counts = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("orders"))
    left, right = (baskets.withColumnRenamed("product_code", f"product_{side}") for side in "ab")
    pairs = left.join(right, order).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("product_code").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    both, a, b = (F.col(f"orders_{c}") for c in ("both", "a", "b"))
    return pairs.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (both / a).alias("share_a"), (both / b).alias("share_b"), (both * F.lit(float(orders)) / (a.cast("double") * b)).alias("lift"),
    )


def _median(values: Column) -> Column:
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def _three_month_totals(demand: Column, months: int) -> Column:
    """Totals of every three successive months among the first ``months``; a
    shorter past counts as one total at the same rate, none as a total of 0."""
    if months < AHEAD:
        past = F.aggregate(F.slice(demand, 1, months), F.lit(0.0), lambda total, qty: total + qty) if months else F.lit(0.0)
        return F.array(past * (AHEAD / max(months, 1)))
    return F.transform(F.sequence(F.lit(0), F.lit(months - AHEAD)), lambda i: F.get(demand, i) + F.get(demand, i + 1) + F.get(demand, i + 2))


def _medians(totals: Column, span: int) -> Column:
    """For each total, the median of those up to it that fit in ``span`` months."""
    def recent(_: Column, i: Column) -> Column:
        size = F.least(i + 1, F.lit(span - AHEAD + 1))
        return _median(F.slice(totals, i - size + 2, size))

    return F.transform(totals, recent)


def _with_forecast(df: DataFrame, name: str, months: int) -> DataFrame:
    """Add the expected demand of the three months after the first ``months`` of ``demand``.

    It is the median of recent three-month totals, which a single large order
    doesn't move.  How far back "recent" goes is learned for each product: the
    span whose forecasts were closest over the product's own past.
    """
    df = df.withColumn("__totals", _three_month_totals(F.col("demand"), months))
    df = df.withColumns({f"__median_{span}": _medians(F.col("__totals"), span) for span in SPANS})
    tried = []
    for span in SPANS:
        medians = F.col(f"__median_{span}")
        later = F.slice("__totals", AHEAD + 1, max(months, 1))
        misses = F.zip_with(F.slice(medians, 1, F.size(later)), later, lambda expected, came: F.abs(expected - came))
        error = F.aggregate(misses, F.lit(0.0), lambda total, miss: total + miss)
        tried.append(F.struct(error.alias("error"), F.lit(-span).alias("span"), F.element_at(medians, -1).alias("qty")))  # of equals the longest
    return df.withColumn(name, F.array_min(F.array(*tried))["qty"]).drop("__totals", *(f"__median_{span}" for span in SPANS))


def purchase_plan(ledger: DataFrame, dim_date: DataFrame) -> DataFrame:
    """What to buy for the three months after the last of ``dim_date``: expected
    demand less stock, for every product that was ever asked for.

    Sales rejected for lack of stock are demand too.  ``backtest_qty`` is what the
    same method expected of the last three months, to set against ``actual_qty``.
    """
    months = [row[0] for row in dim_date.select("year_month").distinct().orderBy("year_month").collect()]  # a calendar, however many lines
    asked = F.when((F.col("event_type") == "SALE") & (F.col("sale_qty") > 0), F.col("sale_qty"))
    monthly = ledger.where("product_code <> ''").groupBy("product_code", "year_month").agg(
        F.sum(asked).alias("qty"), F.max(F.struct("event_sequence", "stock_qty_after")).alias("last")
    )
    wanted = F.when(F.col("year_month").isNotNull() & F.col("qty").isNotNull(), F.struct("year_month", "qty"))
    products = monthly.groupBy("product_code").agg(F.map_from_entries(F.collect_list(wanted)).alias("wanted"), F.max("last")["stock_qty_after"].alias("stock_qty"))
    calendar = F.array(*(F.lit(m) for m in months)).cast("array<string>")
    demand = F.transform(calendar, lambda month: F.coalesce(F.try_element_at("wanted", month), F.lit(0.0)))
    products = products.where(F.size("wanted") > 0).select("product_code", "stock_qty", demand.alias("demand"))
    earlier = max(len(months) - AHEAD, 0)
    latest = F.aggregate(F.slice("demand", earlier + 1, AHEAD), F.lit(0.0), lambda total, qty: total + qty)
    planned = _with_forecast(_with_forecast(products, "forecast_qty", len(months)), "backtest_qty", earlier).withColumn("actual_qty", latest)
    order = F.greatest(F.col("forecast_qty") - F.coalesce("stock_qty", F.lit(0.0)), F.lit(0.0))
    return planned.select("product_code", "forecast_qty", "stock_qty", order.alias("order_qty"), "backtest_qty", "actual_qty")
