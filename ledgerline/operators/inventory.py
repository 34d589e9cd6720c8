"""Inventory costing: purchase unit costs, monthly average cost, the
moving-average-cost ledger and monthly margin.

The ledger is not a window function: whether a sale is accepted depends on
which earlier sales were accepted, so running sums go wrong after the first
rejection.  Events are hash-partitioned by product code, sorted within each
partition in event order and walked once by ``mapInArrow``, carrying three
numbers (stock quantity, stock value, unit cost) across Arrow batches.  That
is linear, needs constant memory per task and runs all products in parallel.
Histories too long for one task are costed in chunks (``ledger_chunks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.operators.ids import with_ids_within, with_running_sum, with_sequential_ids
from ledgerline.operators.ledger_chunks import CHUNK_EVENTS, starting_states, with_chunks
from ledgerline.operators.ledger_walk import WALK_OUTPUT, ledger_walk
from ledgerline.operators.mappings import bounded_broadcast
from ledgerline.session import shuffle_partitions

LEDGER_COLUMNS = [
    "inventory_event_id", "date", "year", "month_no", "year_month", "product_id", "product_code",
    "product_name", "category", "wilaya_id", "wilaya_name", "event_type", "event_sequence",
    "purchase_qty", "sale_qty", "purchase_unit_price", "sale_unit_price", "ppm_unit_cost_before",
    "ppm_unit_cost_after", "stock_qty_before", "stock_qty_after", "stock_value_before",
    "stock_value_after", "purchase_value", "sale_revenue", "cost_of_goods_sold", "gross_margin_value",
    "gross_margin_pct", "margin_value", "margin_pct", "error_code", "valid_for_margin",
    "salesline_id_optional", "purchaseline_id_optional",
]


# --- purchase unit costs and monthly average cost --------------------------------

def purchase_unit_cost_events(purchase_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Usable purchase lines (qty > 0, a TTC amount, a date) with their
    tax-inclusive unit cost; ids by product id (nulls last), date, source order."""
    usable = purchase_lines.where(
        (F.col("qty") > 0) & F.col("amount_ttc").isNotNull() & F.col("date_cmd").isNotNull()
    )
    products = dim_product.select(F.col("product_code").alias("__code"), "product_id")
    joined = usable.join(products, usable["product_code"] == products["__code"], "left")
    events = joined.select(
        "product_id",
        F.col("date_cmd").alias("purchase_date"),
        "year",
        "month_no",
        "year_month",
        "qty",
        "amount_ttc",
        (F.col("amount_ttc") / F.col("qty")).alias("unit_cost_event_ttc"),
        "purchaseline_id",
    )
    numbered = with_sequential_ids(events, ["product_id", "purchase_date", "purchaseline_id"], "purchase_event_id")
    return numbered.select(
        "purchase_event_id", "product_id", "purchase_date", "year", "month_no", "year_month",
        "qty", "amount_ttc", "unit_cost_event_ttc",
    )


def observed_months(dim_date: DataFrame) -> DataFrame:
    return dim_date.select("year", "month_no", "year_month").where(F.col("year").isNotNull()).distinct()


def product_month_grid(dim_product: DataFrame, sales_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every product sold with every month that has any transaction: by its
    definition the full product of both."""
    sold = dim_product.join(
        sales_lines.select("product_code").distinct(), "product_code", "left_semi"
    ).select("product_id")
    months = observed_months(dim_date).select(
        F.col("year").cast("bigint").alias("year"), F.col("month_no").cast("bigint").alias("month_no"), "year_month"
    )
    return sold.crossJoin(months)


def ppm_product_month(grid: DataFrame, unit_cost_events: DataFrame) -> DataFrame:
    """Monthly purchases and to-date simple and weighted average cost per
    sold product and month; null before the first purchase."""
    keys = ["product_id", "year", "month_no", "year_month"]
    monthly = unit_cost_events.groupBy(*keys).agg(
        F.count("unit_cost_event_ttc").alias("__n"),
        F.sum("unit_cost_event_ttc").alias("__sum_cost"),
        F.sum("qty").alias("purchased_qty"),
        F.sum("amount_ttc").alias("purchased_cost_ttc"),
    )
    g = grid.join(monthly, keys, "left").fillna(0.0, ["__sum_cost", "purchased_qty", "purchased_cost_ttc"]).fillna(
        0, ["__n"]
    )
    run = Window.partitionBy("product_id").orderBy("year", "month_no").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumns(
        {
            "__cum_n": F.sum("__n").over(run),
            "__cum_cost": F.sum("__sum_cost").over(run),
            "cum_purchase_qty": F.sum("purchased_qty").over(run),
            "cum_purchase_cost_ttc": F.sum("purchased_cost_ttc").over(run),
        }
    )
    return g.select(
        "product_id", "year", "month_no", "year_month", "purchased_qty", "purchased_cost_ttc",
        "cum_purchase_qty", "cum_purchase_cost_ttc",
        F.when(F.col("__cum_n") > 0, F.col("__cum_cost") / F.col("__cum_n")).alias("ppm_simple_to_month"),
        F.when(F.col("cum_purchase_qty") > 0, F.col("cum_purchase_cost_ttc") / F.col("cum_purchase_qty")).alias(
            "ppm_weighted_to_month"
        ),
    )


# --- event history ---------------------------------------------------------------

EVENT_ORDER = ["product_code", "__nodate", "date", "__prio", "__line"]


def inventory_events(purchase_lines: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Purchases and sales as one event table with the ordering columns."""
    common = ["product_code", "product_name", "category", "qty", "amount_ttc"]
    p = purchase_lines.select(
        *common,
        F.col("date_cmd").alias("date"),
        F.lit("PURCHASE").alias("event_type"),
        F.lit(1).alias("__prio"),
        F.col("purchaseline_id").alias("__line"),
        F.lit(None).cast("string").alias("wilaya_name"),
        F.lit(None).cast("bigint").alias("salesline_id_optional"),
        F.col("purchaseline_id").alias("purchaseline_id_optional"),
    )
    s = sales_lines.select(
        *common,
        F.col("date_cmd").alias("date"),
        F.lit("SALE").alias("event_type"),
        F.lit(2).alias("__prio"),
        F.col("salesline_id").alias("__line"),
        F.col("wilaya").alias("wilaya_name"),
        F.col("salesline_id").alias("salesline_id_optional"),
        F.lit(None).cast("bigint").alias("purchaseline_id_optional"),
    )
    return p.unionByName(s).withColumn("__nodate", F.col("date").isNull())


def _with_region_ids(events: DataFrame, dim_wilaya: DataFrame) -> DataFrame:
    regions = bounded_broadcast(dim_wilaya.select(F.col("wilaya_name").alias("__wname"), "wilaya_id"))
    return events.join(regions, events["wilaya_name"] == regions["__wname"], "left").drop("__wname")


def inventory_event_sequence(events: DataFrame, dim_product: DataFrame, dim_wilaya: DataFrame) -> DataFrame:
    """Events numbered 1..n per product code: date (none last), purchase
    before sale, then line id."""
    products = dim_product.select(F.col("product_code").alias("__code"), "product_id")
    seq = with_ids_within(events, ["product_code"], EVENT_ORDER[1:], "event_sequence")
    seq = seq.join(products, seq["product_code"] == products["__code"], "left").drop("__code")
    seq = _with_region_ids(seq, dim_wilaya)
    return seq.select(
        "product_code", "event_sequence", "event_type", "date", "product_id", "wilaya_id",
        "salesline_id_optional", "purchaseline_id_optional", "qty", "amount_ttc",
    )


def _product_offsets(events: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product code: its id and the number of events of every product
    ordered before it (product id, empty code last).  One row per product."""
    counts = events.groupBy("product_code").agg(F.count(F.lit(1)).alias("__n"))
    products = dim_product.select(F.col("product_code").alias("__code"), "product_id")
    with_ids = counts.join(products, counts["product_code"] == products["__code"], "left").drop("__code")
    offsets = with_running_sum(with_ids, ["product_id", "product_code"], "__n", "__offset")
    return offsets.select("product_code", "product_id", "__offset", "__n")


def _line_checks(events: DataFrame, tolerance: float) -> DataFrame:
    """Per-line checks and values that do not depend on the running state."""
    is_p = F.col("event_type") == "PURCHASE"
    q = F.coalesce(F.col("qty"), F.lit(0.0))
    price = F.when(q > 0, F.col("amount_ttc") / q)
    kind_qty = F.when(is_p, F.lit("INVALID_PURCHASE_QTY")).otherwise(F.lit("INVALID_SALE_QTY"))
    kind_price = F.when(is_p, F.lit("INVALID_PURCHASE_UNIT_PRICE")).otherwise(F.lit("INVALID_SALE_UNIT_PRICE"))
    step1 = F.concat_ws(
        ";",
        F.when(F.col("date").isNull(), F.lit("INVALID_DATE")),
        F.when(q <= 0, kind_qty),
        F.when(price.isNull(), kind_price),
    )
    step1_ok = step1 == ""
    value = F.when(step1_ok, q * price)
    mismatch = F.when(is_p, F.lit("PURCHASE_VALUE_MISMATCH")).otherwise(F.lit("REVENUE_MISMATCH"))
    pre_error = F.when(~step1_ok, step1).when(
        F.col("amount_ttc").isNotNull() & (F.abs(value - F.col("amount_ttc")) > F.lit(tolerance)), mismatch
    )
    return events.withColumns(
        {
            "__is_purchase": is_p,
            "__q": q,
            "__price": price,
            "__value": value,
            "__pre_error": pre_error,
        }
    )


def walk_events(events: DataFrame, tolerance: float = 0.01, num_partitions: int | None = None) -> DataFrame:
    """Run the line checks and the per-product walk.

    ``events`` needs ``product_code``, the ordering columns of
    ``EVENT_ORDER`` (``__line`` may be any sortable tie-breaker), ``date``,
    ``event_type``, ``qty`` and ``amount_ttc``; other columns pass through.
    Returns them with the walk's state columns.

    A history may come in chunks (``__chunk``) with the state at the start of
    each; every chunk is then a task's work of its own."""
    spark = events.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    checked = _line_checks(events, tolerance)
    keys = [c for c in ("product_code", "__chunk") if c in events.columns]
    ordered = checked.repartition(n, *keys).sortWithinPartitions(*keys, *EVENT_ORDER[1:])
    from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

    spark_types = {"event_sequence": LongType(), "__state_error": StringType(), "valid_for_margin": BooleanType()}
    fields = [f for f in ordered.schema.fields if f.name not in spark_types and f.name not in dict(WALK_OUTPUT)] + [
        StructField(name, spark_types.get(name, DoubleType()), True) for name, _ in WALK_OUTPUT
    ]
    keep = [f.name for f in fields[: len(fields) - len(WALK_OUTPUT)]]
    return ordered.select(*keep).mapInArrow(lambda it: ledger_walk(it, tolerance), StructType(fields))


def finish_ledger(walked: DataFrame) -> DataFrame:
    """Ledger columns from walked events that carry ``product_id``,
    ``__offset`` (events of earlier products) and ``wilaya_id``."""
    is_p = F.col("__is_purchase")
    ok = F.col("__pre_error").isNull() & F.col("__state_error").isNull()
    revenue = F.when(~is_p, F.col("__value"))
    margin = F.when(F.col("valid_for_margin"), revenue - F.col("cost_of_goods_sold"))
    pct = F.when(F.col("valid_for_margin") & (revenue > 0), margin / revenue)
    return walked.select(
        (F.col("__offset") + F.col("event_sequence")).alias("inventory_event_id"),
        "date",
        cal.year("date").alias("year"),
        cal.month_no("date").alias("month_no"),
        cal.year_month("date").alias("year_month"),
        "product_id",
        "product_code",
        "product_name",
        "category",
        "wilaya_id",
        "wilaya_name",
        "event_type",
        "event_sequence",
        F.when(is_p, F.col("__q")).otherwise(F.lit(0.0)).alias("purchase_qty"),
        F.when(~is_p, F.col("__q")).otherwise(F.lit(0.0)).alias("sale_qty"),
        F.when(is_p, F.col("__price")).alias("purchase_unit_price"),
        F.when(~is_p, F.col("__price")).alias("sale_unit_price"),
        "ppm_unit_cost_before",
        "ppm_unit_cost_after",
        "stock_qty_before",
        "stock_qty_after",
        "stock_value_before",
        "stock_value_after",
        F.when(is_p, F.col("__value")).alias("purchase_value"),
        revenue.alias("sale_revenue"),
        F.when(ok, F.col("cost_of_goods_sold")).alias("cost_of_goods_sold"),
        margin.alias("gross_margin_value"),
        pct.alias("gross_margin_pct"),
        margin.alias("margin_value"),
        pct.alias("margin_pct"),
        F.coalesce("__pre_error", "__state_error").alias("error_code"),
        "valid_for_margin",
        "salesline_id_optional",
        "purchaseline_id_optional",
    )


def inventory_ledger(
    events: DataFrame,
    dim_product: DataFrame,
    dim_wilaya: DataFrame,
    tolerance: float = 0.01,
    num_partitions: int | None = None,
    chunk_events: int = CHUNK_EVENTS,
) -> DataFrame:
    """The moving-average-cost ledger, one row per event (``LEDGER_COLUMNS``).

    Products with more than ``chunk_events`` events are costed in chunks, so no
    task reads a whole long history.

    ``inventory_event_id`` is 1..N by product id (empty code last) and event
    sequence: each product's offset comes from a one-row-per-product count,
    so no second global sort is needed.
    """
    offsets = _product_offsets(events, dim_product)
    keyed = events.join(offsets, "product_code", "inner")
    keyed = _with_region_ids(keyed, dim_wilaya)
    walk_input = keyed.select(
        "product_code", "__nodate", "date", "__prio", "__line", "product_id", "__offset", "product_name",
        "category", "wilaya_id", "wilaya_name", "event_type", "qty", "amount_ttc",
        "salesline_id_optional", "purchaseline_id_optional",
    )
    long_products = offsets.where(F.col("__n") > chunk_events)
    if not long_products.isEmpty():
        walk_input = _in_chunks(walk_input, long_products, tolerance, chunk_events)
    return finish_ledger(walk_events(walk_input, tolerance, num_partitions))


def _in_chunks(events: DataFrame, long_products: DataFrame, tolerance: float, chunk_events: int) -> DataFrame:
    chunked = with_chunks(events, long_products, chunk_events)
    counted = _line_checks(chunked.join(long_products.select("product_code"), "product_code", "left_semi"), tolerance)
    states = starting_states(counted, tolerance)
    return chunked.join(states, ["product_code", "__chunk"], "left")


def fact_margin_monthly(ledger: DataFrame) -> DataFrame:
    """Accepted sales summed by month, product, category and region; null
    keys form their own groups; ids by year, month, product, region."""
    keys = ["year", "month_no", "year_month", "product_id", "category", "wilaya_id"]
    sums = (
        ledger.where((F.col("event_type") == "SALE") & F.coalesce(F.col("valid_for_margin"), F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.sum("sale_qty").alias("sold_qty"),
            F.sum("sale_revenue").alias("revenue"),
            F.sum("cost_of_goods_sold").alias("cogs"),
        )
    )
    return finish_margin(sums)


def finish_margin(sums: DataFrame) -> DataFrame:
    """Margins, ratios and ids of monthly sums (``sold_qty``, ``revenue``, ``cogs``)."""
    keys = ["year", "month_no", "year_month", "product_id", "category", "wilaya_id"]
    margin = F.col("revenue") - F.col("cogs")
    shaped = sums.select(
        *keys,
        "sold_qty",
        "revenue",
        "cogs",
        margin.alias("gross_margin_value"),
        F.when(F.col("revenue") > 0, margin / F.col("revenue")).alias("gross_margin_pct"),
        F.when(F.col("sold_qty") > 0, F.col("revenue") / F.col("sold_qty")).alias("avg_sale_unit_price"),
        F.when(F.col("sold_qty") > 0, F.col("cogs") / F.col("sold_qty")).alias("avg_pmp_unit_cost"),
        F.col("revenue").alias("sold_revenue_ttc"),
    )
    numbered = with_sequential_ids(shaped, ["year", "month_no", "product_id", "wilaya_id", "category"], "margin_monthly_id")
    return numbered.select(
        "margin_monthly_id", "year", "month_no", "year_month", "product_id", "category", "wilaya_id",
        "sold_qty", "revenue", "cogs", "gross_margin_value", "gross_margin_pct", "avg_sale_unit_price",
        "avg_pmp_unit_cost", "sold_revenue_ttc",
    )
