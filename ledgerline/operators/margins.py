"""Margin and ledger analyses over analysis margins (``semantic_margin``) and
analysis ledger rows (``semantic_ledger``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.analysis import MARGIN_DIMENSIONS, filter_rows, ratio, sum0, top_n


def filter_margins(
    margins: DataFrame,
    ym_from: str | None = None,
    ym_to: str | None = None,
    year_months=(),
    years=(),
    month_names=(),
    categories=(),
    product_names=(),
    wilaya_names=(),
) -> DataFrame:
    """Also applies to analysis ledger rows (same column names)."""
    return filter_rows(
        margins,
        equals={
            "year_month": year_months,
            "year": years,
            "month_name": month_names,
            "category": categories,
            "product_name": product_names,
            "wilaya_name": wilaya_names,
        },
        ranges={"year_month": (ym_from, ym_to)},
    )


def filter_ledger(
    ledger: DataFrame,
    product: str = "All",
    date_from=None,
    date_to=None,
    event_types=("PURCHASE", "SALE"),
    errors_only: bool = False,
) -> DataFrame:
    """Ledger rows of one product name (or All), a date range, event types
    (an empty list keeps nothing) and optionally only rows with an error."""
    cond = F.lit(True)
    if product != "All":
        cond = cond & (F.col("product_name") == product)
    if date_from is not None:
        cond = cond & (F.col("date") >= F.to_date(F.lit(str(date_from))))
    if date_to is not None:
        cond = cond & (F.col("date") <= F.to_date(F.lit(str(date_to))))
    types = list(event_types or [])
    cond = cond & (F.col("event_type").isin(types) if types else F.lit(False))
    if errors_only:
        cond = cond & F.col("error_code").isNotNull()
    return ledger.where(cond)


def _margin_sums():
    return [
        sum0("revenue").alias("revenue"),
        sum0("cogs").alias("cogs"),
        sum0("gross_margin_value").alias("gross_margin_value"),
        sum0("sold_qty").alias("sold_qty"),
    ]


def margin_kpis(margins: DataFrame, ledger: DataFrame) -> DataFrame:
    """Headline figures from margin rows and ledger sale rows, in one
    aggregate over their union (no join between the two one-row results)."""
    none = F.lit(None).cast("double")
    valid = F.coalesce(F.col("valid_for_margin"), F.lit(False))
    from_margins = margins.select(
        "revenue", "cogs", "gross_margin_value", none.alias("__pmp"), F.lit(False).alias("__excluded")
    )
    from_ledger = ledger.where(F.col("event_type") == "SALE").select(
        none.alias("revenue"), none.alias("cogs"), none.alias("gross_margin_value"),
        F.when(valid, F.col("ppm_unit_cost_before")).alias("__pmp"), (~valid).alias("__excluded"),
    )
    both = from_margins.unionByName(from_ledger).agg(
        sum0("revenue").alias("revenue"),
        sum0("cogs").alias("cogs"),
        sum0("gross_margin_value").alias("gross_margin_value"),
        F.coalesce(F.avg("__pmp"), F.lit(0.0)).alias("avg_pmp_used"),
        F.count_if("__excluded").cast("bigint").alias("excluded_sales"),
    )
    return both.select(
        "revenue",
        "cogs",
        "gross_margin_value",
        F.when(F.col("revenue") != 0, F.col("gross_margin_value") / F.col("revenue")).otherwise(F.lit(0.0)).alias(
            "gross_margin_pct"
        ),
        "avg_pmp_used",
        "excluded_sales",
    )


def margin_by_category(margins: DataFrame) -> DataFrame:
    return (
        margins.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(sum0("revenue").alias("revenue"), sum0("cogs").alias("cogs"), sum0("gross_margin_value").alias("gross_margin_value"))
        .orderBy(F.col("gross_margin_value").desc(), "category")
    )


def margin_by_wilaya(margins: DataFrame) -> DataFrame:
    return (
        margins.where(F.col("wilaya_name").isNotNull())
        .groupBy("wilaya_name")
        .agg(sum0("revenue").alias("revenue"), sum0("gross_margin_value").alias("gross_margin_value"))
        .orderBy(F.col("gross_margin_value").desc(), "wilaya_name")
    )


def margin_product_performance(margins: DataFrame) -> DataFrame:
    agg = margins.groupBy("product_name", "category").agg(*_margin_sums())
    return agg.select(
        "product_name", "category", "revenue", "cogs", "gross_margin_value", "sold_qty",
        ratio("gross_margin_value", "revenue").alias("gross_margin_pct"),
        ratio("cogs", "sold_qty").alias("pmp_unit_cost"),
    )


def margin_time_series(margins: DataFrame, breakdown: str | None = None) -> DataFrame:
    col = {None: None, "none": None, "Category": "category", "Wilaya": "wilaya_name", "Product": "product_name"}[breakdown]
    lines = margins if col is None else margins.where(F.col(col).isNotNull())
    group = F.lit(None).cast("string") if col is None else F.col(col).cast("string")
    agg = lines.groupBy("year_month", group.alias("group_value")).agg(*_margin_sums())
    return agg.select(
        "year_month", "group_value", "revenue", "cogs", "gross_margin_value", "sold_qty",
        ratio("gross_margin_value", "revenue").alias("gross_margin_pct"),
    ).orderBy("year_month", "group_value")


def avg_cost_trend(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where((F.col("event_type") == "SALE") & F.coalesce(F.col("valid_for_margin"), F.lit(False)))
        .groupBy("year_month")
        .agg(F.avg("ppm_unit_cost_before").alias("avg_pmp_before_sale"))
        .orderBy("year_month")
    )


def margin_heatmap(margins: DataFrame) -> DataFrame:
    """Category × region grid of gross margin, empty cells 0: by its definition
    every category present with every region present."""
    present = margins.where(F.col("category").isNotNull() & F.col("wilaya_name").isNotNull())
    cells = present.groupBy("category", "wilaya_id").agg(sum0("gross_margin_value").cast("double").alias("value"))
    grid = present.select("category").distinct().crossJoin(present.select("wilaya_id", "wilaya_name").distinct())
    return grid.join(cells, ["category", "wilaya_id"], "left").select(
        "category", "wilaya_name", F.coalesce("value", F.lit(0.0)).alias("gross_margin_value")
    )


MATRIX_MEASURES = ("revenue", "cogs", "gross_margin_value", "gross_margin_pct", "sold_qty")


def margin_matrix(margins: DataFrame, measure: str = "gross_margin_value") -> DataFrame:
    if measure not in MATRIX_MEASURES:
        raise ValueError(f"unknown measure {measure}")
    value = F.avg(measure) if measure == "gross_margin_pct" else sum0(measure)
    return margins.groupBy("product_name", "year_month").agg(value.cast("double").alias("value"))


def margin_top_products_by_value(margins: DataFrame, top: int = 15, by: str = "name_and_category") -> DataFrame:
    keys = ["product_name", "category"] if by == "name_and_category" else ["product_name"]
    agg = margins.groupBy(*keys).agg(
        sum0("revenue").alias("revenue"), sum0("cogs").alias("cogs"), sum0("gross_margin_value").alias("gross_margin_value")
    )
    if by != "name_and_category":
        agg = agg.withColumn("category", F.lit(None).cast("string"))
    best = top_n(agg, "gross_margin_value", keys, top)
    return best.select("product_name", "category", "revenue", "cogs", "gross_margin_value", "rank")


def margin_top_products_by_pct(margins: DataFrame, top: int = 15, min_revenue: float = 0.0) -> DataFrame:
    agg = margins.groupBy("product_name", "category").agg(
        sum0("revenue").alias("revenue"), sum0("gross_margin_value").alias("gross_margin_value")
    )
    agg = agg.withColumn("gross_margin_pct", ratio("gross_margin_value", "revenue")).where(
        F.col("revenue") >= F.lit(min_revenue)
    )
    best = top_n(agg, "gross_margin_pct", ["product_name", "category"], top)
    return best.select("product_name", "category", "revenue", "gross_margin_value", "gross_margin_pct", "rank")


def margin_explore(
    margins: DataFrame,
    primary: str = "Product",
    secondary: str | None = None,
    measure: str = "Gross Margin Value",
    sort_desc: bool = True,
    top: int = 30,
    min_revenue: float = 0.0,
) -> DataFrame:
    p = F.col(MARGIN_DIMENSIONS[primary]).cast("string").alias("primary_value")
    s = (F.col(MARGIN_DIMENSIONS[secondary]).cast("string") if secondary else F.lit(None).cast("string")).alias(
        "secondary_value"
    )
    agg = margins.groupBy(p, s).agg(*_margin_sums())
    values = {
        "Revenue": F.col("revenue"),
        "COGS": F.col("cogs"),
        "Gross Margin Value": F.col("gross_margin_value"),
        "Gross Margin %": ratio("gross_margin_value", "revenue"),
        "Sold Qty": F.col("sold_qty"),
        "PMP Unit Cost": ratio("cogs", "sold_qty"),
    }
    agg = agg.withColumn("value", values[measure].cast("double"))
    if measure == "Gross Margin %":
        agg = agg.where(F.col("revenue") >= F.lit(min_revenue))
    best = top_n(agg, "value", ["primary_value", "secondary_value"], top, descending=sort_desc, rank_col="__rank")
    return best.orderBy("__rank").select("primary_value", "secondary_value", "value")


def margin_share(margins: DataFrame, primary: str = "Product", secondary: str | None = None, **kwargs) -> DataFrame:
    """Each explore row's percentage of the returned rows' subtotal; no rows
    for two dimensions, year-month, or a zero subtotal."""
    schema = "primary_value string, value double, share_pct double"
    if secondary or primary == "YearMonth":
        return margins.sparkSession.createDataFrame([], schema)
    rows = margin_explore(margins, primary, None, **kwargs).select("primary_value", "value")
    subtotal = F.sum("value").over(Window.partitionBy())
    out = rows.withColumn("__sub", subtotal).where(F.col("__sub") != 0)
    return out.select("primary_value", "value", (F.lit(100.0) * F.col("value") / F.col("__sub")).alias("share_pct"))


def margin_drilldown(margins: DataFrame) -> DataFrame:
    return margins.select(
        "margin_monthly_id", "year_month", "product_name", "category", "wilaya_name", "sold_qty", "revenue", "cogs",
        "gross_margin_value", "gross_margin_pct", "avg_sale_unit_price", "avg_pmp_unit_cost",
    ).orderBy("year_month", "product_name")


def sale_metrics_long(ledger: DataFrame) -> DataFrame:
    """Three rows per sale event (Revenue, COGS, Gross Margin), nulls kept."""
    sales = ledger.where(F.col("event_type") == "SALE").select(
        "inventory_event_id",
        "date",
        F.col("sale_revenue").alias("Revenue"),
        F.col("cost_of_goods_sold").alias("COGS"),
        F.col("gross_margin_value").alias("Gross Margin"),
    )
    return sales.unpivot(["inventory_event_id", "date"], ["Revenue", "COGS", "Gross Margin"], "Metric", "Value")


# --- ledger reports ----------------------------------------------------------------

def _event_order():
    return [F.col("date").asc_nulls_last(), F.col("event_sequence").asc()]


def ledger_scope_kpis(ledger: DataFrame) -> DataFrame:
    """Per product: opening and closing stock, closing unit cost, quantities,
    revenue, cost, margin ratio and error rows.  First and last rows come
    from ``min_by``/``max_by`` on the event order, so nothing is sorted."""
    order = F.struct(F.col("date").isNull().alias("a"), F.col("date").alias("b"), F.col("event_sequence").alias("c"))
    is_sale = F.col("event_type") == "SALE"
    agg = ledger.groupBy("product_id").agg(
        F.min_by("stock_qty_before", order).alias("opening_stock"),
        F.max_by("stock_qty_after", order).alias("closing_stock"),
        F.max_by("ppm_unit_cost_after", order).alias("__closing_cost"),
        sum0("purchase_qty").alias("purchased_qty"),
        sum0("sale_qty").alias("sold_qty"),
        sum0(F.when(is_sale, F.col("sale_revenue"))).alias("revenue"),
        sum0(F.when(is_sale, F.col("cost_of_goods_sold"))).alias("cogs"),
        sum0(F.when(is_sale, F.col("gross_margin_value"))).alias("margin"),
        F.count_if(F.col("error_code").isNotNull()).cast("bigint").alias("error_rows"),
    )
    return agg.select(
        "product_id", "opening_stock", "closing_stock",
        F.coalesce("__closing_cost", F.lit(0.0)).alias("closing_unit_cost"),
        "purchased_qty", "sold_qty", "revenue", "cogs", "margin",
        F.when(F.col("revenue") > 0, F.col("margin") / F.col("revenue")).otherwise(F.lit(0.0)).alias("margin_pct"),
        "error_rows",
    )


def ledger_error_summary(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(F.col("error_code").isNotNull())
        .groupBy("error_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .orderBy(F.col("rows").desc(), "error_code")
    )


def stock_timeline(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "inventory_event_id", "product_id", "date", "event_sequence", "event_type",
        "stock_qty_after", "stock_value_after", "ppm_unit_cost_after",
    ).orderBy(*_event_order())


def excluded_sales(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where((F.col("event_type") == "SALE") & ~F.coalesce(F.col("valid_for_margin"), F.lit(False)))
        .select(
            "inventory_event_id", "date", "product_id", "product_name", "wilaya_name", "sale_qty", "sale_revenue",
            "ppm_unit_cost_before", "error_code",
        )
        .orderBy(F.col("date").asc_nulls_last(), "product_name")
    )


def latest_inventory_state(ledger: DataFrame) -> DataFrame:
    """Last row per product name by date, sequence, product id.  A row without a
    date counts as earlier than any dated one."""
    order = F.struct("date", "event_sequence", "product_id")  # nulls are lowest
    last = ledger.groupBy("product_name").agg(
        F.max_by(
            F.struct("category", "stock_qty_after", "stock_value_after", "ppm_unit_cost_after", "error_code"), order
        ).alias("__s")
    )
    return last.select(
        "product_name", "__s.category", "__s.stock_qty_after", "__s.stock_value_after", "__s.ppm_unit_cost_after",
        "__s.error_code",
    ).orderBy(F.col("stock_value_after").desc_nulls_last())
