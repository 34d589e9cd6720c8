"""Dashboard analyses over the warehouse of one raw-table folder: sales,
purchases, margins and the inventory ledger.  Parameters default to the
dashboards' defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import margins as mg
from ledgerline.operators import purchases as pu
from ledgerline.operators import sales as sa
from ledgerline.plans.warehouse import warehouse_for


def _sales(spark, base_dir) -> DataFrame:
    return warehouse_for(spark, base_dir).semantic_sales


def _purchases(spark, base_dir) -> DataFrame:
    return warehouse_for(spark, base_dir).semantic_purchases


def _margins(spark, base_dir) -> DataFrame:
    return warehouse_for(spark, base_dir).semantic_margin


def _ledger(spark, base_dir) -> DataFrame:
    return warehouse_for(spark, base_dir).semantic_ledger


# --- sales ---------------------------------------------------------------------

def filter_sales(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return sa.filter_sales(_sales(spark, base_dir), **filters)


def sales_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return sa.sales_kpis(_sales(spark, base_dir))


def sales_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return sa.sales_monthly_trend(_sales(spark, base_dir))


def sales_time_series(spark: SparkSession, base_dir: str, measure: str = "Quantites", grouping: str = "Category") -> DataFrame:
    return sa.sales_time_series(_sales(spark, base_dir), measure, grouping)


def sales_top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return sa.sales_top_category(_sales(spark, base_dir))


def sales_products_since(spark: SparkSession, base_dir: str, since: str = "2025-02-01", top_n: int = 10) -> DataFrame:
    return sa.sales_products_since(_sales(spark, base_dir), since, top_n)


def sales_product_ranking(spark: SparkSession, base_dir: str, year: int | None = None, measure: str = "CA_TTC", top_n: int = 10) -> DataFrame:
    return sa.sales_product_ranking(_sales(spark, base_dir), year, measure, top_n)


def sales_top_products_by_type(spark: SparkSession, base_dir: str, year: int | None = None, measure: str = "CA_TTC", top_n: int = 10) -> DataFrame:
    return sa.sales_top_products_by_type(_sales(spark, base_dir), year, measure, top_n)


def sales_customer_ranking(spark: SparkSession, base_dir: str, measure: str = "CA_TTC", top_n: int = 10) -> DataFrame:
    return sa.sales_customer_ranking(_sales(spark, base_dir), measure, top_n)


def sales_top_customers_breakdown(
    spark: SparkSession, base_dir: str, measure: str = "CA_TTC", top_n: int = 10, breakdown: str = "both"
) -> DataFrame:
    return sa.sales_top_customers_breakdown(_sales(spark, base_dir), measure, top_n, breakdown)


def sales_explore(spark: SparkSession, base_dir: str, dimension: str = "Product", measure: str = "CA_TTC", top_n: int = 20) -> DataFrame:
    return sa.sales_explore(_sales(spark, base_dir), dimension, measure, top_n)


def aggregate_measure(spark: SparkSession, base_dir: str, dimension_col: str = "category", measure: str = "CA_TTC") -> DataFrame:
    return sa.aggregate_measure(_sales(spark, base_dir), dimension_col, measure)


def recent_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return sa.recent_lines(_sales(spark, base_dir))


def recent_purchase_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return sa.recent_purchase_lines(_purchases(spark, base_dir))


# --- purchases -------------------------------------------------------------------

def filter_purchases(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return pu.filter_purchases(_purchases(spark, base_dir), **filters)


def purchases_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return pu.purchases_kpis(_purchases(spark, base_dir))


def purchases_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return pu.purchases_monthly_trend(_purchases(spark, base_dir))


def purchases_qty_series(spark: SparkSession, base_dir: str, grouping: str = "Product") -> DataFrame:
    return pu.purchases_qty_series(_purchases(spark, base_dir), grouping)


def purchases_top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return pu.purchases_top_category(_purchases(spark, base_dir))


def purchases_products_in_year(spark: SparkSession, base_dir: str, year: int = 2024, top_n: int = 15) -> DataFrame:
    return pu.purchases_products_in_year(_purchases(spark, base_dir), year, top_n)


def purchases_supplier_ranking(spark: SparkSession, base_dir: str, category: str = "All", top_n: int = 10) -> DataFrame:
    return pu.purchases_supplier_ranking(_purchases(spark, base_dir), category, top_n)


def purchases_top_suppliers_by_category(spark: SparkSession, base_dir: str, category: str = "All", top_n: int = 10) -> DataFrame:
    return pu.purchases_top_suppliers_by_category(_purchases(spark, base_dir), category, top_n)


def purchases_explore(spark: SparkSession, base_dir: str, dimension: str = "Product", measure: str = "Cost_TTC", top_n: int = 25) -> DataFrame:
    return pu.purchases_explore(_purchases(spark, base_dir), dimension, measure, top_n)


# --- margins -------------------------------------------------------------------------

def filter_margins(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return mg.filter_margins(_margins(spark, base_dir), **filters)


def margin_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.margin_kpis(_margins(spark, base_dir), _ledger(spark, base_dir))


def margin_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.margin_by_category(_margins(spark, base_dir))


def margin_by_wilaya(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.margin_by_wilaya(_margins(spark, base_dir))


def margin_product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.margin_product_performance(_margins(spark, base_dir))


def margin_time_series(spark: SparkSession, base_dir: str, breakdown: str | None = None) -> DataFrame:
    return mg.margin_time_series(_margins(spark, base_dir), breakdown)


def avg_cost_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.avg_cost_trend(_ledger(spark, base_dir))


def margin_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.margin_heatmap(_margins(spark, base_dir))


def margin_matrix(spark: SparkSession, base_dir: str, measure: str = "gross_margin_value") -> DataFrame:
    return mg.margin_matrix(_margins(spark, base_dir), measure)


def margin_top_products_by_value(spark: SparkSession, base_dir: str, top_n: int = 15, by: str = "name_and_category") -> DataFrame:
    return mg.margin_top_products_by_value(_margins(spark, base_dir), top_n, by)


def margin_top_products_by_pct(spark: SparkSession, base_dir: str, top_n: int = 15, min_revenue: float = 0.0) -> DataFrame:
    return mg.margin_top_products_by_pct(_margins(spark, base_dir), top_n, min_revenue)


def margin_explore(
    spark: SparkSession,
    base_dir: str,
    primary: str = "Product",
    secondary: str | None = None,
    measure: str = "Gross Margin Value",
    sort_desc: bool = True,
    top_n: int = 30,
    min_revenue: float = 0.0,
) -> DataFrame:
    return mg.margin_explore(_margins(spark, base_dir), primary, secondary, measure, sort_desc, top_n, min_revenue)


def margin_share(spark: SparkSession, base_dir: str, primary: str = "Product", secondary: str | None = None) -> DataFrame:
    return mg.margin_share(_margins(spark, base_dir), primary, secondary)


def margin_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.margin_drilldown(_margins(spark, base_dir))


def sale_metrics_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.sale_metrics_long(_ledger(spark, base_dir))


# --- inventory ledger ------------------------------------------------------------------

def filter_ledger(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return mg.filter_ledger(_ledger(spark, base_dir), **filters)


def ledger_scope_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.ledger_scope_kpis(mg.filter_ledger(_ledger(spark, base_dir)))


def ledger_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.ledger_error_summary(mg.filter_ledger(_ledger(spark, base_dir)))


def stock_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.stock_timeline(mg.filter_ledger(_ledger(spark, base_dir)))


def excluded_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.excluded_sales(_ledger(spark, base_dir))


def latest_inventory_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return mg.latest_inventory_state(_ledger(spark, base_dir))
