"""Jobs over one folder of raw tables: staging, lookups, quality checks, the
star schema, inventory costing and the analysis frames.

Each function takes the Spark session and the folder holding the raw
Parquet tables and returns a DataFrame; the session's :class:`Warehouse`
model is shared, so a table is derived once per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import mappings as maps
from ledgerline.operators import quality, semantic, staging
from ledgerline.operators.conform import PURCHASE_COLUMNS, missing_columns
from ledgerline.plans.warehouse import DEFAULT_TOLERANCE, warehouse_for


# --- staging and lookups ----------------------------------------------------------

def prepare_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category, sale-type label, purchase-type label and region lookups."""
    raw = warehouse_for(spark, base_dir).raw
    return maps.prepare_mappings(spark, raw.category_map, raw.typevente_map, raw.typeachat_map, raw.wilaya_map)


def stage_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sales extract rows as typed, cleaned sales lines."""
    return warehouse_for(spark, base_dir).staged_sales


def stage_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw purchase extract rows as typed, cleaned purchase lines."""
    return warehouse_for(spark, base_dir).staged_purchases


def unmapped_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product prefixes without a category, per dataset."""
    wh = warehouse_for(spark, base_dir)
    return staging.unmapped_prefixes(wh.staged_sales, wh.staged_purchases)


def purchases_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged purchase lines that fail a blocking check, with their flags."""
    return warehouse_for(spark, base_dir).quarantine


# --- quality -----------------------------------------------------------------------

def qa_sales_report(spark: SparkSession, base_dir: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    return quality.qa_sales_report(warehouse_for(spark, base_dir).staged_sales, tolerance)


def qa_purchases_report(spark: SparkSession, base_dir: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    wh = warehouse_for(spark, base_dir)
    missing = missing_columns(wh.raw.purchases.columns, PURCHASE_COLUMNS)
    staged = staging.empty_staged_purchases(spark) if missing else wh.staged_purchases
    return quality.qa_purchases_report(staged, tolerance, missing)


def qa_purchases_details(spark: SparkSession, base_dir: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    return staging.purchases_details(warehouse_for(spark, base_dir).staged_purchases, tolerance)


def qa_inventory_report(spark: SparkSession, base_dir: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    return quality.qa_inventory_report(warehouse_for(spark, base_dir).ledger, tolerance)


def qa_inventory_details(spark: SparkSession, base_dir: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    return quality.qa_inventory_details(warehouse_for(spark, base_dir).ledger, tolerance)


def qa_raw_sales_details(spark: SparkSession, base_dir: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    raw = warehouse_for(spark, base_dir).raw
    return quality.qa_raw_sales_details(raw.sales, raw.category_map, tolerance)


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact column profiles of staged sales and staged purchases."""
    wh = warehouse_for(spark, base_dir)
    return quality.profile_columns(wh.staged_sales, "sales").unionByName(
        quality.profile_columns(wh.staged_purchases, "purchases")
    )


def profile_columns_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles with HyperLogLog distinct counts, for large tables."""
    wh = warehouse_for(spark, base_dir)
    return quality.profile_columns_approx(wh.staged_sales, "sales").unionByName(
        quality.profile_columns_approx(wh.staged_purchases, "purchases")
    )


# --- star schema --------------------------------------------------------------------

def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).dim_date


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).dim_product


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).dim_customer


def dim_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).dim_supplier


def dim_wilaya(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).dim_wilaya


def dim_typevente(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).dim_typevente


def dim_typeachat(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).dim_typeachat


def fact_salesline(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).fact_salesline


def fact_purchaseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).fact_purchaseline


def semantic_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).semantic_sales


def semantic_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).semantic_purchases


# --- inventory ----------------------------------------------------------------------

def purchase_unit_cost_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).purchase_unit_cost_events


def product_month_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).product_month_grid


def ppm_product_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).ppm_product_month


def inventory_event_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).inventory_event_sequence


def inventory_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The moving-average-cost ledger (``fact_inventory_events``)."""
    return warehouse_for(spark, base_dir).ledger


def fact_margin_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).fact_margin_monthly


def view_margin_salesline(spark: SparkSession, base_dir: str) -> DataFrame:
    return semantic.view_margin_salesline(warehouse_for(spark, base_dir).ledger)


def view_inventory_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return semantic.view_inventory_ledger(warehouse_for(spark, base_dir).ledger)


def semantic_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).semantic_margin


def semantic_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_for(spark, base_dir).semantic_ledger
