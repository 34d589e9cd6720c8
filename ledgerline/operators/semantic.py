"""Flat analysis frames: facts joined to their dimensions, and ledger views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.operators.inventory import LEDGER_COLUMNS
from ledgerline.operators.mappings import bounded_broadcast

SEMANTIC_SALES_COLUMNS = [
    "salesline_id", "order_date", "year", "month_no", "month_name", "year_month", "quarter",
    "product_code", "product_name", "product_prefix", "category", "customer_name", "legal_form",
    "customer_wilaya", "typevente_code", "typevente_label_optional", "wilaya_name", "qty", "amount_ht",
    "tax_amount", "amount_ttc", "order_number_optional", "raw_num_cmd_optional",
]

SEMANTIC_PURCHASES_COLUMNS = [
    "purchaseline_id", "order_date", "year", "month_no", "month_name", "year_month", "quarter",
    "product_code", "product_name", "product_prefix", "category", "supplier_name", "supplier_legal_form",
    "typeachat_code", "typeachat_label", "qty", "amount_ht", "tax_amount", "amount_ttc",
    "order_number_optional", "raw_num_cmd_optional",
]

SEMANTIC_MARGIN_COLUMNS = [
    "margin_monthly_id", "year", "month_no", "month_name", "year_month", "product_id", "product_code",
    "product_name", "category", "wilaya_id", "wilaya_name", "sold_qty", "revenue", "cogs",
    "gross_margin_value", "gross_margin_pct", "avg_sale_unit_price", "avg_pmp_unit_cost", "sold_revenue_ttc",
]

LEDGER_VIEW_COLUMNS = [c for c in LEDGER_COLUMNS if c != "product_code"]
SEMANTIC_LEDGER_COLUMNS = LEDGER_VIEW_COLUMNS + ["month_name"]


def _star(lines: DataFrame, dim_product: DataFrame, dim_type: DataFrame, type_code: str) -> DataFrame:
    """Numbered lines with a date, a product and a type, and their attributes.

    Parties, regions and the calendar are taken from the line: their dimensions hold
    exactly what lines say.  A product's chosen name, prefix and category and a
    type's label may differ from the line's, so these two are joined."""
    own = lines.where(F.col("date_cmd").isNotNull()).drop("product_name", "product_prefix", "category")
    own = own.withColumns({"order_date": F.col("date_cmd"), "quarter": cal.quarter("date_cmd"), "raw_num_cmd_optional": F.col("raw_num_cmd")})
    products = dim_product.select("product_code", "product_name", "product_prefix", "category")
    return own.join(products, "product_code").join(bounded_broadcast(dim_type), type_code)


def semantic_sales(sales_lines: DataFrame, dim_product: DataFrame, dim_typevente: DataFrame) -> DataFrame:
    """Analysis sales: lines without a date, product or type drop out."""
    f = _star(sales_lines, dim_product, dim_typevente, "typevente_code")
    return f.withColumns({"customer_wilaya": F.col("wilaya"), "wilaya_name": F.col("wilaya")}).select(*SEMANTIC_SALES_COLUMNS)


def semantic_purchases(purchase_lines: DataFrame, dim_product: DataFrame, dim_typeachat: DataFrame) -> DataFrame:
    """Analysis purchases, as ``semantic_sales``."""
    return _star(purchase_lines, dim_product, dim_typeachat, "typeachat_code").select(*SEMANTIC_PURCHASES_COLUMNS)


def month_names(dim_date: DataFrame) -> DataFrame:
    return bounded_broadcast(dim_date.select("year", "month_no", "month_name").distinct())


def semantic_margin(margin: DataFrame, dim_product: DataFrame, dim_wilaya: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly margin rows with product, region and month-name attributes;
    rows without a product drop out."""
    m = margin.join(dim_product.select("product_id", "product_code", "product_name"), "product_id")
    m = m.join(bounded_broadcast(dim_wilaya), "wilaya_id", "left")
    m = m.join(month_names(dim_date), ["year", "month_no"], "left")
    return m.select(*SEMANTIC_MARGIN_COLUMNS)


def semantic_ledger(ledger: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every ledger row except the product code, with the month name."""
    return ledger.join(month_names(dim_date), ["year", "month_no"], "left").select(*SEMANTIC_LEDGER_COLUMNS)


def view_margin_salesline(ledger: DataFrame) -> DataFrame:
    """Every sale event of the ledger under sales-facing names."""
    return ledger.where(F.col("event_type") == "SALE").select(
        "inventory_event_id",
        F.col("salesline_id_optional").alias("salesline_id"),
        "date", "year", "month_no", "year_month", "product_id", "wilaya_id",
        F.col("sale_qty").alias("sold_qty"),
        F.col("sale_revenue").alias("revenue"),
        F.col("cost_of_goods_sold").alias("cogs"),
        "gross_margin_value", "gross_margin_pct",
        F.col("ppm_unit_cost_before").alias("pmp_unit_cost"),
        "error_code", "valid_for_margin",
    )


def view_inventory_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger without the product code, ordered by product, date, sequence."""
    return ledger.select(*LEDGER_VIEW_COLUMNS).orderBy(
        F.col("product_id").asc_nulls_last(), F.col("date").asc_nulls_last(), "event_sequence"
    )
