"""Reviews of stock and its cost over one folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import inventory, stock
from ledgerline.plans.warehouse import warehouse_for


def supplier_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin by supplier, with every sale traced to the purchases it was served from."""
    wh = warehouse_for(spark, base_dir)
    return stock.supplier_margin(wh.ledger, wh.fact_purchaseline, wh.dim_supplier)


def month_end_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock of every product at the end of every month."""
    wh = warehouse_for(spark, base_dir)
    return stock.month_end_stock(wh.ledger, wh.dim_date)


def ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases less cost of goods sold against closing stock, by product."""
    return stock.ledger_reconciliation(warehouse_for(spark, base_dir).ledger)


def opening_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock that each product must have had before its recorded history."""
    return stock.opening_stock(warehouse_for(spark, base_dir).ledger)


def margin_restatement(spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Monthly margins as booked at ``as_of`` (UTC) and as they are now.

    Only products with lines in files delivered since are costed again without
    those lines; all others had the same margins then.
    """
    wh = warehouse_for(spark, base_dir)
    moment = F.timestamp_seconds(F.lit(int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())))
    early, late = [], []
    for raw, lines in ((wh.raw.purchases, wh.purchase_lines), (wh.raw.sales, wh.sales_lines)):
        files = raw.where(F.col("loaded_at") >= moment).select("source_file").distinct()
        early.append(lines.join(files, "source_file", "left_anti"))
        late.append(lines.join(files, "source_file", "left_semi").select("product_code"))
    touched = late[0].union(late[1]).distinct()
    events = inventory.inventory_events(*early).join(touched, "product_code", "left_semi")
    then = inventory.inventory_ledger(events, wh.dim_product, wh.dim_wilaya, wh.tolerance)
    now = stock.monthly_margin(wh.ledger)
    unchanged = now.join(touched, "product_code", "left_anti")
    return stock.margin_restatement(stock.monthly_margin(then).unionByName(unchanged), now, f"{as_of:%Y-%m}")
