"""Purchase analyses over analysis purchase lines (``semantic_purchases``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.analysis import (
    PURCHASE_DIMENSIONS,
    PURCHASE_MEASURES,
    filter_rows,
    leader_flag,
    rank_all,
    share_of_total,
    sum0,
    top_n,
)
from ledgerline.operators.sales import explore


def filter_purchases(
    purchases: DataFrame,
    date_from=None,
    date_to=None,
    years=(),
    month_names=(),
    typeachat_codes=(),
    categories=(),
    supplier_legal_forms=(),
    supplier_names=(),
    product_names=(),
) -> DataFrame:
    return filter_rows(
        purchases,
        equals={
            "year": years,
            "month_name": month_names,
            "typeachat_code": typeachat_codes,
            "category": categories,
            "supplier_legal_form": supplier_legal_forms,
            "supplier_name": supplier_names,
            "product_name": product_names,
        },
        ranges={"order_date": (date_from, date_to)},
    )


def purchases_kpis(purchases: DataFrame) -> DataFrame:
    return purchases.agg(
        sum0("amount_ttc").alias("total_ttc"),
        sum0("amount_ht").alias("total_ht"),
        sum0("qty").alias("total_qty"),
        sum0("tax_amount").alias("total_tax"),
    )


def purchases_monthly_trend(purchases: DataFrame) -> DataFrame:
    return (
        purchases.groupBy("year_month")
        .agg(sum0("amount_ttc").alias("amount_ttc"), sum0("amount_ht").alias("amount_ht"), sum0("qty").alias("qty"))
        .orderBy("year_month")
    )


def purchases_qty_series(purchases: DataFrame, grouping: str = "Product") -> DataFrame:
    group_col = {"Product": "product_name", "TypeAchat": "typeachat_code", "Category": "category"}[grouping]
    return (
        purchases.groupBy("year_month", F.col(group_col).cast("string").alias("group_value"))
        .agg(sum0("qty").alias("qty"))
        .orderBy("year_month", "group_value")
    )


def purchases_top_category(purchases: DataFrame) -> DataFrame:
    agg = purchases.groupBy("category").agg(sum0("amount_ttc").alias("amount_ttc"))
    out = leader_flag(share_of_total(agg, "amount_ttc", "pct_of_total"), "amount_ttc", "category")
    return out.select("category", "amount_ttc", "pct_of_total", "is_leader").orderBy(
        F.col("amount_ttc").desc(), "category"
    )


def purchases_products_in_year(purchases: DataFrame, year: int = 2024, top: int = 15) -> DataFrame:
    agg = (
        purchases.where(F.col("year") == year)
        .groupBy("product_name", "category")
        .agg(sum0("amount_ttc").alias("Cost_TTC"), sum0("qty").alias("Qty"))
    )
    ranked = rank_all(agg, "Cost_TTC", ["product_name", "category"])
    return ranked.select("product_name", "category", "Cost_TTC", "Qty", "rank", (F.col("rank") <= top).alias("in_top_n"))


def _category_lines(purchases: DataFrame, category: str) -> DataFrame:
    return purchases if category == "All" else purchases.where(F.col("category") == category)


def purchases_supplier_ranking(purchases: DataFrame, category: str = "All", top: int = 10) -> DataFrame:
    agg = _category_lines(purchases, category).groupBy("supplier_name").agg(sum0("amount_ttc").alias("amount_ttc"))
    return top_n(agg, "amount_ttc", ["supplier_name"], top).select("supplier_name", "amount_ttc", "rank")


def purchases_top_suppliers_by_category(purchases: DataFrame, category: str = "All", top: int = 10) -> DataFrame:
    best = purchases_supplier_ranking(purchases, category, top).select("supplier_name")
    return (
        _category_lines(purchases, category)
        .join(F.broadcast(best), "supplier_name", "left_semi")
        .groupBy("supplier_name", "category")
        .agg(sum0("amount_ttc").alias("amount_ttc"))
    )


def purchases_explore(purchases: DataFrame, dimension: str = "Product", measure: str = "Cost_TTC", top: int = 25) -> DataFrame:
    return explore(purchases, PURCHASE_DIMENSIONS[dimension], PURCHASE_MEASURES[measure], top, dimension == "YearMonth")
