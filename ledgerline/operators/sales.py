"""Sales analyses over analysis sales lines (``semantic_sales``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.analysis import (
    SALES_DIMENSIONS,
    SALES_MEASURES,
    filter_rows,
    latest_year,
    leader_flag,
    rank_all,
    share_of_total,
    sum0,
    top_n,
)


def filter_sales(
    sales: DataFrame,
    date_from=None,
    date_to=None,
    years=(),
    month_names=(),
    typevente_codes=(),
    categories=(),
    wilayas=(),
    legal_forms=(),
) -> DataFrame:
    return filter_rows(
        sales,
        equals={
            "year": years,
            "month_name": month_names,
            "typevente_code": typevente_codes,
            "category": categories,
            "wilaya_name": wilayas,
            "legal_form": legal_forms,
        },
        ranges={"order_date": (date_from, date_to)},
    )


def sales_kpis(sales: DataFrame) -> DataFrame:
    return sales.agg(
        sum0("amount_ttc").alias("total_ttc"),
        sum0("amount_ht").alias("total_ht"),
        sum0("qty").alias("total_qty"),
        sum0("tax_amount").alias("total_tax"),
    )


def sales_monthly_trend(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("year_month")
        .agg(sum0("amount_ttc").alias("amount_ttc"), sum0("amount_ht").alias("amount_ht"))
        .orderBy("year_month")
    )


def sales_time_series(sales: DataFrame, measure: str = "Quantites", grouping: str = "Category") -> DataFrame:
    group_col = {"Category": "category", "Product": "product_name", "TypeVente": "typevente_code"}[grouping]
    return (
        sales.groupBy("year_month", F.col(group_col).cast("string").alias("group_value"))
        .agg(sum0(SALES_MEASURES[measure]).alias("value"))
        .orderBy("year_month", "group_value")
    )


def sales_top_category(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy("category").agg(sum0("amount_ttc").alias("amount_ttc"))
    out = leader_flag(share_of_total(agg, "amount_ttc", "pct_of_total"), "amount_ttc", "category")
    return out.select("category", "amount_ttc", "pct_of_total", "is_leader").orderBy(
        F.col("amount_ttc").desc(), "category"
    )


def sales_products_since(sales: DataFrame, since: str = "2025-02-01", top_n_: int = 10) -> DataFrame:
    agg = (
        sales.where(F.col("order_date") >= F.to_date(F.lit(since)))
        .groupBy("product_name", "category")
        .agg(sum0("amount_ttc").alias("CA_TTC"), sum0("qty").alias("Quantites"))
    )
    ranked = rank_all(agg, "CA_TTC", ["product_name", "category"])
    return ranked.select(
        "product_name", "category", "CA_TTC", "Quantites", "rank", (F.col("rank") <= top_n_).alias("in_top_n")
    )


def _year_lines(sales: DataFrame, year: int | None) -> DataFrame:
    return latest_year(sales) if year is None else sales.where(F.col("year") == year)


def sales_product_ranking(sales: DataFrame, year: int | None = None, measure: str = "CA_TTC", top: int = 10) -> DataFrame:
    agg = _year_lines(sales, year).groupBy("product_name").agg(sum0(SALES_MEASURES[measure]).alias("value"))
    return top_n(agg, "value", ["product_name"], top).select("product_name", "value", "rank")


def sales_top_products_by_type(sales: DataFrame, year: int | None = None, measure: str = "CA_TTC", top: int = 10) -> DataFrame:
    lines = _year_lines(sales, year)
    best = sales_product_ranking(sales, year, measure, top).select("product_name")
    return (
        lines.join(F.broadcast(best), "product_name", "left_semi")
        .groupBy("product_name", "typevente_code")
        .agg(sum0(SALES_MEASURES[measure]).alias("value"))
    )


def sales_customer_ranking(sales: DataFrame, measure: str = "CA_TTC", top: int = 10) -> DataFrame:
    agg = sales.groupBy("customer_name").agg(sum0(SALES_MEASURES[measure]).alias("value"))
    return top_n(agg, "value", ["customer_name"], top).select("customer_name", "value", "rank")


def sales_top_customers_breakdown(sales: DataFrame, measure: str = "CA_TTC", top: int = 10, breakdown: str = "both") -> DataFrame:
    best = sales_customer_ranking(sales, measure, top).select("customer_name")
    lines = sales.join(F.broadcast(best), "customer_name", "left_semi")
    wil = F.col("wilaya_name") if breakdown in ("both", "Wilaya") else F.lit(None).cast("string")
    form = F.col("legal_form") if breakdown in ("both", "LegalForm") else F.lit(None).cast("string")
    return lines.groupBy("customer_name", wil.alias("wilaya_name"), form.alias("legal_form")).agg(
        sum0(SALES_MEASURES[measure]).alias("value")
    )


def explore(lines: DataFrame, dim_col: str, measure_col: str, top: int, time_ordered: bool) -> DataFrame:
    """Top N groups of one column by a summed measure; null groups dropped.
    For year-month the N largest months are put back in month order."""
    agg = (
        lines.where(F.col(dim_col).isNotNull())
        .groupBy(F.col(dim_col).cast("string").alias("group_value"))
        .agg(sum0(measure_col).alias("value"))
    )
    best = top_n(agg, "value", ["group_value"], top, rank_col=None)
    return best.orderBy("group_value") if time_ordered else best.orderBy(F.col("value").desc(), "group_value")


def sales_explore(sales: DataFrame, dimension: str = "Product", measure: str = "CA_TTC", top: int = 20) -> DataFrame:
    return explore(sales, SALES_DIMENSIONS[dimension], SALES_MEASURES[measure], top, dimension == "YearMonth")


def aggregate_measure(sales: DataFrame, dimension_col: str = "category", measure: str = "CA_TTC") -> DataFrame:
    return (
        sales.groupBy(F.col(dimension_col).cast("string").alias("group_value"))
        .agg(sum0(SALES_MEASURES[measure]).alias("value"))
        .orderBy(F.col("value").desc())
    )


def recent_lines(sales: DataFrame) -> DataFrame:
    return sales.select(
        "salesline_id", "order_date", "typevente_code", "category", "product_name", "customer_name",
        "wilaya_name", "qty", "amount_ht", "tax_amount", "amount_ttc",
    ).orderBy(F.col("order_date").desc())


def recent_purchase_lines(purchases: DataFrame) -> DataFrame:
    return purchases.select(
        "purchaseline_id", "order_date", "typeachat_code", "category", "product_name", "supplier_name",
        "supplier_legal_form", "qty", "amount_ht", "tax_amount", "amount_ttc",
    ).orderBy(F.col("order_date").desc())
