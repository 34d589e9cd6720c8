"""The values offered by the dashboard filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import ENGLISH_MONTHS
from ledgerline.operators.ids import with_sequential_ids

SALES_FACETS = ["year", "month_name", "typevente_code", "category", "wilaya_name", "legal_form"]
PURCHASE_FACETS = ["year", "month_name", "typeachat_code", "category", "supplier_legal_form", "supplier_name", "product_name"]
MARGIN_FACETS = ["year_month", "year", "month_name", "category", "product_name", "wilaya_name"]


def _sort_key(facet: str, value: Column) -> Column:
    """Years sort numerically, month names in calendar order, the rest as text."""
    if facet == "year":
        return F.struct(value.cast("bigint").alias("n"), F.lit(None).cast("string").alias("t"))
    if facet == "month_name":
        order = F.array_position(F.array(*[F.lit(m) for m in ENGLISH_MONTHS]), value)
        return F.struct(order.cast("bigint").alias("n"), value.alias("t"))
    return F.struct(F.lit(None).cast("bigint").alias("n"), value.alias("t"))


def facet_values(df: DataFrame, dataset: str, facets: list[str]) -> DataFrame:
    """(dataset, facet, value, ordinal) for distinct non-null values."""
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("facet"),
                        F.col(f).cast("string").alias("value"),
                        _sort_key(f, F.col(f).cast("string")).alias("key"),
                    )
                    for f in facets
                ]
            )
        ).alias("p")
    ).select("p.*")
    distinct = pairs.where(F.col("value").isNotNull()).groupBy("facet", "value").agg(F.first("key").alias("key"))
    # number all (facet, value) pairs in one distributed pass, then restart
    # the count per facet from the facet's first number (one row per facet)
    numbered = with_sequential_ids(distinct, ["facet", F.col("key").asc(), F.col("value").asc()], "__n")
    firsts = numbered.groupBy("facet").agg(F.min("__n").alias("__first"))
    out = numbered.join(F.broadcast(firsts), "facet")
    return out.select(
        F.lit(dataset).alias("dataset"), "facet", "value", (F.col("__n") - F.col("__first") + 1).cast("bigint").alias("ordinal")
    )


def date_bounds(df: DataFrame, dataset: str) -> DataFrame:
    b = df.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    rows = F.array(
        F.struct(F.lit("date_min").alias("facet"), F.col("lo").cast("string").alias("value")),
        F.struct(F.lit("date_max").alias("facet"), F.col("hi").cast("string").alias("value")),
    )
    return b.select(F.inline(rows)).where(F.col("value").isNotNull()).select(
        F.lit(dataset).alias("dataset"), "facet", "value", F.lit(1).cast("bigint").alias("ordinal")
    )


def filter_facets(sales: DataFrame, purchases: DataFrame, margins: DataFrame) -> DataFrame:
    return (
        facet_values(sales, "sales", SALES_FACETS)
        .unionByName(date_bounds(sales, "sales"))
        .unionByName(facet_values(purchases, "purchases", PURCHASE_FACETS))
        .unionByName(date_bounds(purchases, "purchases"))
        .unionByName(facet_values(margins, "margins", MARGIN_FACETS))
    )
