"""Dimensions of the star schema, with gap-free ids in business order.

Inputs are staged lines that already carry their line id (source order).
All but the calendar are numbered with the distributed id assignment: even
regions and type codes are free text and can grow with the data.  Only calendar
days are bounded and use a single window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.functions.cleaning import strip_ws
from ledgerline.operators.ids import first_column, with_bounded_ids, with_sequential_ids
from ledgerline.operators.mappings import bounded_broadcast


def dim_date(sales_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """One row per distinct non-null order date; ids in date order."""
    dates = (
        sales_lines.select(F.col("date_cmd").alias("date"))
        .unionByName(purchase_lines.select(F.col("date_cmd").alias("date")))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    out = with_bounded_ids(dates, ["date"], "date_id").select(
        "date_id",
        "date",
        cal.year("date").alias("year"),
        cal.month_no("date").alias("month_no"),
        cal.month_name("date").alias("month_name"),
        cal.year_month("date").alias("year_month"),
        cal.quarter("date").alias("quarter"),
    )
    return out


def _first_in_order(value: str, usable, order) -> F.Column:
    """The value of the earliest row (by ``order``) where ``usable`` holds."""
    return F.min_by(F.col(value), F.when(usable, order))


def _products(sales_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """One row per non-empty product code (exact text).

    Reading sales before purchases, each in source order: the first
    non-empty name and prefix (else ``UNKNOWN``); the first category that is
    not ``unknown`` in any case, else the first non-empty, else ``Unknown``.
    Lines are first reduced to the distinct spellings of each product with the
    earliest line of each, which needs no sort; values are chosen among those.
    """
    cols = ["product_code", "product_name", "product_prefix", "category"]

    def spellings(lines: DataFrame, source: int, line_id: str) -> DataFrame:
        found = lines.where(F.col("product_code") != "").groupBy(*cols).agg(F.min(line_id).alias("__line"))
        return found.withColumn("__src", F.lit(source))

    found = spellings(sales_lines, 0, "salesline_id").unionByName(spellings(purchase_lines, 1, "purchaseline_id"))
    order = F.struct(F.col("__src"), F.col("__line"))
    name = strip_ws(F.col("product_name"))
    prefix = strip_ws(F.col("product_prefix"))
    category = strip_ws(F.col("category"))
    return (
        found.withColumns({"product_name": name, "product_prefix": prefix, "category": category})
        .groupBy("product_code")
        .agg(
            F.coalesce(
                _first_in_order("product_name", F.coalesce(F.col("product_name"), F.lit("")) != "", order), F.lit("UNKNOWN")
            ).alias("product_name"),
            F.coalesce(
                _first_in_order("product_prefix", F.coalesce(F.col("product_prefix"), F.lit("")) != "", order),
                F.lit("UNKNOWN"),
            ).alias("product_prefix"),
            F.coalesce(
                _first_in_order(
                    "category",
                    (F.coalesce(F.col("category"), F.lit("")) != "") & (F.lower(F.col("category")) != "unknown"),
                    order,
                ),
                _first_in_order("category", F.coalesce(F.col("category"), F.lit("")) != "", order),
                F.lit("Unknown"),
            ).alias("category"),
        )
    )


def dim_product(sales_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """The products of all lines, ids in code order."""
    out = with_sequential_ids(_products(sales_lines, purchase_lines), ["product_code"], "product_id")
    return out.select("product_id", "product_code", "product_name", "product_prefix", "category")


def dim_customer(sales_lines: DataFrame) -> DataFrame:
    """One row per (customer_name, legal_form, wilaya, address); ids ordered
    by name, form, region, then first appearance in source order."""
    grouped = sales_lines.groupBy("customer_name", "legal_form", "wilaya", "address").agg(
        F.min("salesline_id").alias("__first")
    )
    out = with_sequential_ids(grouped, ["customer_name", "legal_form", "wilaya", "__first"], "customer_id")
    return out.select(
        "customer_id", "customer_name", "legal_form", "wilaya", F.col("address").alias("address_optional")
    )


def dim_supplier(purchase_lines: DataFrame) -> DataFrame:
    """One row per (supplier_name, supplier_legal_form), ids in that order."""
    distinct = purchase_lines.select("supplier_name", "supplier_legal_form").distinct()
    out = with_sequential_ids(distinct, ["supplier_name", "supplier_legal_form"], "supplier_id")
    return out.select("supplier_id", "supplier_name", "supplier_legal_form")


def dim_wilaya(sales_lines: DataFrame) -> DataFrame:
    """Distinct non-blank regions of sales (``UNKNOWN`` included)."""
    names = (
        sales_lines.select(strip_ws(F.col("wilaya")).alias("wilaya_name"))
        .where(F.col("wilaya_name").isNotNull() & (F.col("wilaya_name") != ""))
        .distinct()
    )
    return first_column(with_sequential_ids(names, ["wilaya_name"], "wilaya_id"), "wilaya_id")


def _type_dimension(lines: DataFrame, code_col: str, labels: DataFrame, defaults: DataFrame, id_col: str, label_col: str):
    codes = (
        lines.select(F.upper(strip_ws(F.col(code_col))).alias(code_col))
        .where(F.col(code_col).isNotNull() & (F.col(code_col) != ""))
        .distinct()
    )
    mapped = bounded_broadcast(labels.select(F.col("map_key").alias("__k1"), F.col("value").alias("__mapped")))
    fallback = bounded_broadcast(defaults.select(F.col("map_key").alias("__k2"), F.col("value").alias("__default")))
    labelled = (
        codes.join(mapped, codes[code_col] == mapped["__k1"], "left")
        .join(fallback, codes[code_col] == fallback["__k2"], "left")
        .select(code_col, F.coalesce("__mapped", "__default", code_col).alias(label_col))
    )
    return first_column(with_sequential_ids(labelled, [code_col], id_col), id_col)


def dim_typevente(sales_lines: DataFrame, labels: DataFrame, defaults: DataFrame) -> DataFrame:
    """Distinct non-empty sale types; label from the mapping table (even an
    empty one), else the built-in default, else the code."""
    return _type_dimension(sales_lines, "typevente_code", labels, defaults, "typevente_id", "typevente_label_optional")


def dim_typeachat(purchase_lines: DataFrame, labels: DataFrame, defaults: DataFrame) -> DataFrame:
    return _type_dimension(purchase_lines, "typeachat_code", labels, defaults, "typeachat_id", "typeachat_label")
