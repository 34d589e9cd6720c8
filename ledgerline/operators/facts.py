"""Fact tables: numbered lines with their dimension keys.

Bounded dimensions (dates, types, regions) are broadcast after a size check;
products and customers grow with the data, so their joins are left to the
planner: adaptive execution broadcasts them when they turn out small and
splits the hot product's partition when they do not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ids import with_sequential_ids
from ledgerline.operators.mappings import bounded_broadcast

SOURCE_ORDER = ["source_file", "source_row"]


def number_lines(
    lines: DataFrame, id_col: str, stored: bool = False, then: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Lines with ``id_col`` = 1..N in source order (file, row); identical
    repeated rows are interchangeable.  Raw lines can be staged by ``then``."""
    return with_sequential_ids(lines, SOURCE_ORDER, id_col, stored=stored, then=then)


def _lookup(dim: DataFrame, keys: dict[str, str], id_col: str, bounded: bool) -> DataFrame:
    sel = dim.select(F.col(id_col), *[F.col(src).alias(f"__{dst}") for src, dst in keys.items()])
    return bounded_broadcast(sel) if bounded else sel


def _attach(lines: DataFrame, dim: DataFrame, keys: dict[str, str], id_col: str, bounded: bool) -> DataFrame:
    """Left-join ``dim`` on ``keys`` (dimension column -> line column)."""
    look = _lookup(dim, keys, id_col, bounded)
    cond = None
    for src, dst in keys.items():
        c = lines[dst] == look[f"__{dst}"]
        cond = c if cond is None else cond & c
    return lines.join(look, cond, "left").drop(*[f"__{dst}" for dst in keys.values()])


def fact_salesline(
    sales_lines: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_typevente: DataFrame,
    dim_wilaya: DataFrame,
) -> DataFrame:
    f = sales_lines
    f = _attach(f, dim_date, {"date": "date_cmd"}, "date_id", True)
    f = _attach(f, dim_product, {"product_code": "product_code"}, "product_id", False)
    f = _attach(
        f,
        dim_customer,
        {"customer_name": "customer_name", "legal_form": "legal_form", "wilaya": "wilaya", "address_optional": "address"},
        "customer_id",
        False,
    )
    f = _attach(f, dim_typevente, {"typevente_code": "typevente_code"}, "typevente_id", True)
    f = _attach(f, dim_wilaya, {"wilaya_name": "wilaya"}, "wilaya_id", True)
    return f.select(
        "salesline_id", "date_id", "product_id", "customer_id", "typevente_id", "wilaya_id",
        "qty", "amount_ht", "tax_amount", "amount_ttc", "order_number_optional",
        F.col("raw_num_cmd").alias("raw_num_cmd_optional"),
    )


def fact_purchaseline(
    purchase_lines: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_supplier: DataFrame,
    dim_typeachat: DataFrame,
) -> DataFrame:
    f = purchase_lines
    f = _attach(f, dim_date, {"date": "date_cmd"}, "date_id", True)
    f = _attach(f, dim_product, {"product_code": "product_code"}, "product_id", False)
    f = _attach(
        f, dim_supplier, {"supplier_name": "supplier_name", "supplier_legal_form": "supplier_legal_form"}, "supplier_id", False
    )
    f = _attach(f, dim_typeachat, {"typeachat_code": "typeachat_code"}, "typeachat_id", True)
    return f.select(
        "purchaseline_id", "date_id", "product_id", "supplier_id", "typeachat_id",
        "qty", "amount_ht", "tax_amount", "amount_ttc", "order_number_optional",
        F.col("raw_num_cmd").alias("raw_num_cmd_optional"),
    )
