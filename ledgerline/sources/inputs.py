"""Raw inputs of a warehouse build from extract folders.

Sales come from a folder of workbooks (with optional mapping tables);
purchases from workbooks, from CSV extracts, or not at all.  In ``auto``
mode workbooks are preferred, then CSV; no purchases is a valid, empty
table with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.mappings import category_lookup, typeachat_lookup
from ledgerline.operators.staging import stage_purchases
from ledgerline.sources.extracts import read_csv_extracts
from ledgerline.sources.tables import RawInputs
from ledgerline.sources.workbooks import PURCHASES_BUNDLE, SALES_BUNDLE, read_workbook_bundle

RAW_PURCHASES_SCHEMA = (
    "source_file string, source_row bigint, num_cmd string, date_cmd string, fournisseur string, "
    "code_produit string, produit string, qty string, montant_ht string, taxe string, montant_ttc string"
)

PURCHASE_SOURCES = ("auto", "excel", "csv", "none")


def read_purchases_inputs(
    spark: SparkSession, source: str = "auto", workbook_root: str | None = None, csv_root: str | None = None
) -> dict[str, DataFrame | None]:
    """``{"purchases": ..., "category_map": ..., "typeachat_map": ...}``."""
    if source not in PURCHASE_SOURCES:
        raise ValueError(f"purchases source must be one of {PURCHASE_SOURCES}")
    no_map = spark.createDataFrame([], "map_row bigint, product_prefix string, category string")
    empty = {"purchases": spark.createDataFrame([], RAW_PURCHASES_SCHEMA), "category_map": no_map, "typeachat_map": None}
    if source == "none":
        return empty
    if source in ("auto", "excel") and workbook_root:
        bundle = read_workbook_bundle(spark, workbook_root, PURCHASES_BUNDLE)
        if source == "excel" or bundle["purchases"].limit(1).count() > 0:
            return bundle
    if source == "excel":
        raise FileNotFoundError("no purchase workbooks given")
    if source in ("auto", "csv") and csv_root:
        return {"purchases": read_csv_extracts(spark, csv_root), "category_map": no_map, "typeachat_map": None}
    if source == "csv":
        raise FileNotFoundError("no purchase CSV folder given")
    return empty


def raw_inputs_from_extracts(
    spark: SparkSession,
    sales_workbooks: str,
    purchases_source: str = "auto",
    purchase_workbooks: str | None = None,
    purchase_csvs: str | None = None,
) -> RawInputs:
    """Everything a :class:`~ledgerline.plans.warehouse.Warehouse` reads,
    from extract folders instead of stored tables."""
    sales = read_workbook_bundle(spark, sales_workbooks, SALES_BUNDLE)
    purchases = read_purchases_inputs(spark, purchases_source, purchase_workbooks, purchase_csvs)
    return RawInputs(
        sales=sales["sales"],
        purchases=purchases["purchases"],
        category_map=sales["category_map"],
        typevente_map=sales["typevente_map"],
        typeachat_map=purchases["typeachat_map"],
        wilaya_map=sales["wilaya_map"],
        purchase_category_map=purchases["category_map"],
    )


def load_purchases(
    spark: SparkSession, source: str = "auto", workbook_root: str | None = None, csv_root: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Staged purchase lines, invalid ones included, and the purchase-type labels
    that came with them.  Categories follow the source's own map over the
    built-in ones."""
    inputs = read_purchases_inputs(spark, source, workbook_root, csv_root)
    staged = stage_purchases(inputs["purchases"], category_lookup(spark, inputs["category_map"]), check_empty=False)
    return staged, typeachat_lookup(spark, inputs["typeachat_map"])
