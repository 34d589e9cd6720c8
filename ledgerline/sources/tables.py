"""Readers for the raw extract tables kept as Parquet.

The raw tables hold every business field as text exactly as it was typed;
``source_file`` and ``source_row`` give the source order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SALES_RAW = "sales_raw"
PURCHASES_RAW = "purchases_raw"
CATEGORY_MAP = "category_map"
TYPEVENTE_MAP = "typevente_map"
TYPEACHAT_MAP = "typeachat_map"
WILAYA_MAP = "wilaya_map"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawInputs:
    """The raw tables one warehouse build reads.  Purchases are categorised by
    ``purchase_category_map`` where their source brings one of its own."""

    sales: DataFrame
    purchases: DataFrame
    category_map: DataFrame | None
    typevente_map: DataFrame | None
    typeachat_map: DataFrame | None
    wilaya_map: DataFrame | None
    purchase_category_map: DataFrame | None = None


def load_raw_inputs(spark: SparkSession, base_dir: str) -> RawInputs:
    return RawInputs(
        sales=read_table(spark, base_dir, SALES_RAW),
        purchases=read_table(spark, base_dir, PURCHASES_RAW),
        category_map=read_table(spark, base_dir, CATEGORY_MAP),
        typevente_map=read_table(spark, base_dir, TYPEVENTE_MAP),
        typeachat_map=read_table(spark, base_dir, TYPEACHAT_MAP),
        wilaya_map=read_table(spark, base_dir, WILAYA_MAP),
    )
