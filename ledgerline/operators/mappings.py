"""Lookups built from the hand-kept mapping tables over built-in defaults.

Every lookup is ``(map_key, value)`` with one row per key.  Keys are trimmed
and upper-cased (regions: folded), rows with an empty key are skipped and a
later ``map_row`` beats earlier rows and the defaults.  Mapping tables are
small by nature; :func:`bounded_broadcast` checks that before broadcasting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import collapse_ws, region_match_key, strip_ws
from ledgerline.operators.conform import resolve_column

# Built-in product prefix -> category mapping.
DEFAULT_CATEGORIES = (("LAP", "Laptop"), ("PRI", "Printer"), ("INK", "Ink/Toner"), ("SCA", "Scanner"))
# Built-in sale type labels.
DEFAULT_TYPEVENTE_LABELS = (("SLSD", "Vente directe"), ("SLSR", "Vente revendeur"), ("SLSG", "Vente gros"))
# Built-in purchase type labels.
DEFAULT_TYPEACHAT_LABELS = (("POL", "Type POL"), ("POI", "Type POI"))

LOOKUP_SCHEMA = "map_key string, value string"

# Lookups above this many rows are joined by the planner instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only once its row count is checked to be small."""
    sc = df.sparkSession.sparkContext
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    sc.setJobDescription("size check before broadcast")
    try:
        small = kept.limit(max_rows + 1).count() <= max_rows
    finally:
        sc.setJobDescription(None)
    if small:
        # the checked rows are kept, so the broadcast does not recompute them
        return F.broadcast(kept)
    kept.unpersist()
    return df


def _column(df: DataFrame, *aliases: str) -> str:
    found = resolve_column(df.columns, list(aliases))
    if found is None:
        raise KeyError(f"Missing mapping column {aliases[0]}; available: {df.columns}")
    return found


def _order_column(df: DataFrame):
    if "map_row" in df.columns:
        return F.col("map_row").cast("bigint")
    return F.monotonically_increasing_id()


def _latest_per_key(rows: DataFrame) -> DataFrame:
    """rows: (map_key, value, map_row) -> one row per key, the highest map_row."""
    return rows.groupBy("map_key").agg(F.max_by("value", "map_row").alias("value"))


def _defaults(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame([(k, v, -1) for k, v in pairs], "map_key string, value string, map_row bigint")


def category_lookup(spark: SparkSession, category_map: DataFrame | None) -> DataFrame:
    """Product prefix -> category.  A blank category is ``Unknown``."""
    rows = _defaults(spark, DEFAULT_CATEGORIES)
    if category_map is not None:
        key_col = _column(category_map, "ProductPrefix", "product_prefix")
        val_col = _column(category_map, "Category")
        value = strip_ws(F.col(val_col))
        mapped = category_map.select(
            F.coalesce(F.upper(strip_ws(F.col(key_col))), F.lit("")).alias("map_key"),
            F.when(F.coalesce(value, F.lit("")) == "", F.lit("Unknown")).otherwise(value).alias("value"),
            _order_column(category_map).alias("map_row"),
        ).where(F.col("map_key") != "")
        rows = rows.unionByName(mapped)
    return _latest_per_key(rows)


def label_lookup(spark: SparkSession, label_map: DataFrame | None, code_name: str, label_name: str) -> DataFrame:
    """Type code -> label from a type mapping table; a null label is ``""``."""
    if label_map is None:
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    key_col = _column(label_map, code_name)
    val_col = _column(label_map, label_name)
    rows = label_map.select(
        F.coalesce(F.upper(strip_ws(F.col(key_col))), F.lit("")).alias("map_key"),
        F.coalesce(strip_ws(F.col(val_col)), F.lit("")).alias("value"),
        _order_column(label_map).alias("map_row"),
    ).where(F.col("map_key") != "")
    return _latest_per_key(rows)


def typevente_lookup(spark: SparkSession, typevente_map: DataFrame | None) -> DataFrame:
    return label_lookup(spark, typevente_map, "TypeVenteCode", "TypeVenteLabel")


def typeachat_lookup(spark: SparkSession, typeachat_map: DataFrame | None) -> DataFrame:
    return label_lookup(spark, typeachat_map, "TypeAchatCode", "TypeAchatLabel")


def region_lookup(spark: SparkSession, wilaya_map: DataFrame | None) -> DataFrame:
    """Folded region key -> canonical spelling (trimmed, spaces collapsed)."""
    if wilaya_map is None:
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    val_col = _column(wilaya_map, "Wilaya")
    value = collapse_ws(F.col(val_col))
    rows = (
        wilaya_map.select(value.alias("value"), _order_column(wilaya_map).alias("map_row"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .withColumn("map_key", region_match_key("value"))
        .where(F.col("map_key") != "")
    )
    return _latest_per_key(rows)


def default_label_lookup(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), LOOKUP_SCHEMA)


def prepare_mappings(
    spark: SparkSession,
    category_map: DataFrame | None,
    typevente_map: DataFrame | None,
    typeachat_map: DataFrame | None,
    wilaya_map: DataFrame | None,
) -> DataFrame:
    """All four lookups in one table: (mapping, map_key, value)."""
    parts = [
        ("category", category_lookup(spark, category_map)),
        ("typevente_label", typevente_lookup(spark, typevente_map)),
        ("typeachat_label", typeachat_lookup(spark, typeachat_map)),
        ("wilaya", region_lookup(spark, wilaya_map)),
    ]
    out = None
    for name, lookup in parts:
        part = lookup.select(F.lit(name).alias("mapping"), "map_key", "value")
        out = part if out is None else out.unionByName(part)
    return out
