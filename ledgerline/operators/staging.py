"""Staging: raw extract rows -> typed, cleaned sales and purchase lines.

All cleaning is built-in column expressions, so staging is one narrow,
code-generated stage per file split; only the two small lookups (category,
region spelling) are joined, by broadcast after a size check.  Repeated raw
rows stay repeated; rows whose every field is blank are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.functions.cleaning import (
    clean_text,
    legal_form_and_name,
    number_text,
    order_number,
    parse_french_number,
    parse_order_date,
    plain_date,
    plain_number,
    product_prefix,
    region_match_key,
    region_name,
    region_text,
    single_spaces,
    strip_ws,
    type_code,
)
from ledgerline.operators.conform import PURCHASE_COLUMNS, SALES_COLUMNS, SOURCE_COLUMNS, conform_columns
from ledgerline.operators.mappings import bounded_broadcast
from ledgerline.session import spread

SALES_STAGED_COLUMNS = [
    "source_file", "source_row", "raw_num_cmd", "date_cmd", "client_raw", "address", "product_code",
    "product_name", "qty", "amount_ht", "tax_amount", "amount_ttc", "typevente_code",
    "order_number_optional", "legal_form", "customer_name", "wilaya", "product_prefix", "category",
    "year", "month_no", "month_name", "year_month", "date_key",
]

PURCHASE_STAGED_COLUMNS = [
    "source_file", "source_row", "raw_num_cmd", "date_cmd", "supplier_raw", "product_code",
    "product_name", "qty", "amount_ht", "tax_amount", "amount_ttc", "typeachat_code",
    "order_number_optional", "supplier_legal_form", "supplier_name", "product_prefix", "category",
    "year", "month_no", "month_name", "year_month", "date_key",
]

STAGED_SALES_SCHEMA = (
    "source_file string, source_row bigint, raw_num_cmd string, date_cmd date, client_raw string, "
    "address string, product_code string, product_name string, qty double, amount_ht double, "
    "tax_amount double, amount_ttc double, typevente_code string, order_number_optional string, "
    "legal_form string, customer_name string, wilaya string, product_prefix string, category string, "
    "year bigint, month_no bigint, month_name string, year_month string, date_key bigint"
)

STAGED_PURCHASES_SCHEMA = (
    "source_file string, source_row bigint, raw_num_cmd string, date_cmd date, supplier_raw string, "
    "product_code string, product_name string, qty double, amount_ht double, tax_amount double, "
    "amount_ttc double, typeachat_code string, order_number_optional string, supplier_legal_form string, "
    "supplier_name string, product_prefix string, category string, year bigint, month_no bigint, "
    "month_name string, year_month string, date_key bigint"
)



def require_rows(df: DataFrame, what: str) -> None:
    """Staging refuses an empty extract, as an empty build is a mistake."""
    if df.limit(1).count() == 0:
        raise ValueError(f"{what} is empty")


def _source_cols(df: DataFrame):
    file_col = F.col("source_file") if "source_file" in df.columns else F.lit(None).cast("string")
    row_col = F.col("source_row") if "source_row" in df.columns else F.lit(None)
    return [file_col.cast("string").alias("source_file"), row_col.cast("bigint").alias("source_row")]


def _prepared(df: DataFrame, qty_col: str) -> DataFrame:
    """Date and number cells as text that is ready to be typed, computed once in
    their own projection, as typing reads them several times."""
    numbers = {c: number_text(c) for c in (qty_col, "montant_ht", "taxe", "montant_ttc")}
    return df.withColumns({"date_cmd": strip_ws(F.col("date_cmd")), **numbers})


def _typed_numbers(qty_col: str):
    return [
        plain_number(qty_col).alias("qty"),
        plain_number("montant_ht").alias("amount_ht"),
        plain_number("taxe").alias("tax_amount"),
        plain_number("montant_ttc").alias("amount_ttc"),
    ]


def _not_blank(text_cols: list[str], number_cols: list[str]):
    """Keep a raw row unless every field is blank after cleaning.

    Evaluated on the raw cells, text fields first: ``AND`` stops at the
    first non-blank text cell, so for ordinary rows the number and date
    parsers are not run a second time for this filter.  As functions of an array,
    the parsers also stay out of the code generated for typing the cells, which
    would otherwise grow too long for the JVM to compile."""
    blank = F.lit(True)
    for c in text_cols:
        blank = blank & (F.coalesce(strip_ws(c), F.lit("")) == "")
    typed = F.exists(F.array("date_cmd"), lambda cell: parse_order_date(cell).isNotNull())
    typed = typed | F.exists(F.array(*number_cols), lambda cell: parse_french_number(cell).isNotNull())
    return ~(blank & ~typed)


def _with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    lookup = bounded_broadcast(categories.select(F.col("map_key").alias("__prefix"), F.col("value").alias("__category")))
    joined = df.join(lookup, df["product_prefix"] == lookup["__prefix"], "left")
    return joined.withColumn("category", F.coalesce("__category", F.lit("Unknown"))).drop("__prefix", "__category")


def _calendar(df: DataFrame) -> DataFrame:
    return df.select("*", *cal.calendar_columns("date_cmd"))


def stage_sales(raw: DataFrame, categories: DataFrame, regions: DataFrame, check_empty: bool = True) -> DataFrame:
    """Typed sales lines with sale type, party, region, prefix, category and
    calendar fields (columns ``SALES_STAGED_COLUMNS``).  Works on batch and
    streaming input alike; batch input is checked to be non-empty."""
    if not raw.isStreaming:
        if check_empty:
            require_rows(raw, "sales_raw")
        raw = spread(raw)
    return type_sales(filled_sales(raw), categories, regions)


def filled_sales(raw: DataFrame) -> DataFrame:
    """Raw sales cells under their canonical names, without blank rows."""
    src = conform_columns(raw, SALES_COLUMNS)
    src = src.where(_not_blank(["num_cmd", "client", "adresse", "code_produit", "produit"], ["qte", "montant_ht", "taxe", "montant_ttc"]))
    return src.select(*_source_cols(src), *SALES_COLUMNS)


def type_sales(src: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """The rows of ``filled_sales`` as staged lines, one for one; any further
    columns are passed on."""
    others = [c for c in src.columns if c not in SALES_COLUMNS and c not in SOURCE_COLUMNS]
    typed = _prepared(src, "qte").select(
        *SOURCE_COLUMNS,
        *others,
        clean_text("num_cmd").alias("raw_num_cmd"),
        plain_date("date_cmd").alias("date_cmd"),
        clean_text("client").alias("client_raw"),
        clean_text("adresse").alias("address"),
        clean_text("code_produit").alias("product_code"),
        clean_text("produit").alias("product_name"),
        *_typed_numbers("qte"),
    )
    typed = typed.withColumns({"__party": single_spaces("client_raw"), "__place": region_text("address")})
    form, name = legal_form_and_name("__party")
    derived = typed.select(
        "*",
        type_code("raw_num_cmd").alias("typevente_code"),
        order_number("raw_num_cmd").alias("order_number_optional"),
        form.alias("legal_form"),
        name.alias("customer_name"),
        region_name("__place").alias("__region"),
        product_prefix("product_code").alias("product_prefix"),
    )
    lookup = bounded_broadcast(regions.select(F.col("map_key").alias("__rkey"), F.col("value").alias("__canon")))
    keyed = derived.withColumn(
        "__key", F.when(F.col("__region") != "UNKNOWN", region_match_key("__region"))
    )
    canon = keyed.join(lookup, keyed["__key"] == lookup["__rkey"], "left").withColumn(
        "wilaya", F.coalesce("__canon", "__region")
    )
    out = _calendar(_with_category(canon, categories))
    return out.select(*SALES_STAGED_COLUMNS, *others)


def stage_purchases(raw: DataFrame, categories: DataFrame, check_empty: bool = True) -> DataFrame:
    """Typed purchase lines with purchase type, supplier, prefix, category and
    calendar fields (columns ``PURCHASE_STAGED_COLUMNS``); batch or streaming."""
    if raw.isStreaming:
        src = conform_columns(raw, PURCHASE_COLUMNS)
    else:
        if check_empty:
            require_rows(raw, "purchases_raw")
        src = spread(conform_columns(raw, PURCHASE_COLUMNS))
    src = src.where(_not_blank(["num_cmd", "fournisseur", "code_produit", "produit"], ["qty", "montant_ht", "taxe", "montant_ttc"]))
    typed = _prepared(src, "qty").select(
        *_source_cols(src),
        clean_text("num_cmd").alias("raw_num_cmd"),
        plain_date("date_cmd").alias("date_cmd"),
        clean_text("fournisseur").alias("supplier_raw"),
        clean_text("code_produit").alias("product_code"),
        clean_text("produit").alias("product_name"),
        *_typed_numbers("qty"),
    )
    typed = typed.withColumn("__party", single_spaces("supplier_raw"))
    form, name = legal_form_and_name("__party")
    derived = typed.select(
        "*",
        type_code("raw_num_cmd").alias("typeachat_code"),
        order_number("raw_num_cmd").alias("order_number_optional"),
        form.alias("supplier_legal_form"),
        name.alias("supplier_name"),
        product_prefix("product_code").alias("product_prefix"),
    )
    out = _calendar(_with_category(derived, categories))
    return out.select(*PURCHASE_STAGED_COLUMNS)


def unmapped_prefixes(staged_sales: DataFrame, staged_purchases: DataFrame) -> DataFrame:
    """(dataset, product_prefix) of prefixes whose category is ``Unknown``."""

    def one(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where((F.col("category") == "Unknown") & F.col("product_prefix").isNotNull())
            .select(F.lit(name).alias("dataset"), "product_prefix")
            .distinct()
        )

    return one(staged_sales, "sales").unionByName(one(staged_purchases, "purchases"))


# --- purchase validation -----------------------------------------------------

QUARANTINE_FLAGS = ("invalid_date", "invalid_qty", "invalid_amount", "invalid_ttc_equation")
WARNING_FLAGS = ("warn_typeachat_missing", "warn_prefix_missing", "warn_category_unknown")


def ttc_gap(df_cols=("amount_ttc", "amount_ht", "tax_amount")):
    ttc, ht, tax = (F.col(c) for c in df_cols)
    return F.abs(ttc - (ht + tax))


def purchase_flag_columns(tolerance: float = 0.01):
    """Validation flags of a staged purchase line, never null."""
    return {
        "invalid_date": F.col("date_cmd").isNull(),
        "invalid_qty": F.coalesce(F.col("qty").isNull() | (F.col("qty") <= 0), F.lit(True)),
        "invalid_amount": F.col("amount_ht").isNull() | F.col("tax_amount").isNull() | F.col("amount_ttc").isNull(),
        "invalid_ttc_equation": F.coalesce(ttc_gap() > F.lit(tolerance), F.lit(False)),
        "warn_typeachat_missing": F.coalesce(F.col("typeachat_code"), F.lit("")) == "",
        "warn_prefix_missing": F.coalesce(F.col("product_prefix"), F.lit("")) == "",
        "warn_category_unknown": F.coalesce(F.col("category"), F.lit("Unknown")) == "Unknown",
    }


def _invalid(flags: dict) -> object:
    out = F.lit(False)
    for name in QUARANTINE_FLAGS:
        out = out | flags[name]
    return out


def purchases_quarantine(staged_purchases: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Staged purchase lines failing a blocking check, with the four flags."""
    flags = purchase_flag_columns(tolerance)
    flagged = staged_purchases.withColumns({k: flags[k] for k in QUARANTINE_FLAGS})
    return flagged.where(_invalid({k: F.col(k) for k in QUARANTINE_FLAGS}))


def model_purchases(staged_purchases: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Staged purchase lines that pass every blocking check."""
    return staged_purchases.where(~_invalid(purchase_flag_columns(tolerance)))


def purchases_details(staged_purchases: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Staged purchase lines with any check or warning flag set."""
    flags = purchase_flag_columns(tolerance)
    flagged = staged_purchases.withColumns(flags)
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return flagged.where(any_flag)


def empty_staged_purchases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STAGED_PURCHASES_SCHEMA)
