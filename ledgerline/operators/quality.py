"""Data-quality checks, failing-row lists and column profiles.

Each report evaluates all of its checks in one aggregation pass
(``count_if`` per check) and turns the single result row into one row per
check, so a report costs one scan whatever the number of checks.  Flags are
wrapped in ``coalesce(..., false)`` so a null never passes or fails by
accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import parse_french_number, parse_order_date, strip_ws
from ledgerline.operators.conform import SALES_COLUMNS, conform_columns, resolve_column
from ledgerline.operators.mappings import bounded_broadcast
from ledgerline.session import spread
from ledgerline.operators.staging import purchase_flag_columns

REPORT_SCHEMA = "check string, severity string, status string, failed_rows bigint"


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def check_report(df: DataFrame, checks: list[tuple[str, str | None, Column]]) -> DataFrame:
    """One row per (check, severity, condition): failed_rows counts rows where
    the condition holds; status is PASS at zero, else FAIL for ERROR (and for
    checks without severity) and WARN for WARN."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(_flag(cond)).alias(f"__c{i}") for i, (_, _, cond) in enumerate(checks)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("__order"),
                F.lit(name).alias("check"),
                F.lit(sev).cast("string").alias("severity"),
                F.col(f"__c{i}").cast("bigint").alias("failed_rows"),
            )
            for i, (name, sev, _) in enumerate(checks)
        ]
    )
    out = counts.select("__total", F.inline(rows))
    status = (
        F.when(F.col("failed_rows") == 0, F.lit("PASS"))
        .when(F.col("severity") == "WARN", F.lit("WARN"))
        .otherwise(F.lit("FAIL"))
    )
    return out.select("__order", "check", "severity", status.alias("status"), "failed_rows", "__total")


def _gap_exceeds(tolerance: float, ttc="amount_ttc", ht="amount_ht", tax="tax_amount") -> Column:
    return F.abs(F.col(ttc) - (F.col(ht) + F.col(tax))) > F.lit(tolerance)


def qa_sales_report(staged_sales: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """The five checks on staged sales lines."""
    checks = [
        (
            "Numeric parsing for amounts",
            "ERROR",
            F.col("amount_ht").isNull() | F.col("tax_amount").isNull() | F.col("amount_ttc").isNull(),
        ),
        ("qty > 0", "ERROR", F.col("qty").isNull() | (F.col("qty") <= 0)),
        ("date_cmd non-null", "ERROR", F.col("date_cmd").isNull()),
        ("amount_ttc ~= amount_ht + tax_amount", "ERROR", _gap_exceeds(tolerance)),
        ("Missing category mappings", "WARN", F.col("category") == "Unknown"),
    ]
    return check_report(staged_sales, checks).orderBy("__order").drop("__order", "__total")


def qa_purchases_report(
    staged_purchases: DataFrame, tolerance: float = 0.01, missing_required: list[str] | None = None
) -> DataFrame:
    """The eight purchase checks; ``missing_required`` lists absent raw columns."""
    flags = purchase_flag_columns(tolerance)
    missing = bool(missing_required)
    checks = [
        ("Required columns", "ERROR", F.lit(False)),
        ("Date.CMD parseable", "ERROR", flags["invalid_date"]),
        ("QTY > 0", "ERROR", flags["invalid_qty"]),
        ("Numeric amounts", "ERROR", flags["invalid_amount"]),
        ("Montant TTC ~= Montant HT + Taxe", "ERROR", flags["invalid_ttc_equation"]),
        ("TypeAchatCode parse", "WARN", flags["warn_typeachat_missing"]),
        ("ProductPrefix parse", "WARN", flags["warn_prefix_missing"]),
        ("Category mapping coverage", "WARN", flags["warn_category_unknown"]),
    ]
    out = check_report(staged_purchases, checks)
    if missing:
        out = out.withColumn(
            "status", F.when(F.col("check") == "Required columns", F.lit("FAIL")).otherwise(F.col("status"))
        )
    return out.orderBy("__order").drop("__order", "__total")


def _inventory_conditions(tolerance: float) -> dict[str, Column]:
    is_p = F.col("event_type") == "PURCHASE"
    is_s = F.col("event_type") == "SALE"
    return {
        "sale_qty <= stock_qty_before": is_s
        & (F.coalesce(F.col("sale_qty"), F.lit(0.0)) > F.coalesce(F.col("stock_qty_before"), F.lit(0.0)) + tolerance),
        "purchase_qty > 0": is_p & (F.col("purchase_qty").isNull() | (F.col("purchase_qty") <= 0)),
        "sale_qty > 0": is_s & (F.col("sale_qty").isNull() | (F.col("sale_qty") <= 0)),
        "revenue = sale_unit_price * sale_qty": is_s
        & _flag(F.abs(F.col("sale_revenue") - F.col("sale_qty") * F.col("sale_unit_price")) > tolerance),
        "purchase_value = purchase_unit_price * purchase_qty": is_p
        & _flag(F.abs(F.col("purchase_value") - F.col("purchase_qty") * F.col("purchase_unit_price")) > tolerance),
        "Rows excluded from margin calculation": is_s & ~F.coalesce(F.col("valid_for_margin"), F.lit(False)),
    }


def qa_inventory_report(ledger: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Six ledger checks; an empty ledger gives one warning row instead."""
    conds = _inventory_conditions(tolerance)
    severities = {name: "ERROR" for name in conds}
    severities["Rows excluded from margin calculation"] = "WARN"
    checks = [(name, severities[name], cond) for name, cond in conds.items()]
    report = check_report(ledger, checks)
    present = report.where(F.col("__total") > 0).select("__order", "check", "severity", "status", "failed_rows")
    empty = report.where((F.col("__total") == 0) & (F.col("__order") == 0)).select(
        F.lit(-1).alias("__order"),
        F.lit("Inventory events present").alias("check"),
        F.lit("WARN").alias("severity"),
        F.lit("WARN").alias("status"),
        F.lit(0).cast("bigint").alias("failed_rows"),
    )
    return present.unionByName(empty).orderBy("__order").drop("__order")


def qa_inventory_details(ledger: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Ledger rows failing any inventory check or carrying an error code."""
    cond = F.col("error_code").isNotNull()
    for c in _inventory_conditions(tolerance).values():
        cond = cond | _flag(c)
    return ledger.where(cond)


# --- raw sales audit ---------------------------------------------------------

RAW_AUDIT_SCHEMA = "check string, status string, failed_rows bigint"


def _raw_audit_frame(sales_raw: DataFrame, category_map: DataFrame, tolerance: float) -> DataFrame:
    src = spread(conform_columns(sales_raw, SALES_COLUMNS))
    prefix_col = resolve_column(category_map.columns, ["ProductPrefix", "product_prefix"])
    mapped = bounded_broadcast(
        category_map.select(strip_ws(F.col(prefix_col)).alias("__mapped"))
        .where(F.col("__mapped").isNotNull())
        .distinct()
    )
    parsed = src.select(
        "*",
        parse_order_date("date_cmd", day_first=False).alias("__date"),
        parse_french_number("qte").alias("__qty"),
        F.abs(
            parse_french_number("montant_ttc")
            - (parse_french_number("montant_ht") + parse_french_number("taxe"))
        ).alias("calc_gap"),
        strip_ws(F.substring_index(F.col("code_produit"), ".", 1)).alias("product_prefix"),
    )
    joined = parsed.join(mapped, parsed["product_prefix"] == mapped["__mapped"], "left")
    return joined.withColumns(
        {
            "__bad_ttc": _flag(F.col("calc_gap") > tolerance),
            "__bad_date": F.col("__date").isNull(),
            "__bad_qty": F.col("__qty").isNull() | (F.col("__qty") <= 0),
            "__bad_prefix": F.col("code_produit").isNull() | F.col("__mapped").isNull(),
        }
    )


def raw_sales_audit(sales_raw: DataFrame, category_map: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Four checks on raw, unstaged sales rows (blank and repeated rows count)."""
    frame = _raw_audit_frame(sales_raw, category_map, tolerance)
    checks = [
        ("MontantTTC ~= MontantHT + Taxe", None, F.col("__bad_ttc")),
        ("No null dates", None, F.col("__bad_date")),
        ("Positive quantities", None, F.col("__bad_qty")),
        ("Category mapping coverage by ProductPrefix", None, F.col("__bad_prefix")),
    ]
    return check_report(frame, checks).orderBy("__order").select("check", "status", "failed_rows")


def qa_raw_sales_details(sales_raw: DataFrame, category_map: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Raw sales rows failing any raw audit check, with prefix and TTC gap."""
    frame = _raw_audit_frame(sales_raw, category_map, tolerance)
    failing = frame.where(F.col("__bad_ttc") | F.col("__bad_date") | F.col("__bad_qty") | F.col("__bad_prefix"))
    return failing.select(
        "source_file", "source_row", "num_cmd", "date_cmd", "code_produit", "qte", "montant_ht", "taxe",
        "montant_ttc", "product_prefix", "calc_gap",
    )


# --- column profiles -----------------------------------------------------------

PROFILE_SCHEMA = "dataset string, column string, dtype string, null_count bigint, null_rate_pct double, unique_count bigint"


def _null_counts(df: DataFrame, dataset: str) -> DataFrame:
    """(dataset, column, dtype, null_count, null_rate_pct) in one pass."""
    total = F.count(F.lit(1))
    aggs = [total.alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                (F.col("__rows") - F.col(f"__nn{i}")).cast("bigint").alias("null_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    out = counts.select("__rows", F.inline(rows))
    pct = F.when(
        F.col("__rows") > 0,
        F.round((F.col("null_count").cast("decimal(38,10)") * 100) / F.col("__rows"), 2).cast("double"),
    ).otherwise(F.lit(0.0))
    return out.select(F.lit(dataset).alias("dataset"), "column", "dtype", "null_count", pct.alias("null_rate_pct"))


def _as_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into (column, value as text), dropping nulls."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
        ).alias("__p")
    ).select("__p.column", "__p.value")
    return pairs.where(F.col("value").isNotNull())


def exact_distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, unique_count): distinct (column, value) pairs first – a
    partial aggregation that collapses repeated values before the shuffle –
    then one count per column."""
    distinct_pairs = _as_pairs(df, columns).distinct()
    return distinct_pairs.groupBy("column").agg(F.count(F.lit(1)).cast("bigint").alias("unique_count"))


def profile_columns(df: DataFrame, dataset: str) -> DataFrame:
    """Per column: Spark type name, null count, null percentage (2 places,
    half up; 0 for an empty table) and exact distinct non-null count."""
    nulls = _null_counts(df, dataset)
    uniques = exact_distinct_counts(df, df.columns)
    return nulls.join(uniques, "column", "left").select(
        "dataset", "column", "dtype", "null_count", "null_rate_pct",
        F.coalesce("unique_count", F.lit(0)).cast("bigint").alias("unique_count"),
    )


SKETCH_BITS = 14


def profile_columns_approx(df: DataFrame, dataset: str) -> DataFrame:
    """As :func:`profile_columns`, with distinct counts from theta sketches:
    exact up to 2**``SKETCH_BITS`` values, within about one percent beyond.

    Values are unpivoted to (column, value) and sketched per column, so each
    task keeps one small sketch per column and merges them map-side.  Hashes go
    in rather than values, as sketches pass over empty text."""
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64("value"), SKETCH_BITS))
    uniques = _as_pairs(df, df.columns).groupBy("column").agg(sketch.alias("unique_count"))
    nulls = _null_counts(df, dataset)
    return nulls.join(uniques, "column", "left").select(
        "dataset", "column", "dtype", "null_count", "null_rate_pct",
        F.coalesce("unique_count", F.lit(0)).cast("bigint").alias("unique_count"),
    )
