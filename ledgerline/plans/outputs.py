"""Jobs that write: the full warehouse build, quality outputs, CSV exports,
the margin audit and the report-model refresh.

Outputs are versioned with :class:`SnapshotStore`: each run writes fresh
folders and commits at the end, so an interrupted run never leaves a
half-written table behind and nothing is overwritten in place.  Without an
explicit output folder, jobs write under the session's warehouse folder
(``spark.sql.warehouse.dir``), where later sessions find and replace them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import margins as mg
from ledgerline.operators import report_model as rm
from ledgerline.operators import quality, semantic, staging
from ledgerline.operators.facets import filter_facets as facets_of
from ledgerline.plans.report import report_model_for
from ledgerline.plans.warehouse import DEFAULT_TOLERANCE, Warehouse, warehouse_for
from ledgerline.sources.snapshots import SnapshotStore, new_run_id
from ledgerline.sources.tables import load_raw_inputs

PARTITIONED_BY_YEAR = ("fact_inventory_events", "fact_margin_monthly")


def default_root(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerline/{name}"


def warehouse_root(spark: SparkSession, base_dir: str) -> str:
    """Where the warehouse of a folder of raw tables is kept unless told otherwise."""
    name = base_dir.rstrip("/").rsplit("/", 1)[-1]
    return default_root(spark, f"warehouse/{name}-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}")


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` to a new folder and return its row count (read back)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


# Null and empty text stay apart, quotes are doubled, and fields may span lines.
CSV_OPTIONS = {
    "header": True, "encoding": "UTF-8", "nullValue": "\\N", "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> int:
    """UTF-8 CSV with a header row, in a new folder; returns the row count."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema).count()


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


# --- quality outputs -----------------------------------------------------------------

def quality_outputs(wh: Warehouse) -> dict[str, DataFrame]:
    """Every check report, failing-row list, profile and the quarantine."""
    t = wh.tolerance
    return {
        "qa_report": quality.qa_sales_report(wh.staged_sales, t),
        "purchases_qa_report": quality.qa_purchases_report(wh.staged_purchases, t),
        "purchases_qa_details": staging.purchases_details(wh.staged_purchases, t),
        "purchases_quarantine": wh.quarantine,
        "inventory_qa_report": quality.qa_inventory_report(wh.ledger, t),
        "inventory_qa_details": quality.qa_inventory_details(wh.ledger, t),
        "profile": quality.profile_columns(wh.staged_sales, "sales"),
        "purchases_profile": quality.profile_columns(wh.staged_purchases, "purchases"),
    }


def write_quality_outputs_to(wh: Warehouse, store: SnapshotStore, run_id: str) -> dict[str, int]:
    counts = {}
    for name, df in quality_outputs(wh).items():
        if name == "purchases_quarantine" and df.limit(1).count() == 0:
            continue
        counts[name] = write_csv(df, store.path(run_id, f"reports/{name}"))
    return counts


def write_quality_outputs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every quality output as CSV (the quarantine only when it has
    rows) and return (output, row_count)."""
    wh = warehouse_for(spark, base_dir)
    store = SnapshotStore(spark, out_dir or default_root(spark, "quality"))
    run_id = new_run_id()
    counts = write_quality_outputs_to(wh, store, run_id)
    store.commit(run_id, counts)
    return spark.createDataFrame(list(counts.items()), "output string, row_count bigint")


def raw_sales_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit raw sales rows; writes the report and the failing rows as CSV and
    returns the report."""
    raw = warehouse_for(spark, base_dir).raw
    audit = {
        "raw_sales_report": quality.raw_sales_audit(raw.sales, raw.category_map),
        "raw_sales_details": quality.qa_raw_sales_details(raw.sales, raw.category_map),
    }
    store, run_id = SnapshotStore(spark, out_dir or default_root(spark, "raw_sales_audit")), new_run_id()
    store.commit(run_id, {name: write_csv(df, store.path(run_id, name)) for name, df in audit.items()})
    return read_csv(spark, store.path(run_id, "raw_sales_report"), audit["raw_sales_report"].schema)


# --- warehouse build --------------------------------------------------------------------

def stored_lines(spark: SparkSession, lines_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged sales and purchases of the latest finished repair under ``lines_dir``."""
    store = SnapshotStore(spark, lines_dir)
    run_id = store.latest_run()
    if run_id is None:
        raise FileNotFoundError(f"No finished repair of lines under {lines_dir}")
    sales, purchases = (spark.read.parquet(store.path(run_id, name)) for name in ("staged_sales", "staged_purchases"))
    return sales.select(*staging.SALES_STAGED_COLUMNS), purchases.select(*staging.PURCHASE_STAGED_COLUMNS)


def build_warehouse(
    spark: SparkSession,
    base_dir: str,
    warehouse_dir: str | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
    drop_invalid_purchase_rows: bool = True,
    lines_dir: str | None = None,
) -> DataFrame:
    """Full refresh: stage, validate, model, cost the inventory, compute
    margins, check and write every table.  Returns (table_name, row_count).

    With ``drop_invalid_purchase_rows=False`` and any invalid purchase line
    the build fails before writing anything.  The ledger and the monthly
    margin are partitioned by year.  With ``lines_dir``, the repaired lines
    stored there take the place of the staged ones.
    """
    if lines_dir is None:
        wh = warehouse_for(spark, base_dir, tolerance, drop_invalid_purchase_rows, fresh=True)
    else:
        staged = stored_lines(spark, lines_dir)
        wh = Warehouse(spark, load_raw_inputs(spark, base_dir), tolerance, drop_invalid_purchase_rows, staged=staged)
    wh.check_purchases()
    store = SnapshotStore(spark, warehouse_dir or warehouse_root(spark, base_dir))
    run_id = new_run_id()
    counts: dict[str, int] = {}
    for name, df in wh.tables().items():
        partition = ("year",) if name in PARTITIONED_BY_YEAR else ()
        counts[name] = write_parquet(df, store.path(run_id, name), partition)
    report_counts = write_quality_outputs_to(wh, store, run_id)
    store.commit(run_id, {**counts, **{f"reports/{k}": v for k, v in report_counts.items()}})
    stored_ledger = spark.read.parquet(store.path(run_id, "fact_inventory_events"))
    semantic.view_margin_salesline(stored_ledger).createOrReplaceTempView("view_margin_salesline")
    semantic.view_inventory_ledger(stored_ledger).createOrReplaceTempView("view_inventory_ledger")
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


# --- exports -------------------------------------------------------------------------

def _export(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    store = SnapshotStore(spark, out_dir or default_root(spark, f"exports/{name}"))
    run_id = new_run_id()
    path = store.path(run_id, name)
    n = write_csv(df, path)
    store.commit(run_id, {name: n})
    return read_csv(spark, path, df.schema)


def export_margin_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None, **filters) -> DataFrame:
    """Export analysis margins (optionally filtered) as CSV; returns the rows
    read back from the written folder."""
    rows = mg.filter_margins(warehouse_for(spark, base_dir).semantic_margin, **filters)
    return _export(spark, rows, out_dir, "export_fact_margin_monthly")


def export_ledger_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None, **filters) -> DataFrame:
    """Export analysis ledger rows (optionally filtered) as CSV; returns the
    rows read back from the written folder."""
    rows = mg.filter_ledger(warehouse_for(spark, base_dir).semantic_ledger, **filters)
    return _export(spark, rows, out_dir, "export_inventory_ledger")


# --- composed reviews ----------------------------------------------------------------

def margin_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None, **filters) -> DataFrame:
    """Rebuild, then review margins and the ledger under one filter set:
    headline KPIs, rejected sales, cost trend, latest stock and both CSV
    exports.  Returns one row per review item with its figure."""
    wh = warehouse_for(spark, base_dir, fresh=True)
    margins = mg.filter_margins(wh.semantic_margin, **filters)
    ledger = mg.filter_margins(wh.semantic_ledger, **filters)
    kpis = mg.margin_kpis(margins, ledger)
    root = out_dir or default_root(spark, "margin_audit")
    exported_margin = _export(spark, margins, f"{root}/margin", "export_fact_margin_monthly")
    exported_ledger = _export(spark, ledger, f"{root}/ledger", "export_inventory_ledger")
    items = kpis.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                    for c in kpis.columns
                ]
            )
        )
    )
    counts = [
        ("rejected_sales_rows", mg.excluded_sales(ledger)),
        ("cost_trend_months", mg.avg_cost_trend(ledger)),
        ("latest_stock_products", mg.latest_inventory_state(ledger)),
        ("exported_margin_rows", exported_margin),
        ("exported_ledger_rows", exported_ledger),
    ]
    for item, df in counts:
        items = items.unionByName(df.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit(item).alias("item"), "value"))
    return items


def report_model_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report model's staged fact, calendar, dimensions and
    measures; returns (table_name, row_count)."""
    m = report_model_for(spark, base_dir, fresh=True)
    store = SnapshotStore(spark, out_dir or default_root(spark, "report_model"))
    run_id = new_run_id()
    tables = dict(m.tables())
    tables["measures"] = rm.report_measures(m.fact, m.typevente)
    tables["hierarchy"] = rm.report_hierarchy(m.fact)
    tables["revenue_yoy"] = rm.revenue_yoy(m.fact, m.calendar)
    tables["dense_ranks"] = rm.revenue_dense_rank(m.fact, m.products, m.customers, m.regions)
    counts = {name: write_parquet(df, store.path(run_id, name)) for name, df in tables.items()}
    store.commit(run_id, counts)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def filter_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = warehouse_for(spark, base_dir)
    return facets_of(wh.semantic_sales, wh.semantic_purchases, wh.semantic_margin)
