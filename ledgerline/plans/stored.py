"""The stored warehouse: opened as an earlier session left it, built only if need be."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import semantic
from ledgerline.plans.outputs import build_warehouse, warehouse_root
from ledgerline.sources.snapshots import SnapshotStore

REQUIRED = ("fact_salesline", "fact_purchaseline", "fact_inventory_events", "fact_margin_monthly", "dim_date", "dim_product")


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, tuple[DataFrame, int]] | None:
    """Tables and row counts of the latest finished build, or None if there is
    none or a required table cannot be read with as many rows as were written."""
    store = SnapshotStore(spark, warehouse_dir)
    run = store.latest_run()
    if run is None:
        return None
    found = {}
    for name, written in sorted(tuple(row) for row in store.counts(run).collect()):
        if name.startswith("reports/"):
            continue
        try:
            table = spark.read.parquet(store.path(run, name))
            count = table.count()
        except (PySparkException, Py4JJavaError):  # missing or damaged files
            count = None
        if count == written:
            found[name] = table, count
    return found if all(name in found for name in REQUIRED) else None


def open_tables(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> tuple[dict[str, tuple[DataFrame, int]], bool]:
    """The stored tables with their row counts, and whether they had to be built.
    The two views of the ledger are registered over them."""
    root = warehouse_dir or warehouse_root(spark, base_dir)
    tables = read_warehouse(spark, root)
    rebuilt = tables is None
    if tables is None:
        build_warehouse(spark, base_dir, root, drop_invalid_purchase_rows=True)
        tables = read_warehouse(spark, root)
        if tables is None:
            raise RuntimeError(f"the warehouse built under {root} cannot be read back")
    ledger = tables["fact_inventory_events"][0]
    semantic.view_margin_salesline(ledger).createOrReplaceTempView("view_margin_salesline")
    semantic.view_inventory_ledger(ledger).createOrReplaceTempView("view_inventory_ledger")
    return tables, rebuilt


def open_warehouse(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Open the stored warehouse and list its tables with their row counts.

    A usable finished build is served as stored, even if the extracts have changed
    since; an unfinished one never is."""
    tables, rebuilt = open_tables(spark, base_dir, warehouse_dir)
    rows = [(name, count, rebuilt) for name, (_, count) in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, rebuilt boolean")
