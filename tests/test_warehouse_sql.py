"""Warehouse jobs against their DuckDB statements, on small extracts and on
the extracts with nulls, repeated rows and repeated keys."""

import math
import os

import duckdb
import pytest

from ledgerline.operators import purchases, quality, sales
from ledgerline.operators.warehouse_sql import SQL_BY_QUERY
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import load_raw_inputs

JOBS = {
    "stage_sales": lambda wh: wh.staged_sales,
    "stage_purchases": lambda wh: wh.staged_purchases,
    "purchases_quarantine": lambda wh: wh.quarantine,
    "dim_date": lambda wh: wh.dim_date,
    "dim_product": lambda wh: wh.dim_product,
    "dim_customer": lambda wh: wh.dim_customer,
    "dim_supplier": lambda wh: wh.dim_supplier,
    "dim_wilaya": lambda wh: wh.dim_wilaya,
    "dim_typevente": lambda wh: wh.dim_typevente,
    "dim_typeachat": lambda wh: wh.dim_typeachat,
    "fact_salesline": lambda wh: wh.fact_salesline,
    "semantic_sales": lambda wh: wh.semantic_sales,
    "semantic_purchases": lambda wh: wh.semantic_purchases,
}
ANALYSES = {
    "qa_sales_report": lambda wh: quality.qa_sales_report(wh.staged_sales),
    "sales_kpis": lambda wh: sales.sales_kpis(wh.semantic_sales),
    "sales_monthly_trend": lambda wh: sales.sales_monthly_trend(wh.semantic_sales),
    "sales_customer_ranking": lambda wh: sales.sales_customer_ranking(wh.semantic_sales),
    "sales_top_category": lambda wh: sales.sales_top_category(wh.semantic_sales),
    "purchases_kpis": lambda wh: purchases.purchases_kpis(wh.semantic_purchases),
    "purchases_supplier_ranking": lambda wh: purchases.purchases_supplier_ranking(wh.semantic_purchases),
    "purchases_monthly_trend": lambda wh: purchases.purchases_monthly_trend(wh.semantic_purchases),
    "sales_products_since": lambda wh: sales.sales_products_since(wh.semantic_sales),
    "sales_product_ranking": lambda wh: sales.sales_product_ranking(wh.semantic_sales),
    "sales_explore": lambda wh: sales.sales_explore(wh.semantic_sales),
    "aggregate_measure": lambda wh: sales.aggregate_measure(wh.semantic_sales),
    "purchases_top_category": lambda wh: purchases.purchases_top_category(wh.semantic_purchases),
    "purchases_products_in_year": lambda wh: purchases.purchases_products_in_year(wh.semantic_purchases),
}
_CACHE = {}


def _warehouse(spark, base):
    if base not in _CACHE:
        _CACHE[base] = Warehouse(spark, load_raw_inputs(spark, base))
    return _CACHE[base]


def _key(row):
    return tuple((x is None, str(round(x, 2)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    """Row lists equal as multisets; doubles to 1e-9 relative (sums of
    doubles depend on the order of addition)."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(sorted(a, key=_key), sorted(b, key=_key)):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_warehouse_job_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("sales_raw", "purchases_raw", "category_map", "typevente_map", "typeachat_map", "wilaya_map"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    expected = con.execute(SQL_BY_QUERY[name]).fetchall()
    job = {**JOBS, **ANALYSES}[name]
    got = job(_warehouse(spark, base))
    rows = [tuple(r) for r in got.collect()]
    if name in ("fact_salesline", "semantic_sales", "semantic_purchases"):
        # identical repeated lines may swap line ids; compare without the id
        rows, expected = [r[1:] for r in rows], [r[1:] for r in expected]
    assert _same(rows, expected)
