"""The ledger and the queries built on it against their DuckDB statements
(a recursive walk), on small extracts and on extracts with odd rows."""

import math
import os

import duckdb
import pytest

from ledgerline.operators import margins, quality
from ledgerline.operators.ledger_sql import SQL_BY_QUERY
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import load_raw_inputs

JOBS = {
    "inventory_ledger": lambda wh: wh.ledger,
    "fact_margin_monthly": lambda wh: wh.fact_margin_monthly,
    "ledger_error_summary": lambda wh: margins.ledger_error_summary(wh.semantic_ledger),
    "qa_inventory_report": lambda wh: quality.qa_inventory_report(wh.ledger),
    "excluded_sales": lambda wh: margins.excluded_sales(wh.semantic_ledger),
    "semantic_margin": lambda wh: wh.semantic_margin,
    "margin_kpis": lambda wh: margins.margin_kpis(wh.semantic_margin, wh.semantic_ledger),
    "margin_by_category": lambda wh: margins.margin_by_category(wh.semantic_margin),
    "margin_by_wilaya": lambda wh: margins.margin_by_wilaya(wh.semantic_margin),
    "margin_product_performance": lambda wh: margins.margin_product_performance(wh.semantic_margin),
    "margin_time_series": lambda wh: margins.margin_time_series(wh.semantic_margin),
    "avg_cost_trend": lambda wh: margins.avg_cost_trend(wh.semantic_ledger),
    "ledger_scope_kpis": lambda wh: margins.ledger_scope_kpis(margins.filter_ledger(wh.semantic_ledger)),
    "latest_inventory_state": lambda wh: margins.latest_inventory_state(wh.semantic_ledger),
}
_CACHE = {}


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
def test_ledger_job_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if base not in _CACHE:
        _CACHE[base] = Warehouse(spark, load_raw_inputs(spark, base))
    con = duckdb.connect()
    for table in ("sales_raw", "purchases_raw", "category_map", "typevente_map", "typeachat_map", "wilaya_map"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    expected = con.execute(SQL_BY_QUERY[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](_CACHE[base]).collect()]
    if name in ("inventory_ledger", "excluded_sales"):
        # identical repeated lines may swap line ids; compare without them
        drop = {"inventory_ledger": (-2, -1), "excluded_sales": ()}[name]
        if drop:
            got = [r[:-2] for r in got]
            expected = [r[:-2] for r in expected]
    assert _same(got, expected)
