"""The report-model jobs and the raw audit against their DuckDB statements."""

import datetime as dt
import math
import os

import duckdb
import pytest

from ledgerline.operators import quality
from ledgerline.operators.report_model_sql import SQL_BY_QUERY
from ledgerline.plans import report

SPARK_JOBS = {
    "stage_sales_natural": report.stage_sales_natural,
    "dim_calendar": report.dim_calendar,
    "dim_product_natural": report.dim_product_natural,
    "dim_customer_natural": report.dim_customer_natural,
    "dim_typevente_natural": report.dim_typevente_natural,
    "dim_wilaya_union": report.dim_wilaya_union,
    "report_region_category_matrix": report.report_region_category_matrix,
    "category_rank_by_month": report.category_rank_by_month,
    "report_hierarchy": report.report_hierarchy,
    "revenue_ytd": report.revenue_ytd,
    "revenue_last_year": report.revenue_last_year,
    "revenue_yoy": report.revenue_yoy,
    "report_measures": report.report_measures,
    "revenue_dense_rank": report.revenue_dense_rank,
    "raw_sales_audit": lambda spark, base: quality.raw_sales_audit(spark.read.parquet(f"{base}/sales_raw.parquet"), spark.read.parquet(f"{base}/category_map.parquet")),
}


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
def test_job_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("sales_raw", "category_map", "typevente_map", "wilaya_map"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    expected = con.execute(SQL_BY_QUERY[name]).fetchall()
    got = SPARK_JOBS[name](spark, base).collect()
    assert _same([tuple(r) for r in got], expected)
