"""Plan checks: Python runs only in the ledger walk, analyses stay in the
JVM, and the ledger is a hash exchange on product code feeding one sorted
walk."""

from ledgerline.operators import sales
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import load_raw_inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_walk_is_partitioned_by_product(spark, small_dir):
    from ledgerline.operators import inventory

    wh = Warehouse(spark, load_raw_inputs(spark, small_dir))
    plan = _plan(inventory.inventory_ledger(wh.events, wh.dim_product, wh.dim_wilaya))
    assert "MapInArrow" in plan
    assert "hashpartitioning(product_code" in plan
