"""A stored warehouse is opened by later sessions and rebuilt only when it must be."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import margins
from ledgerline.plans import stored


def test_undated_state_is_the_earliest(spark):
    schema = "product_name string, date date, event_sequence long, product_id long, category string, stock_qty_after double, stock_value_after double, ppm_unit_cost_after double, error_code string"
    rows = [("a", None, 9, 1, "undated"), ("a", "2024-01-02", 2, 1, "last"), ("a", "2024-01-02", 1, 1, "first"), ("b", None, 1, None, "no id"), ("b", None, 1, 4, "id")]
    df = spark.createDataFrame([(n, None, s, p, c, 1.0, 1.0, 1.0, d) for n, d, s, p, c in rows], schema)
    df = df.withColumn("date", F.col("error_code").cast("date"))
    assert {r.product_name: r.category for r in margins.latest_inventory_state(df).collect()} == {"a": "last", "b": "id"}
