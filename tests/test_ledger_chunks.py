"""Long histories costed in chunks against the plain walk over each product."""

import datetime as dt
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import inventory
from ledgerline.operators.ledger_walk import column_values


def _events(spark, seed, bought):
    """Made-up histories: ``bought`` is how much more is purchased than asked for."""
    draw, lines = random.Random(seed), {"PURCHASE": [], "SALE": []}
    for i in range(900):
        product = "HOT.1" if i % 3 else f"P.{i % 40}"
        kind = "PURCHASE" if draw.random() < 0.3 else "SALE"
        qty = float(draw.randrange(0, 12)) * (2.4 * bought if kind == "PURCHASE" else 1) + draw.choice([0, 0, 0.25])
        date = None if draw.random() < 0.02 else dt.date(2024, 1, 1) + dt.timedelta(draw.randrange(40))
        lines[kind].append((i, date, product, "n", "c", qty, qty * draw.randrange(1, 9), "Alger"))
    schema = "line long, date_cmd date, product_code string, product_name string, category string, qty double, amount_ttc double, wilaya string"
    purchases, sales = (spark.createDataFrame(lines[k], schema) for k in ("PURCHASE", "SALE"))
    return inventory.inventory_events(purchases.withColumnRenamed("line", "purchaseline_id"), sales.withColumnRenamed("line", "salesline_id"))


@pytest.mark.parametrize(("bought", "chunk"), [(0.3, 20), (1.0, 35), (3.0, 20)])
def test_chunks_give_the_plain_walk(spark, bought, chunk):
    events = _events(spark, 5, bought).repartition(4).cache()
    products = events.select("product_code").distinct().select(F.xxhash64("product_code").alias("product_id"), "product_code")
    regions = spark.createDataFrame([(1, "Alger")], "wilaya_id long, wilaya_name string")
    whole, parts = (
        inventory.inventory_ledger(events, products, regions, num_partitions=4, chunk_events=size).orderBy("inventory_event_id").collect()
        for size in (10_000, chunk)
    )
    assert len(whole) == len(parts) == 900
    assert sum(r.error_code == "INSUFFICIENT_STOCK" for r in whole) > 10 or bought > 1
    for a, b in zip(whole, parts, strict=True):
        for name, x, y in zip(a.__fields__, a, b, strict=True):
            both = isinstance(x, float) and isinstance(y, float)
            assert (x == pytest.approx(y, rel=1e-9, abs=1e-7)) if both else x == y, (name, a, b)


def test_no_task_reads_more_than_a_chunk(spark):
    events = _events(spark, 6, 1.0)
    long_products = spark.createDataFrame([("HOT.1",)], "product_code string")
    chunked = inventory.with_chunks(events, long_products, 30)
    sizes = chunked.groupBy("product_code", "__chunk").agg(F.count("*").alias("n"), F.min("__init_seq").alias("first")).collect()
    hot = sorted((r["__chunk"], r["n"], r["first"]) for r in sizes if r.product_code == "HOT.1")
    assert len(hot) > 10 and max(n for _, n, _ in hot) < 60
    assert [first for _, _, first in hot] == [sum(n for _, n, _ in hot[:i]) for i in range(len(hot))]


def test_columns_reach_the_walk_as_plain_values():
    batch = pa.table({"code": ["A", None], "bought": [True, False], "qty": [1.5, None], "chunk": [0, 3]}).to_batches()[0]
    code, bought, qty, chunk = (column_values(c) for c in batch.columns)
    assert code == ["A", None] and bought == [True, False] and chunk == [0, 3]
    assert qty[0] == 1.5 and math.isnan(qty[1]) and [type(v) for v in (qty[0], bought[0], chunk[1])] == [float, bool, int]
