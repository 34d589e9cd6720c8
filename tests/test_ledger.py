import datetime as dt
import math
import random

from pyspark.sql import functions as F

from ledgerline.operators import inventory

D = dt.date


def _lines(spark, rows, kind):
    """rows: (line_id, date, qty, ttc, wilaya) -> numbered staged lines."""
    id_col = "salesline_id" if kind == "SALE" else "purchaseline_id"
    data = [(i, d, "P1", "Prod 1", "Cat A", q, t, w) for i, d, q, t, w in rows]
    schema = f"{id_col} long, date_cmd date, product_code string, product_name string, category string, qty double, amount_ttc double, wilaya string"
    return spark.createDataFrame(data, schema)


def _dims(spark):
    dim_product = spark.createDataFrame([(1, "P1", "Prod 1", "P", "Cat A")], "product_id long, product_code string, product_name string, product_prefix string, category string")
    dim_wilaya = spark.createDataFrame([(1, "Alger")], "wilaya_id long, wilaya_name string")
    return dim_product, dim_wilaya


def _ledger(spark, purchases, sales):
    dim_product, dim_wilaya = _dims(spark)
    events = inventory.inventory_events(_lines(spark, purchases, "PURCHASE"), _lines(spark, sales, "SALE"))
    return inventory.inventory_ledger(events.repartition(3), dim_product, dim_wilaya, 0.01, num_partitions=4)


def test_buy_sell_buy(spark):
    led = _ledger(
        spark,
        purchases=[(1, D(2024, 1, 1), 100.0, 1000.0, None), (2, D(2024, 3, 1), 50.0, 1000.0, None)],
        sales=[(1, D(2024, 2, 1), 20.0, 300.0, "Alger")],
    ).orderBy("event_sequence").collect()
    assert [r["event_type"] for r in led] == ["PURCHASE", "SALE", "PURCHASE"]
    assert [(r["stock_qty_before"], r["stock_qty_after"]) for r in led] == [(0, 100), (100, 80), (80, 130)]
    assert led[1]["cost_of_goods_sold"] == 200.0 and led[1]["valid_for_margin"]
    assert led[1]["gross_margin_value"] == 100.0 and abs(led[1]["gross_margin_pct"] - 1 / 3) < 1e-12
    assert round(led[2]["ppm_unit_cost_after"], 2) == 13.85
    assert led[1]["wilaya_id"] == 1 and led[0]["wilaya_id"] is None
    assert [r["inventory_event_id"] for r in led] == [1, 2, 3]


def test_sale_without_stock_is_rejected(spark):
    led = _ledger(spark, purchases=[], sales=[(1, D(2024, 1, 1), 5.0, 100.0, "Alger")]).collect()
    assert led[0]["error_code"] == "INSUFFICIENT_STOCK"
    assert led[0]["valid_for_margin"] is False
    assert led[0]["sale_revenue"] == 100.0 and led[0]["cost_of_goods_sold"] is None


def test_every_rule_on_one_product_fed_shuffled(spark):
    purchases = [
        (1, D(2024, 1, 2), 10.0, 100.0, None),
        (2, D(2024, 1, 5), 0.0, 50.0, None),
        (3, D(2024, 1, 6), 5.0, 100.0, None),
    ]
    sales = [
        (1, D(2024, 1, 1), 0.005, 1.0, "Alger"),
        (2, D(2024, 1, 2), 4.0, 60.0, "Alger"),
        (3, D(2024, 1, 3), 7.0, 140.0, "Alger"),
        (4, D(2024, 1, 4), 6.0, 0.0, "Alger"),
        (5, D(2024, 1, 7), 1.0, None, "Alger"),
        (6, None, -1.0, 10.0, "Alger"),
    ]
    random.Random(7).shuffle(sales)
    led = _ledger(spark, purchases, sales).orderBy("event_sequence").collect()
    def rnd(x):
        return None if x is None else round(x, 9)

    got = [
        tuple(rnd(r[c]) for c in ("stock_qty_after", "stock_value_after", "ppm_unit_cost_after", "sale_revenue", "cost_of_goods_sold"))
        + (r["error_code"],)
        for r in led
    ]
    expected = [
        (0, 0, None, 1.0, None, "MISSING_PMP"),
        (10, 100, 10, None, None, None),
        (6, 60, 10, 60.0, 40.0, None),
        (6, 60, 10, 140.0, None, "INSUFFICIENT_STOCK"),
        (0, 0, 10, 0.0, 60.0, None),
        (0, 0, 10, None, None, "INVALID_PURCHASE_QTY;INVALID_PURCHASE_UNIT_PRICE"),
        (5, 100, 20, None, None, None),
        (5, 100, 20, None, None, "INVALID_SALE_UNIT_PRICE"),
        (5, 100, 20, None, None, "INVALID_DATE;INVALID_SALE_QTY;INVALID_SALE_UNIT_PRICE"),
    ]
    assert got == expected
    margin_row = led[4]
    assert margin_row["gross_margin_value"] == -60.0 and margin_row["gross_margin_pct"] is None


def _plain_walk(events, tol=0.01):
    """A plain Python walk over one product's ordered events, for comparison."""
    q_on = v_on = 0.0
    c = None
    out = []
    for ev in events:
        q = ev["qty"] or 0.0
        p = ev["amount_ttc"] / q if (q > 0 and ev["amount_ttc"] is not None) else None
        errs = []
        if ev["date"] is None:
            errs.append("INVALID_DATE")
        kind = "PURCHASE" if ev["event_type"] == "PURCHASE" else "SALE"
        if q <= 0:
            errs.append(f"INVALID_{kind}_QTY")
        if p is None:
            errs.append(f"INVALID_{kind}_UNIT_PRICE")
        before = (q_on, v_on, c)
        if not errs:
            val = q * p
            if abs(val - ev["amount_ttc"]) > tol:
                errs.append("PURCHASE_VALUE_MISMATCH" if kind == "PURCHASE" else "REVENUE_MISMATCH")
        if not errs and kind == "PURCHASE":
            q_on, v_on = q_on + q, v_on + q * p
            c = v_on / q_on if q_on > 0 else None
        elif not errs:
            if q > q_on + tol:
                errs.append("INSUFFICIENT_STOCK")
            elif c is None:
                errs.append("MISSING_PMP")
            else:
                q_on, v_on = q_on - q, v_on - q * c
        out.append((before, (q_on, v_on, c), ";".join(errs) or None))
    return out


def test_ledger_matches_a_plain_walk_on_real_extracts(spark, small_dir):
    from ledgerline.plans.warehouse import Warehouse
    from ledgerline.sources.tables import load_raw_inputs

    wh = Warehouse(spark, load_raw_inputs(spark, small_dir))
    led = wh.ledger
    seq = wh.inventory_event_sequence.select("product_code", "event_sequence", "event_type", "date", "qty", "amount_ttc")
    rows = seq.orderBy("product_code", "event_sequence").collect()
    walked = {}
    by_code = {}
    for r in rows:
        by_code.setdefault(r["product_code"], []).append(r)
    for code, evs in by_code.items():
        for ev, res in zip(evs, _plain_walk(evs)):
            walked[(code, ev["event_sequence"])] = res
    got = led.select("product_code", "event_sequence", "stock_qty_before", "stock_value_before", "ppm_unit_cost_before",
                     "stock_qty_after", "stock_value_after", "ppm_unit_cost_after", "error_code").collect()
    assert len(got) == len(walked)

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)

    for r in got:
        before, after, err = walked[(r["product_code"], r["event_sequence"])]
        assert all(same(x, y) for x, y in zip(before, (r["stock_qty_before"], r["stock_value_before"], r["ppm_unit_cost_before"])))
        assert all(same(x, y) for x, y in zip(after, (r["stock_qty_after"], r["stock_value_after"], r["ppm_unit_cost_after"])))
        assert err == r["error_code"]
    ids = [r[0] for r in led.select("inventory_event_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_before_state_is_previous_after_state(spark, small_dir):
    from ledgerline.plans.warehouse import Warehouse
    from ledgerline.sources.tables import load_raw_inputs
    from pyspark.sql import Window

    led = Warehouse(spark, load_raw_inputs(spark, small_dir)).ledger
    w = Window.partitionBy("product_code").orderBy("event_sequence")
    prev = led.withColumn("prev_q", F.lag("stock_qty_after").over(w)).withColumn("prev_v", F.lag("stock_value_after").over(w))
    bad = prev.where("prev_q is not null and (abs(prev_q - stock_qty_before) > 1e-9 or abs(prev_v - stock_value_before) > 1e-6)")
    assert bad.count() == 0


def test_ledger_does_not_depend_on_partitions_or_batch_size(spark):
    """State must carry across Arrow batches and partitions must not matter."""
    rng = random.Random(11)
    purchases, sales = [], []
    for i in range(1, 120):
        d = D(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))
        if rng.random() < 0.4:
            purchases.append((i, d, float(rng.randrange(1, 20)), float(rng.randrange(50, 500)), None))
        else:
            sales.append((i, d if rng.random() > 0.05 else None, float(rng.randrange(0, 8)), float(rng.randrange(10, 300)), "Alger"))
    dim_product, dim_wilaya = _dims(spark)
    events = inventory.inventory_events(_lines(spark, purchases, "PURCHASE"), _lines(spark, sales, "SALE"))
    cols = ["event_sequence", "stock_qty_after", "stock_value_after", "ppm_unit_cost_after", "error_code", "inventory_event_id"]
    base = [tuple(r) for r in inventory.inventory_ledger(events, dim_product, dim_wilaya, num_partitions=1).select(*cols).orderBy("event_sequence").collect()]
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        small = [tuple(r) for r in inventory.inventory_ledger(events.repartition(5), dim_product, dim_wilaya, num_partitions=7)
                 .select(*cols).orderBy("event_sequence").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert small == base
    assert [r[0] for r in base] == list(range(1, len(purchases) + len(sales) + 1))
