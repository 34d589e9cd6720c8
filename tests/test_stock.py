"""Suppliers, month ends and opening stock on hand-written histories and against plain loops."""

import datetime as dt
import random

import pytest

from ledgerline.operators import inventory, stock

D = dt.date


def _ledger(spark, rows):
    """rows: (product, date, kind, qty, unit price); line ids follow the order given."""
    schema = "{} long, date_cmd date, product_code string, product_name string, category string, qty double, amount_ttc double, wilaya string"
    lines = {k: [(i, d, p, "n", "c", q, q * u, "w") for i, (p, d, kind, q, u) in enumerate(rows) if kind == k] for k in ("buy", "sell")}
    events = inventory.inventory_events(
        spark.createDataFrame(lines["buy"], schema.format("purchaseline_id")), spark.createDataFrame(lines["sell"], schema.format("salesline_id"))
    )
    products = spark.createDataFrame([(i, p) for i, p in enumerate(sorted({r[0] for r in rows} - {""}), 1)], "product_id long, product_code string")
    return inventory.inventory_ledger(events, products, spark.createDataFrame([(1, "w")], "wilaya_id long, wilaya_name string")).cache()


def _purchases(spark, suppliers):
    fact = spark.createDataFrame([(i, ord(s)) for i, s in suppliers.items()], "purchaseline_id long, supplier_id long")
    return fact, spark.createDataFrame([(ord(s), s, "SARL") for s in set(suppliers.values())], "supplier_id long, supplier_name string, supplier_legal_form string")


def test_sales_take_the_oldest_goods(spark):
    rows = [("P", D(2024, 1, 1), "buy", 10.0, 5.0), ("P", D(2024, 1, 2), "buy", 10.0, 6.0), ("P", D(2024, 1, 3), "sell", 12.0, 9.0)]
    got = stock.supplier_margin(_ledger(spark, rows), *_purchases(spark, {0: "A", 1: "B"})).orderBy("supplier_name").collect()
    assert [tuple(r)[:1] + tuple(r)[2:8] for r in got] == [("A", 10, 10, 0, 90, 50, 40), ("B", 10, 2, 8, 18, 12, 6)]
    assert got[0].margin_pct == pytest.approx(40 / 90)


@pytest.mark.parametrize("part", [7, 100_000])
def test_long_histories_are_matched_in_parts(spark, part):
    draw = random.Random(2)
    rows = [(draw.choice(["H", "H", "", "Q"]), D(2024, 1, 1) + dt.timedelta(i // 5), draw.choice(["buy", "sell"]), draw.randrange(1, 30) / 4, draw.randrange(1, 9)) for i in range(300)]
    ledger = _ledger(spark, rows)
    suppliers = {i: draw.choice("ABC") for i, r in enumerate(rows) if r[2] == "buy"}
    expected, queues = {s: [0.0, 0.0, 0.0, 0.0] for s in "ABC"}, {}
    for r in sorted(ledger.collect(), key=lambda r: r.event_sequence):
        queue = queues.setdefault(r.product_code, [])
        if r.event_type == "PURCHASE":
            supplier = suppliers[r.purchaseline_id_optional]
            queue.append([r.purchase_qty, r.purchase_unit_price, supplier])
            expected[supplier][0] += r.purchase_qty
        elif r.valid_for_margin:
            left = r.sale_qty
            while left > 1e-9 and queue:
                taken = min(left, queue[0][0])
                sums = expected[queue[0][2]]
                sums[1], sums[2], sums[3] = sums[1] + taken, sums[2] + taken * r.sale_unit_price, sums[3] + taken * queue[0][1]
                left, queue[0][0] = left - taken, queue[0][0] - taken
                if queue[0][0] <= 1e-9:
                    queue.pop(0)
    got = stock.supplier_margin(ledger, *_purchases(spark, suppliers), part_events=part).collect()
    assert {r.supplier_name: [r.purchased_qty, r.sold_qty, r.revenue, r.cost] for r in got} == {s: pytest.approx(v) for s, v in expected.items()}

    opening = {r.product_code: r for r in stock.opening_stock(ledger, part).collect()}
    for product in ("H", "", "Q"):
        level, lowest, short = 0.0, 0.0, None
        for r in sorted((r for r in ledger.collect() if r.product_code == product), key=lambda r: r.event_sequence):
            level += r.purchase_qty - r.sale_qty
            if level < lowest:
                lowest, short = level, r.date
        assert (opening[product].opening_qty, opening[product].short_date) == (pytest.approx(-lowest), short)


def test_months_without_events_repeat_the_last(spark):
    rows = [("P", D(2024, 1, 5), "buy", 10.0, 100.0), ("P", D(2024, 3, 5), "sell", 4.0, 150.0), ("P", None, "sell", 1.0, 1.0), ("", D(2024, 3, 1), "sell", 1.0, 5.0)]
    dates = spark.createDataFrame([(2024, m, f"2024-{m:02d}") for m in (1, 2, 3, 3)], "year long, month_no long, year_month string")
    got = stock.month_end_stock(_ledger(spark, rows), dates).orderBy("product_code", "year_month").collect()
    assert [(r.product_code, r.year_month, r.stock_value) for r in got] == [("", "2024-03", 0), ("P", "2024-01", 1000), ("P", "2024-02", 1000), ("P", "2024-03", 600)]


def test_opening_stock_and_reconciliation(spark):
    rows = [("P", D(2024, 1, 1), "sell", 2.0, 1.0), ("P", D(2024, 1, 2), "buy", 10.0, 3.0), ("P", D(2024, 1, 3), "sell", 11.0, 1.0), ("P", D(2024, 1, 4), "buy", 5.0, 6.0)]
    ledger = _ledger(spark, rows)
    assert tuple(stock.opening_stock(ledger).first()) == ("P", 1, 3.0, D(2024, 1, 3), 2, 13.0)
    assert tuple(stock.ledger_reconciliation(ledger).first()) == ("P", 1, 60.0, 0.0, 60.0, 60.0, 0.0)


def test_restatement_keeps_months_of_either_state(spark):
    schema = "product_code string, year_month string, revenue double, cogs double"
    then = spark.createDataFrame([("A", "2024-01", 10.0, 4.0), ("A", "2024-02", 5.0, 1.0)], schema)
    now = spark.createDataFrame([("A", "2024-01", 12.0, 5.0), ("B", "2024-03", 7.0, 2.0), ("B", "2025-01", 7.0, 2.0)], schema)
    got = sorted(tuple(r) for r in stock.margin_restatement(then, now, "2025-01").collect())
    assert got == [("A", "2024-01", 10, 4, 6, 12, 5, 7, 1), ("A", "2024-02", 5, 1, 4, 0, 0, 0, -4), ("B", "2024-03", 0, 0, 0, 7, 2, 5, 5)]
