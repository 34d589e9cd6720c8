"""Reviews of prices, order gaps, customer names and demand, against plain loops."""

import datetime as dt
import itertools
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import demand, line_review, quality
from ledgerline.operators.staging import STAGED_PURCHASES_SCHEMA, STAGED_SALES_SCHEMA
from ledgerline.plans import outputs
from ledgerline.plans.warehouse import warehouse_for

D = dt.date


def _staged(spark, schema, rows):
    """Staged lines from dicts; fields that a row doesn't name are null."""
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


def test_unusual_prices_follow_the_exact_median(spark):
    draw = random.Random(5)
    rows = [{"source_row": i, "product_code": draw.choice(["A", "A", "A", "a", "B", ""]), "qty": draw.choice([1.0, 2.0, 0.0, None]), "amount_ht": draw.choice([1.0, 8.0, 10.0, 11.0, 90.0, -5.0, None])} for i in range(400)]
    sales, purchases = rows[:300] + rows[:20], rows[300:]
    expected = []
    for side, lines in (("SALE", sales), ("PURCHASE", purchases)):
        lines = [r for r in lines if r["product_code"] and (r["qty"] or 0) > 0 and (r["amount_ht"] or 0) > 0]
        for code in {r["product_code"] for r in lines}:
            prices = [r["amount_ht"] / r["qty"] for r in lines if r["product_code"] == code]
            usual = statistics.median(prices)
            expected += [(side, r["source_row"], usual, len(prices)) for r in lines if r["product_code"] == code and not usual / 3 <= r["amount_ht"] / r["qty"] <= usual * 3]
    got = line_review.unusual_prices(_staged(spark, STAGED_SALES_SCHEMA, sales), _staged(spark, STAGED_PURCHASES_SCHEMA, purchases))
    assert expected and sorted(tuple(r) for r in got.select("side", "source_row", "usual_price", "product_lines").collect()) == sorted(expected)


def test_gaps_are_filled_only_where_the_order_agrees(spark):
    def line(row, ref, date, client, wilaya, amounts):
        return {"source_row": row, "raw_num_cmd": ref, "order_number_optional": ref.partition("/")[2] or None, "date_cmd": date, "client_raw": client,
                "legal_form": "UNKNOWN", "customer_name": client or "UNKNOWN", "wilaya": wilaya, **dict(zip(line_review.AMOUNTS, amounts))}

    full = (100.0, 19.0, 119.0)
    lines = _staged(spark, STAGED_SALES_SCHEMA, [
        line(1, "S/1", D(2024, 5, 3), "SARL Nord", "Oran", full),
        line(2, "s/1", None, "", "UNKNOWN", (None, 19.0, 119.0)),
        line(3, "S/2", D(2024, 5, 3), "Est", "Oran", (100.0, None, None)),
        line(4, "S/2", D(2024, 5, 4), "est", "UNKNOWN", (100.0, None, 119.0)),
        line(5, "S/2", None, "", "UNKNOWN", (100.0, 19.0, None)),
        line(6, "S", D(2024, 5, 3), "Sud", "Oran", full),
        line(7, "S", None, "", "UNKNOWN", (1.0, 1.0, 9.0)),
    ])
    got = {r.source_row: r for r in line_review.repair_staged(lines, "client_raw", "legal_form", "customer_name").collect()}
    assert len(got) == 7
    assert (got[2].date_cmd, got[2].client_raw, got[2].legal_form, got[2].customer_name, got[2].wilaya, got[2].year_month, got[2].amount_ht) == (D(2024, 5, 3), "SARL Nord", "SARL", "Nord", "Oran", "2024-05", 100.0)
    assert (got[5].date_cmd, got[5].client_raw, got[5].customer_name, got[5].wilaya, got[5].amount_ttc) == (None, "", "UNKNOWN", "Oran", 119.0)
    assert (got[3].tax_amount, got[3].amount_ttc, got[4].tax_amount, got[7].amount_ttc) == (None, None, 19.0, 9.0)
    flags = {row: "".join(str(int(r[f])) for f in line_review.REPAIR_FLAGS) for row, r in got.items()}
    assert flags == {1: "0000", 2: "1111", 3: "0000", 4: "0011", 5: "0011", 6: "0000", 7: "0000"}


def _changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_bought_together_counts_orders(spark):
    rows = [("S", "1", "A"), ("S", "1", "B"), ("S", "1", "B"), ("S", "2", "A"), ("S", "2", "B"), ("R", "2", "A"), ("S", "3", "C"), ("S", None, "A"), ("S", None, "C")]
    got = demand.bought_together(spark.createDataFrame(rows, "typevente_code string, order_number_optional string, product_code string")).collect()
    assert [tuple(r) for r in got] == [("A", "B", 2, 3, 2, pytest.approx(2 / 3), 1.0, pytest.approx(4 / 3))]


def _plan(spark, quantities, months):
    """quantities: product -> demand by month; every month is in the calendar."""
    names = [f"{2020 + m // 12}-{m % 12 + 1:02d}" for m in range(months)]
    events = [(p, "SALE", names[m], float(q), m, 7.0 + m) for p, series in quantities.items() for m, q in enumerate(series)]
    events += [("U", "SALE", None, 5.0, 1, 0.0), ("", "SALE", names[0], 5.0, 1, 0.0), ("N", "PURCHASE", names[0], 0.0, 1, 5.0)]
    ledger = spark.createDataFrame(events, "product_code string, event_type string, year_month string, sale_qty double, event_sequence long, stock_qty_after double")
    return {r.product_code: r for r in demand.purchase_plan(ledger, spark.createDataFrame([(n,) for n in names], "year_month string")).collect()}


def test_purchase_plan(spark):
    steady, step = [10] * 24, [10] * 12 + [40] * 12
    got = _plan(spark, {"steady": steady, "step": step, "gone": [3] + [0] * 23}, 24)
    assert set(got) == {"steady", "step", "gone"}
    assert tuple(got["steady"])[1:] == (30.0, 30.0, 0.0, 30.0, 30.0)
    assert (got["step"].forecast_qty, got["step"].order_qty) == (120.0, 90.0)  # the later level counts
    assert tuple(got["gone"])[1:] == (0.0, 30.0, 0.0, 0.0, 0.0)
    moved = _plan(spark, {"steady": steady[:-3] + [500, 0, 7]}, 24)["steady"]
    assert (moved.backtest_qty, moved.actual_qty) == (30.0, 507.0)


@pytest.mark.parametrize("months", [1, 2, 3, 4, 7])
def test_purchase_plan_with_a_short_calendar(spark, months):
    got = _plan(spark, {"P": [4] * months}, months)["P"]
    assert (got.forecast_qty, got.backtest_qty, got.actual_qty) == (12.0, 12.0 if months > 3 else 0.0, 4.0 * min(months, 3))


def test_forecasts_beat_the_year_before(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    wh = warehouse_for(spark, base)
    months = [r[0] for r in wh.dim_date.select("year_month").distinct().orderBy("year_month").collect()]
    asked = wh.ledger.where((F.col("event_type") == "SALE") & (F.col("sale_qty") > 0) & F.col("year_month").isin(months[-15:-12]))
    year_before = asked.groupBy("product_code").agg(F.sum("sale_qty").alias("naive"))
    both = demand.purchase_plan(wh.ledger, wh.dim_date).join(year_before, "product_code", "left")
    ours, naive = both.agg(F.sum(F.abs(F.col("backtest_qty") - F.col("actual_qty"))), F.sum(F.abs(F.coalesce("naive", F.lit(0.0)) - F.col("actual_qty")))).first()
    assert ours < naive


def test_raw_audit_stores_its_report_and_failing_rows(spark, small_dir, tmp_path):
    report = {r.check: r for r in outputs.raw_sales_audit(spark, small_dir, str(tmp_path)).collect()}
    assert len(report) == 4 and all((r.status == "PASS") == (r.failed_rows == 0) for r in report.values())
    (run,) = (tmp_path / "runs").iterdir()
    raw = warehouse_for(spark, small_dir).raw
    failing = quality.qa_raw_sales_details(raw.sales, raw.category_map)
    stored = outputs.read_csv(spark, str(run / "raw_sales_details"), failing.schema)
    assert stored.count() == failing.count() >= max(r.failed_rows for r in report.values()) > 0
