import datetime as dt

from ledgerline.operators import inventory


def test_monthly_average_cost_carries_over_months_without_purchases(spark):
    dim_product = spark.createDataFrame([(1, "P1", "Prod 1", "P", "Cat")], "product_id long, product_code string, product_name string, product_prefix string, category string")
    sales = spark.createDataFrame([("P1",)], "product_code string")
    dim_date = spark.createDataFrame(
        [(1, dt.date(2024, 1, 5), 2024, 1, "January", "2024-01", "Q1"), (2, dt.date(2024, 2, 5), 2024, 2, "February", "2024-02", "Q1"),
         (3, dt.date(2024, 3, 5), 2024, 3, "March", "2024-03", "Q1")],
        "date_id long, date date, year long, month_no long, month_name string, year_month string, quarter string",
    )
    events = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 5), 2024, 1, "2024-01", 1.0, 100.0, 100.0), (2, 1, dt.date(2024, 2, 5), 2024, 2, "2024-02", 3.0, 600.0, 200.0)],
        "purchase_event_id long, product_id long, purchase_date date, year long, month_no long, year_month string, qty double, amount_ttc double, unit_cost_event_ttc double",
    )
    grid = inventory.product_month_grid(dim_product, sales, dim_date)
    assert dict(grid.dtypes)["year"] == "bigint"
    rows = inventory.ppm_product_month(grid, events).orderBy("month_no").collect()
    assert [(r["ppm_simple_to_month"], r["ppm_weighted_to_month"]) for r in rows] == [(100.0, 100.0), (150.0, 175.0), (150.0, 175.0)]
    assert [r["purchased_qty"] for r in rows] == [1.0, 3.0, 0.0]
    assert [r["cum_purchase_qty"] for r in rows] == [1.0, 4.0, 4.0]


def test_monthly_margin_sums_accepted_sales(spark):
    rows = [
        ("SALE", True, 2024, 1, "2024-01", 1, "Cat", 1, 2.0, 200.0, 120.0),
        ("SALE", True, 2024, 1, "2024-01", 1, "Cat", 1, 3.0, 300.0, 180.0),
        ("PURCHASE", False, 2024, 1, "2024-01", 1, "Cat", None, 0.0, None, None),
        ("SALE", False, 2024, 1, "2024-01", 1, "Cat", 1, 9.0, 900.0, None),
    ]
    ledger = spark.createDataFrame(
        rows,
        "event_type string, valid_for_margin boolean, year long, month_no long, year_month string, product_id long, category string, wilaya_id long, sale_qty double, sale_revenue double, cost_of_goods_sold double",
    )
    out = inventory.fact_margin_monthly(ledger).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["revenue"], r["cogs"], r["gross_margin_value"], r["gross_margin_pct"], r["margin_monthly_id"]) == (500.0, 300.0, 200.0, 0.4, 1)
    assert r["avg_sale_unit_price"] == 100.0 and r["avg_pmp_unit_cost"] == 60.0
