"""Slices of the report add up to its totals and follow the year."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import report_model
from ledgerline.plans import report


def test_measures_of_one_slice(spark):
    rows = [("X", "Oran", None, 2023, 3, 10.0), ("X", "Oran", None, 2023, 5, 5.0), ("X", "Oran", None, 2024, 3, 15.0), (None, "Alger", "c", 2024, 4, None)]
    fact = spark.createDataFrame([(*r[:3], "SARL", *r[3:]) for r in rows], "typevente_code string, wilaya string, category string, legal_form string, year long, month_no long, montant_ht double")
    labels = spark.createDataFrame([("X", "one"), ("X", "two"), (None, "Unknown")], "typevente_code string, typevente_label string")
    months = spark.range(3, 28).select((2023 + F.floor((F.col("id") - 1) / 12)).alias("year"), ((F.col("id") - 1) % 12 + 1).alias("month_no"))
    calendar = months.withColumn("year_month", F.format_string("%d-%02d", "year", "month_no"))
    got = {(r.slicer, r.slice_value, r.year_month): tuple(r)[3:] for r in report_model.report_slices(fact, labels, calendar).collect()}
    assert got["wilaya", "Oran", "2023-04"] == (None, 10.0, None, None)
    assert got["category", None, "2023-12"] == (None, 15.0, None, None)
    assert got["typevente_label", "two", "2024-03"] == got["typevente_label", "one", "2024-03"] == (15.0, 15.0, 10.0, 0.5)
    assert got["wilaya", "Oran", "2024-05"] == (None, 15.0, 5.0, -1.0)
    assert ("wilaya", "Oran", "2024-02") not in got and not any(value == "Alger" for _, value, _ in got)


def test_slices_add_up_to_the_report(spark, small_dir):
    slices = report.report_slices(spark, small_dir).where("slicer <> 'typevente_label'").groupBy("slicer", "year_month").agg(F.sum("ca_ht").alias("ht"))
    sums = {}
    for r in slices.where("ht IS NOT NULL").collect():
        sums.setdefault(r.slicer, {})[r.year_month] = r.ht
    total = {r.year_month: r.ca_ht for r in report.revenue_yoy(spark, small_dir).collect() if r.ca_ht is not None}
    assert len(sums) == 3 and all(found == pytest.approx(total) for found in sums.values())
