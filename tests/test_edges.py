"""Cases at the edges: text that must survive export, codes mapped twice, wide calendars."""

from pyspark.sql import functions as F

from ledgerline.functions.cleaning import fold_accents
from ledgerline.operators import analysis, inventory, margins, quality, report_model
from ledgerline.plans import outputs


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["", None, " padded ", 'a "quoted" word', "back\\slash", "two\nlines", "comma, here", "\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, name string")
    path = str(tmp_path / "out")
    assert outputs.write_csv(df, path) == len(texts)
    assert {r.n: r.name for r in outputs.read_csv(spark, path, df.schema).collect()} == dict(enumerate(texts))


def test_accents_fold_to_several_letters(spark):
    df = spark.createDataFrame([("ﬁne",), ("Béjaïa",), ("Ĳ½ œ",), ("𝐀b",), (None,), ("plain",), ("العربية",)], "t string")
    assert [r.f for r in df.select(fold_accents("t").alias("f")).collect()] == ["fine", "Bejaia", "IJ12 ", "Ab", None, "plain", ""]


def test_months_without_limit(spark):
    months = spark.range(2600).select(F.floor(F.col("id") / 12).alias("year"), (F.col("id") % 12 + 1).alias("month_no"), F.col("id").cast("string").alias("year_month"))
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "product_id long, product_code string")
    sold = spark.createDataFrame([("A",), ("B",), ("A",)], "product_code string")
    assert inventory.product_month_grid(products, sold, months).count() == 2 * 2600


def test_type_mapped_twice_counts_once_elsewhere(spark):
    row = {"year_month": "2024-01", "typevente_code": "X", "category": "c", "code_produit": "p", "legal_form": None, "customer_key": "k", "wilaya": "w", "montant_ht": 100.0, "taxe": 19.0, "montant_ttc": 119.0, "qte": 1}
    fact = spark.createDataFrame([tuple(row.values())], "year_month string, typevente_code string, category string, code_produit string, legal_form string, customer_key string, wilaya string, montant_ht double, taxe double, montant_ttc double, qte int")
    labels = spark.createDataFrame([("X", "one"), ("X", "two")], "typevente_code string, typevente_label string")
    rows = report_model.report_measures(fact, labels).collect()
    assert {r.ca_ht for r in rows} == {100.0} and sorted(r.grain for r in rows) == sorted([*report_model.REPORT_GRAINS, "month_type"])


def test_filters_reach_the_scan(spark, tmp_path):
    spark.range(10).withColumn("category", F.lit("a")).write.parquet(str(tmp_path / "t"))
    kept = analysis.filter_rows(spark.read.parquet(str(tmp_path / "t")), equals={"category": ["a"]}, ranges={"id": (3, None)})
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,3)" in plan and kept.count() == 7


def test_sketched_profile(spark):
    df = spark.range(200_000).select(F.col("id").cast("string").alias("many"), (F.col("id") % 99).cast("string").alias("few"))
    counts = {r["column"]: r["unique_count"] for r in quality.profile_columns_approx(df, "t").collect()}
    assert counts["few"] == 99 and abs(counts["many"] / 200_000 - 1) < 0.03


def test_margin_heatmap_fills_every_cell(spark):
    rows = [("Ink", 1, "Alger", 5.0), ("Ink", 1, "Alger", 2.5), ("Laptop", 2, "alger", None), (None, 3, "Oran", 9.0), ("Laptop", 4, None, 9.0)]
    margins_in = spark.createDataFrame(rows, "category string, wilaya_id long, wilaya_name string, gross_margin_value double")
    got = {tuple(r) for r in margins.margin_heatmap(margins_in).collect()}
    assert got == {("Ink", "Alger", 7.5), ("Ink", "alger", 0.0), ("Laptop", "Alger", 0.0), ("Laptop", "alger", 0.0)}
    assert margins.margin_heatmap(margins_in.limit(0)).count() == 0
