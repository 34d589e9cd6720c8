import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import mappings as M
from ledgerline.operators import quality, staging

SALES_SCHEMA = "source_file string, source_row long, `Num.CMD` string, `Date.CMD` string, Client string, Adresse string, `Code Produit` string, Produit string, `Qté` string, `Montant HT` string, Taxe string, `Montant TTC` string"
PURCHASE_SCHEMA = "source_file string, source_row long, `Num.CMD` string, `Date.CMD` string, Fournisseur string, `Code Produit` string, Produit string, QTY string, `Montant HT` string, Taxe string, `Montant TTC` string"


def _lookups(spark, category_rows=None, wilaya_rows=None):
    cat = spark.createDataFrame(category_rows or [(1, "LAP", "Laptop")], "map_row long, product_prefix string, category string")
    wil = spark.createDataFrame(wilaya_rows or [(1, "Alger")], "map_row long, wilaya string")
    return M.category_lookup(spark, cat), M.region_lookup(spark, wil)


def test_sales_staging_example(spark):
    # made-up customers and amounts
    raw = spark.createDataFrame(
        [
            ("f", 1, "SLSD/0001", "2025-02-22", "SARL ABC", "Cite 20 Aout, Alger", "LAP.0120", "Laptop A", "2", "100 000,00", "19 000,00", "119 000,00"),
            ("f", 2, "SLSR/0002", "2025-03-01", "XYZ Inc", "Zone Indus, Blida", "UNK.0001", "Unknown Item", "3", "50 000,00", "9 500,00", "59 500,00"),
            ("f", 3, " ", None, "", "  ", None, "", None, "", " ", None),
            ("f", 4, "SLSR/0002", "2025-03-01", "XYZ Inc", "Zone Indus, Blida", "UNK.0001", "Unknown Item", "3", "50 000,00", "9 500,00", "59 500,00"),
            ("f", 4, "SLSR/0002", "2025-03-01", "XYZ Inc", "Zone Indus, Blida", "UNK.0001", "Unknown Item", "3", "50 000,00", "9 500,00", "59 500,00"),
        ],
        SALES_SCHEMA,
    )
    cats, regs = _lookups(spark)
    out = staging.stage_sales(raw, cats, regs).orderBy("source_row").collect()
    assert len(out) == 4  # the blank row is dropped, the repeated row kept
    first = out[0]
    assert (first["typevente_code"], first["legal_form"], first["customer_name"], first["wilaya"]) == ("SLSD", "SARL", "ABC", "Alger")
    assert first["amount_ttc"] == 119000.0 and first["category"] == "Laptop" and first["date_key"] == 20250222
    assert first["month_name"] == "February" and first["year_month"] == "2025-02"
    assert out[1]["category"] == "Unknown" and out[1]["legal_form"] == "UNKNOWN"
    prefixes = staging.unmapped_prefixes(staging.stage_sales(raw, cats, regs), staging.stage_purchases(
        spark.createDataFrame([("g", 1, "POL/1", "2024-01-01", "X", "LAP.1", "L", "1", "1", "0", "1")], PURCHASE_SCHEMA), cats
    )).collect()
    assert {(r["dataset"], r["product_prefix"]) for r in prefixes} == {("sales", "UNK")}


def test_region_spelling_is_canonicalised(spark):
    cats, regs = _lookups(spark, wilaya_rows=[(1, "Béjaïa"), (2, " Sidi  Ferroum "), (3, ""), (4, None)])
    raw = spark.createDataFrame(
        [("f", i, "SLSD/1", "2024-01-01", "SNC X", addr, "LAP.1", "L", "1", "1", "0", "1") for i, addr in enumerate(["a, BEJAIA", "b,sidi ferroum", "c, Oran", "d,"])],
        SALES_SCHEMA,
    )
    got = [r["wilaya"] for r in staging.stage_sales(raw, cats, regs).orderBy("source_row").collect()]
    assert got == ["Béjaïa", "Sidi Ferroum", "Oran", "UNKNOWN"]


def test_purchase_staging_and_quarantine(spark):
    # made-up suppliers and amounts
    raw = spark.createDataFrame(
        [
            ("f", 1, "POL/0001", "2024-11-05", "SARL IMPORT COMPUTER", "LAP.0120", "Laptop A", "10", "1000", "190", "1190"),
            ("f", 2, "POI/0002", "2024-12-16", "Vendor X", "UNK.0001", "Unknown item", "5", "500", "95", "595"),
            ("f", 3, "POL/0001", "2024-11-05", "SARL SUPPLIER", "LAP.0120", "Laptop", "10", "1000", "190", "1500"),
            ("f", 4, "POL/0003", "2024-11-05", "SARL SUPPLIER", "LAP.0120", "Laptop", "10", "1000", None, "1190"),
        ],
        PURCHASE_SCHEMA,
    )
    cats, _ = _lookups(spark)
    staged = staging.stage_purchases(raw, cats)
    rows = staged.orderBy("source_row").collect()
    assert (rows[0]["typeachat_code"], rows[0]["supplier_legal_form"], rows[0]["supplier_name"]) == ("POL", "SARL", "IMPORT COMPUTER")
    assert (rows[1]["supplier_legal_form"], rows[1]["category"]) == ("UNKNOWN", "Unknown")
    q = staging.purchases_quarantine(staged).orderBy("source_row").collect()
    assert [r["source_row"] for r in q] == [3, 4]
    assert q[0]["invalid_ttc_equation"] and not q[0]["invalid_amount"]
    assert q[1]["invalid_amount"] and not q[1]["invalid_ttc_equation"]
    model = staging.model_purchases(staged)
    assert model.count() + len(q) == staged.count()
    report = {r["check"]: (r["status"], r["failed_rows"]) for r in quality.qa_purchases_report(staged).collect()}
    assert report["Montant TTC ~= Montant HT + Taxe"] == ("FAIL", 1)
    assert report["Numeric amounts"] == ("FAIL", 1)
    assert report["Required columns"] == ("PASS", 0)
    assert report["Category mapping coverage"] == ("WARN", 1)


def test_mappings_later_rows_win_over_defaults(spark):
    cat = spark.createDataFrame(
        [(1, "ink", "Ink"), (2, " net ", "Network"), (3, "NET", "Networking"), (4, "", "Orphan"), (5, "SCA", None), (6, "CAB", " ")],
        "map_row long, product_prefix string, category string",
    )
    got = {r["map_key"]: r["value"] for r in M.category_lookup(spark, cat).collect()}
    assert got == {"LAP": "Laptop", "PRI": "Printer", "INK": "Ink", "SCA": "Unknown", "NET": "Networking", "CAB": "Unknown"}
    tv = spark.createDataFrame([(1, "SLSD", "Comptoir"), (2, "slsd ", "Direct"), (3, "SLSG", None)], "map_row long, typevente_code string, typevente_label string")
    assert {r["map_key"]: r["value"] for r in M.typevente_lookup(spark, tv).collect()} == {"SLSD": "Direct", "SLSG": ""}


def test_sales_report_checks(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 100.0, 19.0, 119.0, 1.0, "Laptop"), (dt.date(2025, 1, 2), 200.0, 38.0, 238.0, 2.0, "Unknown")],
        "date_cmd date, amount_ht double, tax_amount double, amount_ttc double, qty double, category string",
    )
    rows = quality.qa_sales_report(df).collect()
    assert [r["status"] for r in rows] == ["PASS", "PASS", "PASS", "PASS", "WARN"]
    assert rows[-1]["failed_rows"] == 1


def test_empty_ledger_gives_one_warning(spark):
    from ledgerline.operators.inventory import LEDGER_COLUMNS

    schema = ", ".join(
        f"{c} {'string' if c in ('event_type', 'error_code', 'product_code', 'product_name', 'category', 'wilaya_name', 'year_month') else 'boolean' if c == 'valid_for_margin' else 'date' if c == 'date' else 'double'}"
        for c in LEDGER_COLUMNS
    )
    rows = quality.qa_inventory_report(spark.createDataFrame([], schema)).collect()
    assert [(r["check"], r["severity"], r["status"], r["failed_rows"]) for r in rows] == [("Inventory events present", "WARN", "WARN", 0)]


def test_profile_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("", None), ("a", 2.0), (None, 2.0)], "s string, x double")
    got = {r["column"]: (r["dtype"], r["null_count"], r["null_rate_pct"], r["unique_count"]) for r in quality.profile_columns(df, "t").collect()}
    assert got == {"s": ("string", 1, 25.0, 2), "x": ("double", 1, 25.0, 2)}
    approx = {r["column"]: r["unique_count"] for r in quality.profile_columns_approx(df, "t").collect()}
    assert approx == {"s": 2, "x": 2}


def test_build_without_purchases(spark, small_dir):
    from ledgerline.plans.warehouse import Warehouse
    from ledgerline.sources.inputs import RAW_PURCHASES_SCHEMA
    from ledgerline.sources.tables import RawInputs, load_raw_inputs

    raw = load_raw_inputs(spark, small_dir)
    no_purchases = RawInputs(
        sales=raw.sales, purchases=spark.createDataFrame([], RAW_PURCHASES_SCHEMA), category_map=raw.category_map,
        typevente_map=raw.typevente_map, typeachat_map=None, wilaya_map=raw.wilaya_map,
    )
    wh = Warehouse(spark, no_purchases, require_purchases=False)
    errors = {r["error_code"] for r in wh.ledger.select("error_code").distinct().collect()}
    assert "INSUFFICIENT_STOCK" in errors and wh.fact_margin_monthly.count() == 0
    assert wh.dim_supplier.count() == 0 and wh.ledger.where("event_type = 'PURCHASE'").count() == 0
