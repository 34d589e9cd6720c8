import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import cleaning as C


def _one(spark, values, expr_fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_french_numbers(spark):
    values = ["500 000,00", "1 234,5", None, "1,234", "1.234,56", "12d", "nan", "1 234,50", "-3", "N/A", "", "12 DA"]
    assert _one(spark, values, C.parse_french_number) == [
        500000.0, 1234.5, None, 1.234, None, None, None, 1234.5, -3.0, None, None, None
    ]


def test_mixed_dates(spark):
    values = ["2024-01-05 10:00:00", "03/02/2025", "31/02/2025", "2024-02-29", "à définir", None, " 2024-03-01 "]
    assert _one(spark, values, C.parse_order_date) == [
        dt.date(2024, 1, 5), dt.date(2025, 2, 3), None, dt.date(2024, 2, 29), None, None, dt.date(2024, 3, 1)
    ]
    assert _one(spark, ["03/02/2025"], lambda c: C.parse_order_date(c, day_first=False)) == [dt.date(2025, 3, 2)]


def test_order_reference(spark):
    refs = ["SLSD/0001", "abc", "a/b/c", "/7", ""]
    assert _one(spark, refs, C.type_code) == ["SLSD", "ABC", "A", "", None]
    assert _one(spark, refs, C.order_number) == ["0001", None, "b/c", "7", None]


def test_legal_form_split(spark):
    # made-up party names
    parties = ["SARL ABC Trading", "ACME Corp", "sarl Nord", "SARL", "SPA Nord", "  EURL \t Galraba  Frères ", None]
    forms = _one(spark, parties, lambda c: C.legal_form_and_name(C.party_text(c))[0])
    names = _one(spark, parties, lambda c: C.legal_form_and_name(C.party_text(c))[1])
    assert forms == ["SARL", "UNKNOWN", "SARL", "SARL", "UNKNOWN", "EURL", "UNKNOWN"]
    assert names == ["ABC Trading", "ACME Corp", "Nord", "UNKNOWN", "SPA Nord", "Galraba Frères", "UNKNOWN"]


def test_region_and_prefix(spark):
    assert _one(spark, ["Cite 20 Aout, Alger", "Rue 1, Oran,", "Blida", None, "a,  Sidi   Ferroum "], C.region_of_address) == [
        "Alger", "UNKNOWN", "Blida", "UNKNOWN", "Sidi Ferroum"
    ]
    assert _one(spark, ["LAP.0120", " lap.01 ", "NODOT", "", None], C.product_prefix) == ["LAP", "LAP", "NODOT", None, None]


def test_region_key_folds_accents_case_and_spaces(spark):
    keys = _one(spark, ["Béjaïa", "BEJAIA", "  béjaïa ", "Ĳssel", "الجزائر"], C.region_match_key)
    assert keys[:3] == ["bejaia"] * 3
    assert keys[3] == "ijssel"
    assert keys[4] == ""


def test_accent_folding_keeps_plans_small(spark):
    assert len(str(C.fold_accents("v"))) < 1_000  # no table of letters in the expression


def test_header_key():
    assert C.header_key("Qté") == C.header_key("qte") == "qte"
    assert C.header_key("Num.CMD") == C.header_key("num_cmd")
