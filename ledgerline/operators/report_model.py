"""The report model: a second, natural-key model of sales with its own
staging rules, a dense calendar, business-key dimensions and measures
(totals by grain, hierarchies, year-to-date, last year, dense ranks).

It is kept apart from the warehouse staging on purpose: nulls and case are
kept, quantity is an integer, any first word is a legal form and unmapped
categories stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.functions.cleaning import parse_french_number, parse_order_date, strip_ws
from ledgerline.operators.conform import SALES_COLUMNS, conform_columns, resolve_column
from ledgerline.operators.mappings import bounded_broadcast
from ledgerline.session import spread

NATURAL_COLUMNS = [
    "source_file", "source_row", "num_cmd", "date_cmd", "typevente_code", "client", "legal_form",
    "customer_name", "customer_key", "adresse", "wilaya", "code_produit", "product_prefix", "produit",
    "category", "qte", "montant_ht", "taxe", "montant_ttc", "year", "month_no", "year_month",
]


def stage_sales_natural(sales_raw: DataFrame, category_map: DataFrame) -> DataFrame:
    """Every raw row (blank and repeated rows kept) under the report rules."""
    src = spread(conform_columns(sales_raw, SALES_COLUMNS))
    text = {c: strip_ws(c) for c in ("num_cmd", "client", "adresse", "code_produit", "produit")}
    base = src.select(
        "source_file",
        "source_row",
        *[expr.alias(name) for name, expr in text.items()],
        parse_order_date("date_cmd").alias("date_cmd"),
        F.bround(parse_french_number("qte"), 0).cast("bigint").alias("qte"),
        parse_french_number("montant_ht").alias("montant_ht"),
        parse_french_number("taxe").alias("taxe"),
        parse_french_number("montant_ttc").alias("montant_ttc"),
    )
    words = F.filter(F.split(F.col("client"), " "), lambda w: w != "")
    customer = F.when(F.size(words) <= 1, F.col("client")).otherwise(
        F.array_join(F.slice(words, 2, 1 << 20), " ")
    )
    parts = F.filter(F.transform(F.split(F.col("adresse"), ","), lambda p: strip_ws(p)), lambda p: p != "")
    derived = base.select(
        "*",
        F.substring_index(F.col("num_cmd"), "/", 1).alias("typevente_code"),
        F.substring_index(F.col("client"), " ", 1).alias("legal_form"),
        customer.alias("customer_name"),
        F.try_element_at(parts, F.lit(-1)).alias("wilaya"),
        F.substring_index(F.col("code_produit"), ".", 1).alias("product_prefix"),
    ).withColumn(
        "customer_key",
        F.when(
            F.col("legal_form").isNotNull() | F.col("customer_name").isNotNull(),
            F.concat(F.coalesce("legal_form", F.lit("")), F.lit("|"), F.coalesce("customer_name", F.lit(""))),
        ),
    )
    prefix_col = resolve_column(category_map.columns, ["ProductPrefix", "product_prefix"])
    cat_col = resolve_column(category_map.columns, ["Category"])
    cats = bounded_broadcast(
        category_map.select(strip_ws(F.col(prefix_col)).alias("__prefix"), strip_ws(F.col(cat_col)).alias("category"))
    )
    joined = derived.join(cats, derived["product_prefix"] == cats["__prefix"], "left")
    return joined.select(
        *[c for c in NATURAL_COLUMNS if c not in ("year", "month_no", "year_month")],
        cal.year("date_cmd").alias("year"),
        cal.month_no("date_cmd").alias("month_no"),
        cal.year_month("date_cmd").alias("year_month"),
    )


def dim_calendar(fact: DataFrame, french: bool = True) -> DataFrame:
    """Every day from the first to the last sale date."""
    bounds = fact.agg(F.min("date_cmd").alias("lo"), F.max("date_cmd").alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    name = cal.french_month_name("date") if french else cal.month_name("date")
    return days.select(
        "date",
        cal.year("date").alias("year"),
        cal.month_no("date").alias("month_no"),
        name.alias("month_name"),
        cal.year_month("date").alias("year_month"),
    )


def dim_product_natural(fact: DataFrame) -> DataFrame:
    return (
        fact.select("code_produit", "produit", "product_prefix", "category")
        .where(F.col("code_produit").isNotNull() & (strip_ws("code_produit") != ""))
        .distinct()
    )


def dim_customer_natural(fact: DataFrame) -> DataFrame:
    return (
        fact.select("customer_key", "legal_form", "customer_name")
        .where(F.col("customer_key").isNotNull() & (strip_ws("customer_key") != ""))
        .distinct()
        .orderBy("customer_name")
    )


def dim_typevente_natural(fact: DataFrame, typevente_map: DataFrame) -> DataFrame:
    """Observed type codes (null included) with the label of every map row
    whose trimmed code equals it exactly; ``Unknown`` without a match or
    with a null label."""
    code_col = resolve_column(typevente_map.columns, ["TypeVenteCode"])
    label_col = resolve_column(typevente_map.columns, ["TypeVenteLabel"])
    labels = bounded_broadcast(
        typevente_map.select(strip_ws(F.col(code_col)).alias("__code"), strip_ws(F.col(label_col)).alias("__label"))
    )
    codes = fact.select("typevente_code").distinct()
    joined = codes.join(labels, codes["typevente_code"] == labels["__code"], "left")
    return joined.select("typevente_code", F.coalesce("__label", F.lit("Unknown")).alias("typevente_label"))


def dim_wilaya_union(fact: DataFrame, wilaya_map: DataFrame) -> DataFrame:
    col = resolve_column(wilaya_map.columns, ["Wilaya"])
    mapped = wilaya_map.select(strip_ws(F.col(col)).alias("wilaya"))
    observed = fact.select("wilaya")
    both = mapped.unionByName(observed)
    return both.where(F.col("wilaya").isNotNull() & (F.col("wilaya") != "")).distinct()


def semantic_sales_natural(fact: DataFrame, typevente: DataFrame, calendar: DataFrame) -> DataFrame:
    """The report fact with the attributes its slices use: the sale-type
    label and the calendar month name.  A code listed several times in the
    map contributes its first label only, so no line is multiplied."""
    labels = typevente.groupBy("typevente_code").agg(F.min("typevente_label").alias("typevente_label"))
    months = calendar.select(F.col("date").alias("__date"), "month_name")
    f = fact.join(bounded_broadcast(labels), "typevente_code", "left")
    f = f.join(bounded_broadcast(months), f["date_cmd"] == months["__date"], "left").drop("__date")
    return f


def _measure_sums():
    """HT, tax, TTC and quantity; null when every value is null."""
    return [
        F.sum("montant_ht").alias("ca_ht"),
        F.sum("taxe").alias("taxe"),
        F.sum("montant_ttc").alias("ca_ttc"),
        F.sum("qte").cast("double").alias("quantites"),
    ]

# Report grains and the columns each groups by.
REPORT_GRAINS = {
    "total": [],
    "month": ["year_month"],
    "month_type": ["year_month", "typevente_label"],
    "category": ["category"],
    "product": ["code_produit"],
    "legal_form": ["legal_form"],
    "customer": ["customer_key"],
    "wilaya": ["wilaya"],
    "month_wilaya": ["year_month", "wilaya"],
}
GRAIN_COLUMNS = ["year_month", "typevente_label", "category", "code_produit", "legal_form", "customer_key", "wilaya"]


def report_measures(fact: DataFrame, typevente: DataFrame) -> DataFrame:
    """Sums for every grain.  Only the grain by sale type reads the type labels:
    a code with several labels counts under each, and must not count twice
    anywhere else."""
    t = typevente.select(F.col("typevente_code").alias("__tcode"), "typevente_label")
    labelled = fact.join(bounded_broadcast(t), fact["typevente_code"].eqNullSafe(t["__tcode"]), "left")
    by_label = {grain: cols for grain, cols in REPORT_GRAINS.items() if "typevente_label" in cols}
    others = {grain: cols for grain, cols in REPORT_GRAINS.items() if grain not in by_label}
    plain = fact.withColumn("typevente_label", F.lit(None).cast("string"))
    return _sums_by_grain(plain, others).unionByName(_sums_by_grain(labelled, by_label))


def _sums_by_grain(lines: DataFrame, grains: dict[str, list[str]]) -> DataFrame:
    """All ``grains`` in one grouping-sets pass; ``grouping_id`` tells which grain
    a row belongs to, so null values still form their own groups."""
    sets = [[F.col(c) for c in cols] for cols in grains.values()]
    grouped = lines.groupingSets(sets, *[F.col(c) for c in GRAIN_COLUMNS]).agg(
        F.grouping_id(*[F.col(c) for c in GRAIN_COLUMNS]).alias("__gid"), *_measure_sums()
    )
    n = len(GRAIN_COLUMNS)
    gid_of = {}
    for grain, cols in grains.items():
        gid = 0
        for i, c in enumerate(GRAIN_COLUMNS):
            if c not in cols:
                gid |= 1 << (n - 1 - i)
        gid_of[gid] = grain
    grain_col = F.create_map(*[x for gid, g in gid_of.items() for x in (F.lit(gid), F.lit(g))])[F.col("__gid")]
    return grouped.select(grain_col.alias("grain"), *GRAIN_COLUMNS, "ca_ht", "taxe", "ca_ttc", "quantites")


def report_hierarchy(fact: DataFrame) -> DataFrame:
    """Rollups of calendar (year → year-month) and product (category → code)."""

    def one(name: str, level1, level2) -> DataFrame:
        lines = fact.select(level1.alias("level1"), level2.alias("level2"), "montant_ht", "montant_ttc")
        rolled = lines.rollup("level1", "level2").agg(
            F.grouping_id("level1", "level2").alias("__gid"),
            F.sum("montant_ht").alias("ca_ht"),
            F.sum("montant_ttc").alias("ca_ttc"),
        )
        depth = F.when(F.col("__gid") == 3, 0).when(F.col("__gid") == 1, 1).otherwise(2).cast("bigint")
        return rolled.select(F.lit(name).alias("hierarchy"), depth.alias("depth"), "level1", "level2", "ca_ht", "ca_ttc")

    calendar = one("calendar", F.col("year").cast("string"), F.col("year_month"))
    product = one("product", F.col("category"), F.col("code_produit"))
    return calendar.unionByName(product)


def report_region_category_matrix(fact: DataFrame) -> DataFrame:
    return fact.groupBy("wilaya", "category").agg(F.sum("montant_ht").alias("ca_ht"))


def _monthly_ht(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    months = calendar.select("year", "month_no", "year_month").distinct()
    sums = fact.where(F.col("year").isNotNull()).groupBy("year", "month_no").agg(
        F.sum("montant_ht").alias("ca_ht"), F.count(F.lit(1)).alias("__rows")
    )
    return months.join(sums, ["year", "month_no"], "left").select("year", "month_no", "year_month", "ca_ht")


def revenue_ytd(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    m = _monthly_ht(fact, calendar)
    w = Window.partitionBy("year").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("ca_ht_ytd", F.sum("ca_ht").over(w)).orderBy("year", "month_no")


def revenue_last_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    m = _monthly_ht(fact, calendar)
    prior = m.select((F.col("year") + 1).alias("year"), "month_no", F.col("ca_ht").alias("ca_ht_ly"))
    return m.join(prior, ["year", "month_no"], "left").select(
        "year", "month_no", "year_month", "ca_ht", "ca_ht_ly"
    ).orderBy("year", "month_no")


def revenue_yoy(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    ly = revenue_last_year(fact, calendar)
    growth = F.when(
        F.col("ca_ht_ly").isNotNull() & (F.col("ca_ht_ly") != 0),
        (F.coalesce("ca_ht", F.lit(0.0)) - F.col("ca_ht_ly")) / F.col("ca_ht_ly"),
    )
    return ly.withColumn("yoy_pct", growth).orderBy("year", "month_no")


def report_slices(fact: DataFrame, typevente: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly revenue, year to date, last year's and growth for every single
    value of the report's slicers.

    Lines are summed once for all slicers.  Each monthly sum then counts towards
    the months it belongs to: its own, the later ones of its year, and the same
    month a year later, so slices need neither a grid of months nor a window.
    """
    slicers = {"typevente_label": "typevente_code", "wilaya": "wilaya", "category": "category", "legal_form": "legal_form"}
    values = F.array(*(F.struct(F.lit(name).alias("slicer"), F.col(column).cast("string").alias("slice_value")) for name, column in slicers.items()))
    lines = fact.where("year IS NOT NULL AND montant_ht IS NOT NULL").select(F.inline(values), "year", "month_no", "montant_ht")
    sums = lines.groupBy("slicer", "slice_value", "year", "month_no").agg(F.sum("montant_ht").alias("ht"))
    labels = typevente.select(F.lit("typevente_label").alias("__slicer"), F.col("typevente_code").alias("__code"), "typevente_label").distinct()
    same = (F.col("slicer") == F.col("__slicer")) & F.col("slice_value").eqNullSafe(F.col("__code"))
    named = sums.join(labels, same, "left").withColumn(
        "slice_value", F.when(F.col("slicer") == "typevente_label", F.col("typevente_label")).otherwise(F.col("slice_value"))
    )

    def counts(year, month, **measures):
        return F.struct(
            year.cast("long").alias("year"), month.cast("long").alias("month_no"),
            *(measures.get(m, F.lit(None).cast("double")).alias(m) for m in ("ca_ht", "ca_ht_ytd", "ca_ht_ly")),
        )

    year, month, ht = F.col("year"), F.col("month_no"), F.col("ht")
    own = F.array(counts(year, month, ca_ht=ht), counts(year + 1, month, ca_ht_ly=ht))
    to_date = F.transform(F.sequence(month.cast("int"), F.lit(12)), lambda m: counts(year, m, ca_ht_ytd=ht))
    spread_out = named.select("slicer", "slice_value", F.inline(F.concat(own, to_date)))
    totals = spread_out.groupBy("slicer", "slice_value", "year", "month_no").agg(*(F.sum(m).alias(m) for m in ("ca_ht", "ca_ht_ytd", "ca_ht_ly")))
    growth = (F.coalesce("ca_ht", F.lit(0.0)) - F.col("ca_ht_ly")) / F.col("ca_ht_ly")
    return totals.join(calendar.select("year", "month_no", "year_month").distinct(), ["year", "month_no"]).select(
        "slicer", "slice_value", "year_month", "ca_ht", "ca_ht_ytd", "ca_ht_ly", F.when(F.col("ca_ht_ly") != 0, growth).alias("yoy_pct")
    )


def revenue_dense_rank(fact: DataFrame, products: DataFrame, customers: DataFrame, regions: DataFrame, limit: int = 10) -> DataFrame:
    """Dense rank by HT of every member of the product, customer and region
    dimensions (members without sales rank last); ranks up to ``limit``."""

    def entity(name: str, members: DataFrame, key: str, label) -> DataFrame:
        sums = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("montant_ht").alias("ca_ht"))
        m = members.groupBy(key).agg(label.alias("name"))
        return m.join(sums, key, "left").select(
            F.lit(name).alias("entity"), F.col(key).alias("member_key"), "name", "ca_ht"
        )

    all_members = (
        entity("product", products, "code_produit", F.min("produit"))
        .unionByName(entity("customer", customers, "customer_key", F.min("customer_name")))
        .unionByName(entity("wilaya", regions, "wilaya", F.min("wilaya")))
    )
    w = Window.partitionBy("entity").orderBy(F.col("ca_ht").desc_nulls_last())
    ranked = all_members.withColumn("rank", F.dense_rank().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= limit)


def category_rank_by_month(fact: DataFrame) -> DataFrame:
    sums = fact.where(F.col("year_month").isNotNull()).groupBy("year_month", "category").agg(
        F.sum("montant_ht").alias("ca_ht")
    )
    w = Window.partitionBy("year_month").orderBy(F.col("ca_ht").desc_nulls_last())
    return sums.withColumn("rank", F.dense_rank().over(w).cast("bigint"))


ORPHAN_SCHEMA = "relationship string, key_value string, rows bigint"


def qa_orphan_keys(fact: DataFrame, products, customers, typevente, regions, calendar) -> DataFrame:
    """Fact keys with no equal dimension key, per relationship, with the
    number of fact rows carrying them."""
    rels = [
        ("product", F.col("code_produit"), products.select(F.col("code_produit").alias("__k"))),
        ("customer", F.col("customer_key"), customers.select(F.col("customer_key").alias("__k"))),
        ("typevente", F.col("typevente_code"), typevente.select(F.col("typevente_code").alias("__k"))),
        ("wilaya", F.col("wilaya"), regions.select(F.col("wilaya").alias("__k"))),
        ("date", F.col("date_cmd"), calendar.select(F.col("date").alias("__k"))),
    ]
    out = None
    for name, key, dim in rels:
        counts = fact.where(key.isNotNull()).groupBy(key.cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows")
        )
        keys = dim.select(F.col("__k").cast("string").alias("__k")).where(F.col("__k").isNotNull()).distinct()
        orphans = counts.join(keys, counts["key_value"] == keys["__k"], "left_anti").select(
            F.lit(name).alias("relationship"), "key_value", "rows"
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out
