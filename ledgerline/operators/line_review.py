"""Reviews of single lines: prices far from usual, and gaps that other facts fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import calendar as cal
from ledgerline.functions.cleaning import legal_form_and_name, party_text
from ledgerline.operators.ids import with_running_sum

REPAIR_FLAGS = ["date_filled", "party_filled", "wilaya_filled", "amount_filled"]
AMOUNTS = ["amount_ht", "tax_amount", "amount_ttc"]


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` and the number of rows for each combination of
    ``keys`` (neither null), for even numbers the mean of the middle two.

    Equal values are counted first and then placed by a running total over the
    whole table, so a key that holds most rows is spread over many tasks.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__rows"))
    placed = with_running_sum(counts, [*keys, value], "__rows", "__before")
    whole = placed.groupBy(*keys).agg(F.sum("__rows").alias("rows"), F.min("__before").alias("__start"))
    placed = placed.join(whole, keys).withColumn("__before", F.col("__before") - F.col("__start"))

    def at(place: Column) -> Column:
        return F.min(F.when((F.col("__before") <= place) & (place < F.col("__before") + F.col("__rows")), F.col(value)))

    middle = (at(F.floor((F.col("rows") - 1) / 2)) + at(F.floor(F.col("rows") / 2))) / 2
    return placed.groupBy(*keys).agg(middle.alias("median"), F.first("rows").alias("rows"))


def unusual_prices(staged_sales: DataFrame, staged_purchases: DataFrame, factor: float = 3.0) -> DataFrame:
    """Lines whose unit price is more than ``factor`` times the product's median
    on the same side, or less than the median divided by ``factor``.

    Only lines with a product code and a positive quantity and amount have a
    unit price; all others are left out.  Repeated lines count each time.
    """
    columns = ["source_file", "source_row", "product_code", "qty", "amount_ht"]
    sides = [df.select(F.lit(side).alias("side"), *columns) for side, df in (("SALE", staged_sales), ("PURCHASE", staged_purchases))]
    priced = sides[0].unionByName(sides[1]).where("product_code <> '' AND qty > 0 AND amount_ht > 0")
    priced = priced.withColumn("unit_price", F.col("amount_ht") / F.col("qty"))
    keys = ["side", "product_code"]
    usual = exact_medians(priced, keys, "unit_price").select(*keys, F.col("median").alias("usual_price"), F.col("rows").alias("product_lines"))
    far = (F.col("unit_price") > F.col("usual_price") * factor) | (F.col("unit_price") < F.col("usual_price") / factor)
    return priced.join(usual, keys).where(far).select(
        "side", *columns, "unit_price", "usual_price", (F.col("unit_price") / F.col("usual_price")).alias("price_ratio"), "product_lines"
    )


def _fill_from_order(staged: DataFrame, known: dict[str, Column]) -> DataFrame:
    """Fill each column of ``known`` (its value, null where missing) with what the
    other lines of the order agree on.  Only incomplete lines are joined."""
    numbered = staged.withColumn("__order", F.when(F.col("order_number_optional").isNotNull(), F.lower("raw_num_cmd")))
    agreed = numbered.where("__order IS NOT NULL").groupBy("__order").agg(
        *(F.when(F.min(value) == F.max(value), F.min(value)).alias(f"__{name}") for name, value in known.items())
    )
    incomplete = F.lit(False)
    for value in known.values():
        incomplete = incomplete | value.isNull()
    incomplete = incomplete & F.col("__order").isNotNull()
    filled = numbered.where(incomplete).join(agreed, "__order").withColumns(
        {name: F.coalesce(value, F.col(f"__{name}"), F.col(name)) for name, value in known.items()}
    )
    return numbered.where(~incomplete).select(*staged.columns).unionByName(filled.select(*staged.columns))


def repair_staged(staged: DataFrame, party: str, form: str, name: str) -> DataFrame:
    """Staged lines with provable gaps filled, and a flag for each kind of gap.

    A missing date, party or region takes the value of the order's other lines if
    all that have one agree.  A single missing amount follows from the other two.
    Values that are present stay, even wrong ones.  ``party`` is the column typed
    on the line; ``form`` and ``name`` are derived from it anew, as is the calendar.
    """
    columns = staged.columns
    known = {"date_cmd": F.col("date_cmd"), party: F.when(F.col(party) != "", F.col(party))}
    if "wilaya" in columns:
        known["wilaya"] = F.when(F.col("wilaya") != "UNKNOWN", F.col("wilaya"))
    gaps = {f"__no_{c}": value.isNull() for c, value in known.items()}
    lines = _fill_from_order(staged.withColumns(gaps), known)
    ht, tax, ttc = (F.col(c) for c in AMOUNTS)
    proved = {"amount_ht": ttc - tax, "tax_amount": ttc - ht, "amount_ttc": ht + tax}  # null unless both others are there
    one_missing = (ht.isNull().cast("int") + tax.isNull().cast("int") + ttc.isNull().cast("int")) == 1
    lines = lines.withColumns({
        "date_filled": F.col("__no_date_cmd") & F.col("date_cmd").isNotNull(),
        "party_filled": F.col(f"__no_{party}") & (F.coalesce(F.col(party), F.lit("")) != ""),
        "wilaya_filled": F.col("__no_wilaya") & (F.coalesce("wilaya", F.lit("UNKNOWN")) != "UNKNOWN") if "wilaya" in columns else F.lit(False),
        "amount_filled": one_missing,
        **{c: F.coalesce(F.col(c), value) for c, value in proved.items()},
        "__party": party_text(party),
    })
    new_form, new_name = legal_form_and_name("__party")
    lines = lines.withColumns({form: new_form, name: new_name})
    dated = {c: value for c, value in zip(("year", "month_no", "month_name", "year_month", "date_key"), cal.calendar_columns("date_cmd"))}
    return lines.withColumns(dated).select(*columns, *REPAIR_FLAGS)


def repaired_lines(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Repaired sales and purchases in one list, with what was filled."""
    def side(df: DataFrame, label: str, party: str, region: Column) -> DataFrame:
        return df.select(
            F.lit(label).alias("side"), "source_file", "source_row", "raw_num_cmd", "date_cmd", F.col(party).alias("party"),
            region.alias("wilaya"), "product_code", "qty", *AMOUNTS, *REPAIR_FLAGS,
        )

    return side(sales, "SALE", "client_raw", F.col("wilaya")).unionByName(side(purchases, "PURCHASE", "supplier_raw", F.lit(None).cast("string")))
