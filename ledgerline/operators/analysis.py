"""Shared pieces of the analyses: filters, a measure registry and one
group-rank-limit helper.

Every analysis is a grouping over an analysis frame.  Spark aggregates
partially on each partition before the shuffle, so a hot product or customer
costs no more than a cold one.  Top-N uses ``orderBy().limit()``, which Spark
executes as a per-partition top-N followed by a merge of at most N rows per
partition; full rankings number the (one row per group) aggregate with the
distributed id assignment.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ids import with_sequential_ids

# Sales measures by their report label.
SALES_MEASURES = {"CA_TTC": "amount_ttc", "CA_HT": "amount_ht", "Quantites": "qty", "Taxe": "tax_amount"}
# Sales dimensions by their report label.
SALES_DIMENSIONS = {
    "Product": "product_name",
    "Category": "category",
    "Customer": "customer_name",
    "Wilaya": "wilaya_name",
    "TypeVente": "typevente_code",
    "LegalForm": "legal_form",
    "YearMonth": "year_month",
}
# Purchase measures by their report label.
PURCHASE_MEASURES = {"Cost_TTC": "amount_ttc", "Cost_HT": "amount_ht", "Qty": "qty", "Tax": "tax_amount"}
# Purchase dimensions by their report label.
PURCHASE_DIMENSIONS = {
    "Product": "product_name",
    "Category": "category",
    "Supplier": "supplier_name",
    "SupplierLegalForm": "supplier_legal_form",
    "TypeAchat": "typeachat_code",
    "YearMonth": "year_month",
    "Year": "year",
    "Month": "month_name",
}
# Margin dimensions by their report label.
MARGIN_DIMENSIONS = {
    "Product": "product_name",
    "Category": "category",
    "Wilaya": "wilaya_name",
    "Year": "year",
    "Month": "month_name",
    "YearMonth": "year_month",
}
MARGIN_MEASURES = ("Revenue", "COGS", "Gross Margin Value", "Gross Margin %", "Sold Qty", "PMP Unit Cost")


def sum0(col: str | Column) -> Column:
    """A sum that treats nulls (and an empty group) as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den when den > 0, else null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d > 0, n / d)


def filter_rows(
    df: DataFrame,
    equals: dict[str, Iterable] | None = None,
    ranges: dict[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Keep rows passing every active condition.

    ``equals`` maps a column to accepted values (an empty list is no
    restriction); ``ranges`` maps a column to inclusive (low, high) bounds
    (``None`` is no bound).  A null value fails any active condition.
    """
    cond = F.lit(True)
    for col, values in (equals or {}).items():
        values = list(values or [])
        if values:
            cond = cond & F.col(col).isin(values)
    for col, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            cond = cond & (F.col(col) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(col) <= F.lit(hi))
    return df.where(cond)


def _sort_cols(value_col: str, keys: Sequence[str], descending: bool = True) -> list[Column]:
    first = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def top_n(agg: DataFrame, value_col: str, keys: Sequence[str], n: int, descending: bool = True, rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` groups by ``value_col`` (nulls last), ties by the group
    keys ascending; ``rank_col`` numbers them 1..n."""
    order = _sort_cols(value_col, keys, descending)
    best = agg.orderBy(*order).limit(n)
    if rank_col:
        best = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return best


def rank_all(agg: DataFrame, value_col: str, keys: Sequence[str], rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Number every group 1..N by ``value_col`` (nulls last), ties by keys."""
    return with_sequential_ids(agg, _sort_cols(value_col, keys, descending), rank_col)


def share_of_total(agg: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """100 * value / total of the (small) aggregate; 0 when the total is 0."""
    total = F.sum(value_col).over(Window.partitionBy())
    return agg.withColumn(out_col, F.when(total != 0, F.lit(100.0) * F.col(value_col) / total).otherwise(F.lit(0.0)))


def leader_flag(agg: DataFrame, value_col: str, key: str, out_col: str = "is_leader") -> DataFrame:
    """True only for the first row by value descending, ties by key."""
    first = F.row_number().over(Window.orderBy(*_sort_cols(value_col, [key])))
    return agg.withColumn(out_col, first == 1)


def latest_year(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Rows of the latest year present, by a join to the one-row maximum."""
    latest = df.agg(F.max(year_col).alias("__latest"))
    return df.join(F.broadcast(latest), F.col(year_col) == F.col("__latest")).drop("__latest")
