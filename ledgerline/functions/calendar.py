"""Calendar attributes derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full month names of the French report model, January to December.
FRENCH_MONTHS = (
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
)

# Calendar order of the English month names, for sorting facet values.
ENGLISH_MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year(col: Column | str) -> Column:
    return F.year(_c(col)).cast("bigint")


def month_no(col: Column | str) -> Column:
    return F.month(_c(col)).cast("bigint")


def month_name(col: Column | str) -> Column:
    """Full English month name (``February``)."""
    return F.get(F.array(*[F.lit(m) for m in ENGLISH_MONTHS]), F.month(_c(col)) - 1)


def french_month_name(col: Column | str) -> Column:
    names = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    return F.when(_c(col).isNotNull(), F.element_at(names, F.month(_c(col))))


def year_month(col: Column | str) -> Column:
    return F.substring_index(_c(col).cast("date").cast("string"), "-", 2)


def date_key(col: Column | str) -> Column:
    """Integer ``yyyyMMdd``."""
    day = _c(col)
    return (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def quarter(col: Column | str) -> Column:
    return F.when(_c(col).isNotNull(), F.concat(F.lit("Q"), F.quarter(_c(col)).cast("string")))


def calendar_columns(col: Column | str) -> list[Column]:
    """year, month_no, month_name, year_month, date_key; null without a date."""
    return [
        year(col).alias("year"),
        month_no(col).alias("month_no"),
        month_name(col).alias("month_name"),
        year_month(col).alias("year_month"),
        date_key(col).alias("date_key"),
    ]
