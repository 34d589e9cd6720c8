"""The report model over one raw-table folder: natural-key staging, its
dimensions and its measures."""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import report_model as rm
from ledgerline.session import materialize
from ledgerline.sources.tables import CATEGORY_MAP, SALES_RAW, TYPEVENTE_MAP, WILAYA_MAP, read_table


class ReportModel:
    def __init__(self, spark: SparkSession, base_dir: str, french_months: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.french_months = french_months

    @cached_property
    def fact(self) -> DataFrame:
        """The natural-key staged fact, materialised: every report reads it."""
        raw = read_table(self.spark, self.base_dir, SALES_RAW)
        staged = rm.stage_sales_natural(raw, read_table(self.spark, self.base_dir, CATEGORY_MAP))
        return materialize(staged, "report_fact")

    @cached_property
    def calendar(self) -> DataFrame:
        return rm.dim_calendar(self.fact, self.french_months)

    @cached_property
    def products(self) -> DataFrame:
        return rm.dim_product_natural(self.fact)

    @cached_property
    def customers(self) -> DataFrame:
        return rm.dim_customer_natural(self.fact)

    @cached_property
    def typevente(self) -> DataFrame:
        return rm.dim_typevente_natural(self.fact, read_table(self.spark, self.base_dir, TYPEVENTE_MAP))

    @cached_property
    def regions(self) -> DataFrame:
        return rm.dim_wilaya_union(self.fact, read_table(self.spark, self.base_dir, WILAYA_MAP))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_SalesLine": self.fact,
            "dim_date": self.calendar,
            "dim_product": self.products,
            "dim_customer": self.customers,
            "dim_typevente": self.typevente,
            "dim_wilaya": self.regions,
        }


_CACHE: dict[tuple, ReportModel] = {}
_LOCK = threading.Lock()


def report_model_for(spark: SparkSession, base_dir: str, fresh: bool = False) -> ReportModel:
    """The session's report model over ``base_dir``; ``fresh`` builds it again."""
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"))
    with _LOCK:
        if fresh or key not in _CACHE:
            _CACHE[key] = ReportModel(spark, base_dir)
        return _CACHE[key]


def stage_sales_natural(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_model_for(spark, base_dir).fact


def dim_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_model_for(spark, base_dir).calendar


def dim_product_natural(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_model_for(spark, base_dir).products


def dim_customer_natural(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_model_for(spark, base_dir).customers


def dim_typevente_natural(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_model_for(spark, base_dir).typevente


def dim_wilaya_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_model_for(spark, base_dir).regions


def semantic_sales_natural(spark: SparkSession, base_dir: str) -> DataFrame:
    m = report_model_for(spark, base_dir)
    return rm.semantic_sales_natural(m.fact, m.typevente, m.calendar)


def report_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    m = report_model_for(spark, base_dir)
    return rm.report_measures(m.fact, m.typevente)


def report_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    return rm.report_hierarchy(report_model_for(spark, base_dir).fact)


def report_region_category_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return rm.report_region_category_matrix(report_model_for(spark, base_dir).fact)


def revenue_ytd(spark: SparkSession, base_dir: str) -> DataFrame:
    m = report_model_for(spark, base_dir)
    return rm.revenue_ytd(m.fact, m.calendar)


def revenue_last_year(spark: SparkSession, base_dir: str) -> DataFrame:
    m = report_model_for(spark, base_dir)
    return rm.revenue_last_year(m.fact, m.calendar)


def revenue_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    m = report_model_for(spark, base_dir)
    return rm.revenue_yoy(m.fact, m.calendar)


def report_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    m = report_model_for(spark, base_dir)
    return rm.report_slices(m.fact, m.typevente, m.calendar)


def revenue_dense_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    m = report_model_for(spark, base_dir)
    return rm.revenue_dense_rank(m.fact, m.products, m.customers, m.regions)


def category_rank_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return rm.category_rank_by_month(report_model_for(spark, base_dir).fact)


def qa_orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    m = report_model_for(spark, base_dir)
    return rm.qa_orphan_keys(m.fact, m.products, m.customers, m.typevente, m.regions, m.calendar)
