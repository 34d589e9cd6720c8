"""The warehouse model over one folder of raw tables.

:class:`Warehouse` builds each table lazily, once, from the raw extracts:
staging, the purchase quarantine, dimensions, facts, purchase unit costs,
monthly average cost, the inventory ledger and monthly margin.  Tables that
many others read (numbered lines, dimensions, the ledger) are materialised
in the checkpoint folder, so later jobs read them instead of re-deriving
them.  :func:`warehouse_for` keeps one model per session and folder, the way
a dashboard keeps its loaded warehouse.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import dimensions as dims
from ledgerline.operators import facts, inventory, semantic, staging
from ledgerline.operators import mappings as maps
from ledgerline.session import compiled_code, materialize
from ledgerline.sources.tables import RawInputs, load_raw_inputs

DEFAULT_TOLERANCE = 0.01


class PurchaseValidationError(ValueError):
    """Raised when invalid purchase lines exist and dropping is disabled."""


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        raw: RawInputs,
        tolerance: float = DEFAULT_TOLERANCE,
        drop_invalid_purchase_rows: bool = True,
        require_purchases: bool = True,
        staged: tuple[DataFrame, DataFrame] | None = None,
    ):
        """``require_purchases=False`` accepts an empty purchase extract (a
        build without purchases: every sale then lacks stock).  ``staged`` sales
        and purchases are used in place of staging the raw ones."""
        self.spark = spark
        self.raw = raw
        self.tolerance = tolerance
        self.drop_invalid_purchase_rows = drop_invalid_purchase_rows
        self.require_purchases = require_purchases
        self.staged = staged

    # --- lookups -------------------------------------------------------------
    @cached_property
    def categories(self) -> DataFrame:
        return maps.category_lookup(self.spark, self.raw.category_map).cache()

    @cached_property
    def purchase_categories(self) -> DataFrame:
        own = self.raw.purchase_category_map
        return self.categories if own is None else maps.category_lookup(self.spark, own).cache()

    @cached_property
    def regions(self) -> DataFrame:
        return maps.region_lookup(self.spark, self.raw.wilaya_map).cache()

    @cached_property
    def typevente_labels(self) -> DataFrame:
        return maps.typevente_lookup(self.spark, self.raw.typevente_map).cache()

    @cached_property
    def typeachat_labels(self) -> DataFrame:
        return maps.typeachat_lookup(self.spark, self.raw.typeachat_map).cache()

    # --- staging -------------------------------------------------------------
    @cached_property
    def staged_sales(self) -> DataFrame:
        """Staged sales, read from the numbered (materialised) lines."""
        return self.sales_lines.drop("salesline_id")

    @cached_property
    def staged_purchases(self) -> DataFrame:
        """Staged purchases, materialised: quality checks, the quarantine and
        the model all read them."""
        if self.staged:
            return self.staged[1]
        staged = staging.stage_purchases(self.raw.purchases, self.purchase_categories, check_empty=self.require_purchases)
        with compiled_code(self.spark):
            return materialize(staged, "staged_purchases")

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.purchases_quarantine(self.staged_purchases, self.tolerance)

    def check_purchases(self) -> None:
        """With dropping disabled, refuse to build on invalid purchase lines."""
        if not self.drop_invalid_purchase_rows and self.quarantine.limit(1).count() > 0:
            raise PurchaseValidationError(
                "Purchase lines fail validation; enable drop_invalid_purchase_rows to quarantine them"
            )

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Staged sales numbered in source order (``salesline_id``)."""
        if self.staged:
            return facts.number_lines(self.staged[0], "salesline_id", stored=True)
        staging.require_rows(self.raw.sales, "sales_raw")
        with compiled_code(self.spark):
            return facts.number_lines(
                staging.filled_sales(self.raw.sales), "salesline_id", stored=True,
                then=lambda filled: staging.type_sales(filled, self.categories, self.regions),
            )

    @cached_property
    def purchase_lines(self) -> DataFrame:
        """Model purchases (quarantine removed) numbered in source order."""
        self.check_purchases()
        return facts.number_lines(staging.model_purchases(self.staged_purchases, self.tolerance), "purchaseline_id", stored=True)

    # --- dimensions ----------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.sales_lines, self.purchase_lines).cache()

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.sales_lines, self.purchase_lines)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.sales_lines)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return dims.dim_supplier(self.purchase_lines)

    @cached_property
    def dim_wilaya(self) -> DataFrame:
        return dims.dim_wilaya(self.sales_lines).cache()

    @cached_property
    def dim_typevente(self) -> DataFrame:
        defaults = maps.default_label_lookup(self.spark, maps.DEFAULT_TYPEVENTE_LABELS)
        return dims.dim_typevente(self.sales_lines, self.typevente_labels, defaults).cache()

    @cached_property
    def dim_typeachat(self) -> DataFrame:
        defaults = maps.default_label_lookup(self.spark, maps.DEFAULT_TYPEACHAT_LABELS)
        return dims.dim_typeachat(self.purchase_lines, self.typeachat_labels, defaults).cache()

    # --- facts ---------------------------------------------------------------
    @cached_property
    def fact_salesline(self) -> DataFrame:
        return facts.fact_salesline(
            self.sales_lines, self.dim_date, self.dim_product, self.dim_customer, self.dim_typevente, self.dim_wilaya
        )

    @cached_property
    def fact_purchaseline(self) -> DataFrame:
        return facts.fact_purchaseline(
            self.purchase_lines, self.dim_date, self.dim_product, self.dim_supplier, self.dim_typeachat
        )

    # --- inventory -----------------------------------------------------------
    @cached_property
    def purchase_unit_cost_events(self) -> DataFrame:
        return inventory.purchase_unit_cost_events(self.purchase_lines, self.dim_product)

    @cached_property
    def product_month_grid(self) -> DataFrame:
        return inventory.product_month_grid(self.dim_product, self.sales_lines, self.dim_date)

    @cached_property
    def ppm_product_month(self) -> DataFrame:
        return inventory.ppm_product_month(self.product_month_grid, self.purchase_unit_cost_events)

    @cached_property
    def events(self) -> DataFrame:
        return inventory.inventory_events(self.purchase_lines, self.sales_lines)

    @cached_property
    def inventory_event_sequence(self) -> DataFrame:
        return inventory.inventory_event_sequence(self.events, self.dim_product, self.dim_wilaya)

    @cached_property
    def ledger(self) -> DataFrame:
        """``fact_inventory_events``, materialised: many reports read it."""
        built = inventory.inventory_ledger(self.events, self.dim_product, self.dim_wilaya, self.tolerance)
        with compiled_code(self.spark):
            return materialize(built, "fact_inventory_events")

    @cached_property
    def fact_margin_monthly(self) -> DataFrame:
        return inventory.fact_margin_monthly(self.ledger)

    # --- analysis frames -----------------------------------------------------
    # Every dashboard query reads one of these flat frames; each is written
    # once per session so the star joins are not repeated per query.
    @cached_property
    def analysis_sales(self) -> DataFrame:
        """The rows of ``semantic_sales``, not stored: for a single reader of few columns."""
        return semantic.semantic_sales(self.sales_lines, self.dim_product, self.dim_typevente)

    @cached_property
    def semantic_sales(self) -> DataFrame:
        return materialize(self.analysis_sales, "semantic_sales")

    @cached_property
    def semantic_purchases(self) -> DataFrame:
        return materialize(semantic.semantic_purchases(self.purchase_lines, self.dim_product, self.dim_typeachat), "semantic_purchases")

    @cached_property
    def semantic_margin(self) -> DataFrame:
        return materialize(semantic.semantic_margin(self.fact_margin_monthly, self.dim_product, self.dim_wilaya, self.dim_date), "semantic_margin")

    @cached_property
    def semantic_ledger(self) -> DataFrame:
        return materialize(semantic.semantic_ledger(self.ledger, self.dim_date), "semantic_ledger")

    def tables(self) -> dict[str, DataFrame]:
        """The 13 warehouse tables under their stored names."""
        return {
            "dim_date": self.dim_date,
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "dim_typevente": self.dim_typevente,
            "dim_wilaya": self.dim_wilaya,
            "dim_supplier": self.dim_supplier,
            "dim_typeachat": self.dim_typeachat,
            "fact_salesline": self.fact_salesline,
            "fact_purchaseline": self.fact_purchaseline,
            "purchase_unit_cost_events": self.purchase_unit_cost_events,
            "ppm_product_month": self.ppm_product_month,
            "fact_inventory_events": self.ledger,
            "fact_margin_monthly": self.fact_margin_monthly,
        }


_CACHE: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def warehouse_for(
    spark: SparkSession,
    base_dir: str,
    tolerance: float = DEFAULT_TOLERANCE,
    drop_invalid_purchase_rows: bool = True,
    fresh: bool = False,
) -> Warehouse:
    """The session's warehouse model over ``base_dir``, built on first use and,
    with ``fresh``, again from the raw tables as they are now."""
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), tolerance, drop_invalid_purchase_rows)
    with _LOCK:
        wh = _CACHE.get(key)
        if wh is None or fresh:
            wh = Warehouse(spark, load_raw_inputs(spark, base_dir), tolerance, drop_invalid_purchase_rows)
            _CACHE[key] = wh
        return wh


def forget_warehouses() -> None:
    """Drop every cached model (after the raw tables changed)."""
    with _LOCK:
        _CACHE.clear()
