"""The model graph: every staging, intermediate and mart model of one build.

``Warehouse`` reads the raw sources from one folder and exposes each model
as a lazily built, memoised DataFrame attribute.  Asking for one mart builds
only its ancestors, and because each model is built once per ``Warehouse``,
a job that uses several marts shares their common subplans (Spark reuses
identical exchanges within one query).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwright.config import DEFAULT_PARAMS, Params
from tillwright.operators import intermediate as I
from tillwright.operators import marts as M
from tillwright.operators import staging as S
from tillwright.sources.readers import read_source


class Warehouse:
    """All models of one build over the raw tables found by ``raw``.

    ``raw`` maps a source name (``ret_orders``) to its typed DataFrame; by
    default the tables are read from ``source_dir`` under their declared
    schemas.  ``overrides`` replaces individual raw tables, for example a
    product source whose brand column was renamed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        params: Params = DEFAULT_PARAMS,
        raw: Callable[[str], DataFrame] | None = None,
        overrides: dict[str, DataFrame] | None = None,
    ):
        if raw is None and source_dir is None:
            raise ValueError("give a source folder or a raw table reader")
        self.spark = spark
        self.source_dir = source_dir
        self.params = params
        self._raw = raw or (lambda name: read_source(spark, name, source_dir))
        self._overrides = dict(overrides or {})
        self._raw_cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The typed raw table ``name``."""
        if name not in self._raw_cache:
            self._raw_cache[name] = self._overrides[name] if name in self._overrides else self._raw(name)
        return self._raw_cache[name]

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Make ``name`` read ``df`` (a stored copy) instead of computing it.

        Models below it then read the stored copy, so a build shares one
        computation of a model between its marts and its rules.
        """
        if name not in MODEL_PARENTS:
            raise KeyError(f"unknown model {name!r}")
        self.__dict__[name] = df

    def model(self, name: str) -> DataFrame:
        """Any model by name."""
        if name.startswith("ret_"):
            return self.raw(name)
        value = getattr(self, name, None)
        if not isinstance(value, DataFrame):
            raise KeyError(f"unknown model {name!r}")
        return value

    # Staging ------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stg_customers(self.raw("ret_customers"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return S.stg_orders(self.raw("ret_orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return S.stg_order_items(self.raw("ret_order_items"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stg_products(self.raw("ret_products"))

    @cached_property
    def stg_product_categories(self) -> DataFrame:
        return S.stg_product_categories(self.raw("ret_product_categories"))

    @cached_property
    def stg_product_subcategories(self) -> DataFrame:
        return S.stg_product_subcategories(self.raw("ret_product_subcategories"))

    @cached_property
    def stg_product_reviews(self) -> DataFrame:
        return S.stg_product_reviews(self.raw("ret_product_reviews"))

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return S.stg_inventory(self.raw("ret_inventory"))

    @cached_property
    def stg_inventory_transactions(self) -> DataFrame:
        return S.stg_inventory_transactions(self.raw("ret_inventory_transactions"))

    @cached_property
    def stg_promotions(self) -> DataFrame:
        return S.stg_promotions(self.raw("ret_promotions"))

    @cached_property
    def stg_tickets(self) -> DataFrame:
        return S.stg_tickets(self.raw("ret_tickets"))

    @cached_property
    def stg_warehouses(self) -> DataFrame:
        return S.stg_warehouses(self.raw("ret_warehouses"))

    # Intermediate -------------------------------------------------------
    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return I.int_orders_enriched(self.stg_orders)

    @cached_property
    def int_order_items_enriched(self) -> DataFrame:
        return I.int_order_items_enriched(
            self.stg_order_items, self.stg_products, self.stg_product_subcategories, self.stg_product_categories
        )

    @cached_property
    def int_products_enriched(self) -> DataFrame:
        return I.int_products_enriched(self.stg_products, self.stg_product_subcategories, self.stg_product_categories)

    @cached_property
    def repeated_products(self) -> DataFrame:
        return I.repeated_products(self.stg_products, self.stg_product_subcategories, self.stg_product_categories)

    @cached_property
    def order_totals(self) -> DataFrame:
        orders = self.int_orders_enriched.drop("created_at", "updated_at", "order_day_of_week")
        return I.orders_with_line_totals(orders, I.counted_lines(self.stg_order_items, self.repeated_products))

    @cached_property
    def int_customer_order_summary(self) -> DataFrame:
        return I.int_customer_order_summary(self.order_totals)

    @cached_property
    def int_customer_cohorts(self) -> DataFrame:
        return I.int_customer_cohorts(self.stg_customers, self.int_customer_order_summary, self.params)

    @cached_property
    def int_customer_support_summary(self) -> DataFrame:
        return I.int_customer_support_summary(self.stg_tickets)

    @cached_property
    def int_daily_revenue(self) -> DataFrame:
        return I.daily_revenue_from_order_totals(self.order_totals)

    @cached_property
    def int_inventory_status(self) -> DataFrame:
        return I.int_inventory_status(self.stg_inventory, self.stg_products, self.stg_warehouses, self.params)

    @cached_property
    def int_product_reviews_summary(self) -> DataFrame:
        return I.int_product_reviews_summary(self.stg_product_reviews)

    @cached_property
    def int_product_sales_summary(self) -> DataFrame:
        return I.product_sales(self.fct_order_items, self.int_products_enriched)

    # Marts --------------------------------------------------------------
    @cached_property
    def fct_orders(self) -> DataFrame:
        return M.fct_orders(self.order_totals)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return M.fct_order_items(
            self.stg_order_items, self.int_orders_enriched,
            self.stg_products, self.stg_product_subcategories, self.stg_product_categories,
        )

    @cached_property
    def fct_tickets(self) -> DataFrame:
        return M.fct_tickets(self.stg_tickets, self.stg_customers, self.stg_orders)

    @cached_property
    def fct_inventory_transactions(self) -> DataFrame:
        return M.fct_inventory_transactions(self.stg_inventory_transactions, self.stg_products, self.stg_warehouses)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return M.dim_customers(
            self.stg_customers, self.int_customer_order_summary, self.int_customer_support_summary, self.params
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return M.dim_products(
            self.int_products_enriched, self.int_product_sales_summary, self.int_product_reviews_summary
        )

    @cached_property
    def agg_daily_revenue(self) -> DataFrame:
        return M.agg_daily_revenue(self.int_daily_revenue)

    @cached_property
    def agg_monthly_revenue(self) -> DataFrame:
        return M.agg_monthly_revenue(self.int_daily_revenue, M.AS_WRITTEN)

    @cached_property
    def agg_monthly_revenue_intended(self) -> DataFrame:
        return M.agg_monthly_revenue(self.int_daily_revenue, M.INTENDED)

    @cached_property
    def agg_product_performance(self) -> DataFrame:
        return M.agg_product_performance(self.int_product_sales_summary, self.int_product_reviews_summary)

    @cached_property
    def customer_lifetime_value(self) -> DataFrame:
        return M.customer_lifetime_value(self.dim_customers, M.AS_WRITTEN)

    @cached_property
    def customer_lifetime_value_intended(self) -> DataFrame:
        return M.customer_lifetime_value(self.dim_customers, M.INTENDED)

    @cached_property
    def order_margin_analysis(self) -> DataFrame:
        return M.order_margin_analysis(self.fct_orders, M.AS_WRITTEN)

    @cached_property
    def order_margin_analysis_intended(self) -> DataFrame:
        return M.order_margin_analysis(self.fct_orders, M.INTENDED)

    @cached_property
    def agg_customer_cohorts(self) -> DataFrame:
        return M.agg_customer_cohorts(self.int_customer_cohorts)

    @cached_property
    def agg_promotion_performance(self) -> DataFrame:
        return M.agg_promotion_performance(
            self.stg_promotions, self.int_order_items_enriched, self.int_orders_enriched, M.AS_WRITTEN
        )

    @cached_property
    def agg_promotion_performance_intended(self) -> DataFrame:
        return M.agg_promotion_performance(
            self.stg_promotions, self.int_order_items_enriched, self.int_orders_enriched, M.INTENDED
        )


# The thirteen stored marts and the layer (schema suffix) each is stored in.
STORED_MARTS: tuple[tuple[str, str], ...] = (
    ("fct_orders", "marts"),
    ("fct_order_items", "marts"),
    ("fct_tickets", "marts"),
    ("fct_inventory_transactions", "marts"),
    ("dim_customers", "marts"),
    ("dim_products", "marts"),
    ("agg_daily_revenue", "marts"),
    ("agg_monthly_revenue", "marts"),
    ("agg_product_performance", "marts"),
    ("customer_lifetime_value", "marts"),
    ("order_margin_analysis", "marts"),
    ("agg_customer_cohorts", "marketing"),
    ("agg_promotion_performance", "marketing"),
)

# Each model and the models (or raw sources) it reads.
MODEL_PARENTS: dict[str, tuple[str, ...]] = {
    **{f"stg_{s}": (f"ret_{s}",) for s in (
        "customers", "orders", "order_items", "products", "product_categories", "product_subcategories",
        "product_reviews", "inventory", "inventory_transactions", "promotions", "tickets", "warehouses",
    )},
    "int_orders_enriched": ("stg_orders",),
    "int_order_items_enriched": ("stg_order_items", "stg_products", "stg_product_subcategories", "stg_product_categories"),
    "int_products_enriched": ("stg_products", "stg_product_subcategories", "stg_product_categories"),
    "repeated_products": ("stg_products", "stg_product_subcategories", "stg_product_categories"),
    "order_totals": ("int_orders_enriched", "stg_order_items", "repeated_products"),
    "int_customer_order_summary": ("order_totals",),
    "int_customer_cohorts": ("stg_customers", "int_customer_order_summary"),
    "int_customer_support_summary": ("stg_tickets",),
    "int_daily_revenue": ("order_totals",),
    "int_inventory_status": ("stg_inventory", "stg_products", "stg_warehouses"),
    "int_product_reviews_summary": ("stg_product_reviews",),
    "int_product_sales_summary": ("fct_order_items", "int_products_enriched"),
    "fct_orders": ("order_totals",),
    "fct_order_items": (
        "stg_order_items", "int_orders_enriched", "stg_products", "stg_product_subcategories", "stg_product_categories",
    ),
    "fct_tickets": ("stg_tickets", "stg_customers", "stg_orders"),
    "fct_inventory_transactions": ("stg_inventory_transactions", "stg_products", "stg_warehouses"),
    "dim_customers": ("stg_customers", "int_customer_order_summary", "int_customer_support_summary"),
    "dim_products": ("int_products_enriched", "int_product_sales_summary", "int_product_reviews_summary"),
    "agg_daily_revenue": ("int_daily_revenue",),
    "agg_monthly_revenue": ("int_daily_revenue",),
    "agg_product_performance": ("int_product_sales_summary", "int_product_reviews_summary"),
    "customer_lifetime_value": ("dim_customers",),
    "order_margin_analysis": ("fct_orders",),
    "agg_customer_cohorts": ("int_customer_cohorts",),
    "agg_promotion_performance": ("stg_promotions", "int_order_items_enriched", "int_orders_enriched"),
}


def descendants(model: str) -> tuple[str, ...]:
    """Every model that reads ``model`` directly or through others, in build order."""
    below: set[str] = set()
    changed = True
    while changed:
        changed = False
        for name, parents in MODEL_PARENTS.items():
            if name not in below and any(p == model or p in below for p in parents):
                below.add(name)
                changed = True
    return tuple(n for n in MODEL_PARENTS if n in below)
