"""Runnable jobs: each takes a Spark session and the folder holding the raw
source tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler or a notebook calls.  Each builds a
fresh ``Warehouse`` over the folder, so nothing is shared between jobs, and
returns a lazy DataFrame unless the job's purpose is to write tables, in
which case it writes them and returns a summary read back from storage.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.config import DEFAULT_PARAMS, Params
from tillwright.operators import analyses as A
from tillwright.operators import customers, stores
from tillwright.operators import intermediate as I
from tillwright.operators import profiling as P
from tillwright.operators import quality as Q
from tillwright.plans.maintenance import current_state
from tillwright.plans.models import Warehouse
from tillwright.sources.readers import read_source
from tillwright.sources.schemas import SOURCE_NAMES
from tillwright.sources.sinks import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# The item whose stock is checked against plan by default: the best seller.
BEST_SELLING_PRODUCT_ID = 20000000000000


def _wh(spark: SparkSession, source_dir: str, params: Params = DEFAULT_PARAMS) -> Warehouse:
    return Warehouse(spark, source_dir, params)


# Sources and staging ---------------------------------------------------------

def read_source_typed(spark: SparkSession, source_dir: str, name: str = "ret_orders") -> DataFrame:
    """Every row of one raw source under its declared schema."""
    return read_source(spark, name, source_dir)


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live customer rows under stable names, with full name and folded email, state and type."""
    return _wh(spark, source_dir).stg_customers


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live order headers with the status folded to lower case and the shipping state to upper case."""
    return _wh(spark, source_dir).stg_orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live order lines under stable names."""
    return _wh(spark, source_dir).stg_order_items


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live products under their stable names, the brand read from either of its source names."""
    return _wh(spark, source_dir).stg_products


def stg_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live product categories under stable names."""
    return _wh(spark, source_dir).stg_product_categories


def stg_product_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live product subcategories under stable names."""
    return _wh(spark, source_dir).stg_product_subcategories


def stg_product_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live product reviews under stable names; ratings are kept as given."""
    return _wh(spark, source_dir).stg_product_reviews


def stg_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live stock rows per product and store; negative stock is kept."""
    return _wh(spark, source_dir).stg_inventory


def stg_inventory_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live stock movements with the movement type folded to lower case."""
    return _wh(spark, source_dir).stg_inventory_transactions


def stg_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live promotions with the discount type folded to lower case."""
    return _wh(spark, source_dir).stg_promotions


def stg_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live support tickets with folded labels and hours to resolution."""
    return _wh(spark, source_dir).stg_tickets


def stg_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live stores with the state folded to upper case."""
    return _wh(spark, source_dir).stg_warehouses


# Intermediate models -------------------------------------------------------------

def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers with returned, cancelled and completed flags and calendar parts."""
    return _wh(spark, source_dir).int_orders_enriched


def int_order_items_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with product and taxonomy context and revenue after discount."""
    return _wh(spark, source_dir).int_order_items_enriched


def int_products_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with subcategory and category names and a price tier."""
    return _wh(spark, source_dir).int_products_enriched


def int_customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, dates, revenue and returns over orders neither pending nor cancelled."""
    return _wh(spark, source_dir).int_customer_order_summary


def int_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with order summary, first-order month and activity flag."""
    return _wh(spark, source_dir).int_customer_cohorts


def int_customer_support_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: ticket counts by status and priority, resolution hours, commonest issue."""
    return _wh(spark, source_dir).int_customer_support_summary


def int_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed-order revenue per order timestamp value."""
    return _wh(spark, source_dir).int_daily_revenue


def int_inventory_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows with product and store context, reorder flag and days since restock."""
    return _wh(spark, source_dir).int_inventory_status


def int_product_reviews_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: review counts, rating statistics and shares."""
    return _wh(spark, source_dir).int_product_reviews_summary


def int_product_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: completed sales in orders, units and revenue."""
    return _wh(spark, source_dir).int_product_sales_summary


# Marts -------------------------------------------------------------------------

def _stored_mart(spark: SparkSession, source_dir: str, name: str, warehouse_dir: str | None, target: str) -> DataFrame:
    """Build one mart, store it in the place of the previous one, and return the stored rows.

    Without ``warehouse_dir`` it goes to a fresh folder below the cluster's
    checkpoint folder.
    """
    from tillwright.plans.models import STORED_MARTS
    from tillwright.sources.sinks import publish_table, read_table, shared_scratch

    layer, root = dict(STORED_MARTS)[name], warehouse_dir or shared_scratch(spark)
    publish_table(_wh(spark, source_dir).model(name), name, root, target, layer)
    return read_table(spark, root, name, target, layer)


def fct_orders(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Order fact: every order row with line revenue, line count and units (0 without lines)."""
    return _stored_mart(spark, source_dir, "fct_orders", warehouse_dir, target)


def fct_order_items(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Line fact: enriched lines with their order's customer, dates and status."""
    return _stored_mart(spark, source_dir, "fct_order_items", warehouse_dir, target)


def fct_tickets(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Ticket fact with customer and, where present, order context."""
    return _stored_mart(spark, source_dir, "fct_tickets", warehouse_dir, target)


def fct_inventory_transactions(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Stock movement fact with product and store context and in/out quantities."""
    return _stored_mart(spark, source_dir, "fct_inventory_transactions", warehouse_dir, target)


def dim_customers(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Customer dimension with order and support history, tier and activity."""
    return _stored_mart(spark, source_dir, "dim_customers", warehouse_dir, target)


def dim_products(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Product dimension with taxonomy, completed sales and reviews."""
    return _stored_mart(spark, source_dir, "dim_products", warehouse_dir, target)


def agg_daily_revenue(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Daily completed revenue with a trailing seven-row mean and a running total."""
    return _stored_mart(spark, source_dir, "agg_daily_revenue", warehouse_dir, target).orderBy(F.col("order_date").asc_nulls_last())


def agg_monthly_revenue(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Monthly completed revenue with previous month and growth as published (revenue minus one)."""
    return _stored_mart(spark, source_dir, "agg_monthly_revenue", warehouse_dir, target).orderBy(F.col("order_month").asc_nulls_last())


def agg_monthly_revenue_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly completed revenue with growth as (revenue - previous) / previous."""
    return _wh(spark, source_dir).agg_monthly_revenue_intended


def agg_product_performance(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Sold products ranked by revenue, units and rating, overall and within category."""
    return _stored_mart(spark, source_dir, "agg_product_performance", warehouse_dir, target).orderBy(F.col("revenue_rank").asc_nulls_last())


def customer_lifetime_value(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Ordering customers with order velocity and 12-month projection as published."""
    return _stored_mart(spark, source_dir, "customer_lifetime_value", warehouse_dir, target)


def customer_lifetime_value_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordering customers with velocity as orders per 30 days of tenure."""
    return _wh(spark, source_dir).customer_lifetime_value_intended


def order_margin_analysis(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Orders with discount amount, ratio and band, the ratio as published."""
    return _stored_mart(spark, source_dir, "order_margin_analysis", warehouse_dir, target)


def order_margin_analysis_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with discount amount, ratio (gross - net) / gross and band."""
    return _wh(spark, source_dir).order_margin_analysis_intended


def agg_customer_cohorts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Buyer cohorts by first-order month, customer type and region."""
    return _stored_mart(spark, source_dir, "agg_customer_cohorts", warehouse_dir, target)


def agg_promotion_performance(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Promotion results as published: all-time totals of the promotion's category."""
    return _stored_mart(spark, source_dir, "agg_promotion_performance", warehouse_dir, target)


def agg_promotion_performance_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotion results over completed orders dated inside the promotion."""
    return _wh(spark, source_dir).agg_promotion_performance_intended


# Data-quality checks ----------------------------------------------------------------

def check_unique(spark: SparkSession, source_dir: str, model: str = "stg_orders", column: str = "order_id") -> DataFrame:
    """Repeated non-null values of a model's key column, with row counts."""
    return Q.check_unique(_wh(spark, source_dir).model(model), column)


def check_not_null(spark: SparkSession, source_dir: str, model: str = "stg_order_items", column: str = "product_id") -> DataFrame:
    """Rows of a model whose column is null."""
    return Q.check_not_null(_wh(spark, source_dir).model(model), column)


def check_accepted_values(
    spark: SparkSession, source_dir: str, model: str = "stg_orders", column: str = "order_status",
    values: tuple = Q.ORDER_STATUSES,
) -> DataFrame:
    """Non-null values of a column outside an accepted list, with row counts."""
    return Q.check_accepted_values(_wh(spark, source_dir).model(model), column, values)


def check_relationships(
    spark: SparkSession, source_dir: str, child: str = "stg_order_items", column: str = "order_id",
    parent: str = "stg_orders", parent_column: str = "order_id",
) -> DataFrame:
    """Child rows whose non-null key has no parent."""
    w = _wh(spark, source_dir)
    return Q.check_relationships(w.model(child), column, w.model(parent), parent_column)


def check_no_negative_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows with negative quantity on hand, with product and store names."""
    return Q.check_no_negative_inventory(_wh(spark, source_dir).int_inventory_status)


def check_positive_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders whose line revenue is zero or less."""
    return Q.check_positive_revenue(_wh(spark, source_dir).fct_orders)


def check_subtotal_reconciles(spark: SparkSession, source_dir: str, tol: float = 0.01) -> DataFrame:
    """Completed orders whose lines differ from the subtotal by more than ``tol`` of it."""
    w = _wh(spark, source_dir)
    return Q.check_subtotal_reconciles(w.fct_orders, w.fct_order_items, tol)


# Inspection ---------------------------------------------------------------------------

def distinct_values(spark: SparkSession, source_dir: str, model: str = "stg_orders", column: str = "order_status") -> DataFrame:
    """The values a column holds, null included, with row counts."""
    return P.distinct_values(_wh(spark, source_dir).model(model), column)


def profile_labels(spark: SparkSession, source_dir: str, model: str = "ret_orders", column: str = "status") -> DataFrame:
    """Spellings of one label that differ only by case or blanks, and nulls."""
    return P.profile_labels(_wh(spark, source_dir).model(model), column)


def profile_recency(
    spark: SparkSession, source_dir: str, model: str = "stg_orders", column: str = "order_date",
    as_of: date = date(2026, 4, 30), days: int = 180,
) -> DataFrame:
    """Latest value of a date column, its age and the rows in a trailing window."""
    return P.profile_recency(_wh(spark, source_dir).model(model), column, as_of, days)


def profile_join(
    spark: SparkSession, source_dir: str, child: str = "stg_tickets", child_id: str = "ticket_id",
    key: str = "order_id", parent: str = "stg_orders", parent_key: str = "order_id",
) -> DataFrame:
    """Coverage, fan-out and class of a child-to-parent key relationship."""
    w = _wh(spark, source_dir)
    return P.profile_join(w.model(child), child_id, key, w.model(parent), parent_key)


def preview(spark: SparkSession, source_dir: str, model: str = "int_inventory_status", order_by: tuple = ("inventory_id",), n: int = 20) -> DataFrame:
    """First ``n`` rows of a model under a total order, writing nothing."""
    return P.preview(_wh(spark, source_dir).model(model), list(order_by), n)


def check_grain_preserved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether adding ticket context to the enriched orders kept their grain and columns."""
    w = _wh(spark, source_dir)
    after = A.orders_with_ticket_context(w.int_orders_enriched, w.stg_tickets)
    return P.check_grain_preserved(w.int_orders_enriched, after, "order_id")


def source_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Found against declared columns of the twelve sources (reads Parquet footers only)."""
    from tillwright.sources.readers import source_path

    rows = []
    for name in SOURCE_NAMES:
        rows += P.drift_rows(name, spark.read.parquet(source_path(source_dir, name)).schema)
    return spark.createDataFrame(rows, P.DRIFT_SCHEMA)


# Analyses -------------------------------------------------------------------------------

def orders_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly (Monday) order count, billed revenue and distinct customers, all statuses."""
    return A.orders_by_week(_wh(spark, source_dir).fct_orders)


def _windowed_store_orders(w: Warehouse, days: int, anchor) -> DataFrame:
    return A.trailing_window(A.store_orders(w.raw("ret_orders")), days, anchor)


def customer_store_activity(spark: SparkSession, source_dir: str, days: int = 180, anchor=None) -> DataFrame:
    """Per customer and store: orders, mean and largest order value in a trailing window."""
    w = _wh(spark, source_dir)
    return A.customer_store_activity(_windowed_store_orders(w, days, anchor))


def _category_activity(w: Warehouse, windowed: DataFrame) -> DataFrame:
    """Category activity of the orders in the window; only their lines meet products."""
    lines = w.stg_order_items.join(windowed.select("order_id"), "order_id", "left_semi")
    enriched = I.int_order_items_enriched(lines, w.stg_products, w.stg_product_subcategories, w.stg_product_categories)
    return A.customer_store_category_activity(windowed, enriched)


def customer_store_category_activity(spark: SparkSession, source_dir: str, days: int = 180, anchor=None) -> DataFrame:
    """Per customer, store and category: distinct orders in a trailing window."""
    w = _wh(spark, source_dir)
    ensure_checkpoint_dir(spark)
    return _category_activity(w, _windowed_store_orders(w, days, anchor).checkpoint())


def customer_segments(spark: SparkSession, source_dir: str, days: int = 180, anchor=None) -> DataFrame:
    """Customer-store pairs tagged VIP, Big spender or Category-loyal.

    The orders of the window are stored once, since every segment reads them.
    """
    w = _wh(spark, source_dir)
    ensure_checkpoint_dir(spark)
    windowed = _windowed_store_orders(w, days, anchor).checkpoint()
    return A.customer_segments(A.customer_store_activity(windowed), _category_activity(w, windowed), w.stg_warehouses)


def inventory_shipment_variance(
    spark: SparkSession, source_dir: str, product_id: int = BEST_SELLING_PRODUCT_ID, expected: int = 200,
    include_matched: bool = False, warehouse_dir: str | None = None, schema: str = "dev",
) -> DataFrame:
    """Stores whose stock of one item differs from plan, previewed and then stored.

    The first 20 rows in report order are fetched as a preview (the only rows
    brought to the driver); the report is then stored as a table in the
    user's ``schema`` below ``warehouse_dir`` (by default a fresh folder
    below the cluster's checkpoint folder) and returned as stored.
    """
    from tillwright.sources.sinks import publish_table, read_table, shared_scratch

    report = A.inventory_shipment_variance(_wh(spark, source_dir).int_inventory_status, product_id, expected, include_matched)
    for row in report.limit(20).collect():
        log.info("inventory_shipment_variance preview: %s", row.asDict())
    target = warehouse_dir or shared_scratch(spark)
    publish_table(report, "inventory_shipment_variance", target, schema)
    stored = read_table(spark, target, "inventory_shipment_variance", schema)
    return stored.orderBy(F.abs("variance_quantity").desc(), F.col("warehouse_id").asc_nulls_first(),
                          F.col("product_id").asc_nulls_first())


def orders_with_ticket_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its ticket count, open-ticket flag and latest ticket status."""
    w = _wh(spark, source_dir)
    return A.orders_with_ticket_context(w.int_orders_enriched, w.stg_tickets)


def revenue_totals_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue as four models count it, with each total's gap to the daily one."""
    w = _wh(spark, source_dir)
    return A.revenue_totals_by_model(
        w.int_customer_order_summary, w.int_daily_revenue, w.int_product_sales_summary, w.fct_orders
    )


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per day of completed orders (HyperLogLog)."""
    return A.approx_daily_unique_customers(_wh(spark, source_dir).int_orders_enriched)


def data_quality_report(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build every model once (marts into ``warehouse_dir``, by default a fresh
    folder below the cluster's checkpoint folder), then run every declared rule."""
    from tillwright.plans.build import full_mart_build as build
    from tillwright.sources.sinks import shared_scratch

    _summary, report = build(_wh(spark, source_dir), warehouse_dir or shared_scratch(spark))
    return report



def full_mart_build(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, target: str = "dev") -> DataFrame:
    """Build and store the thirteen marts, run the declared rules, and report rows per mart.

    Without ``warehouse_dir`` the marts go to a fresh folder below the
    cluster's checkpoint folder.
    """
    from tillwright.plans.build import full_mart_build as build
    from tillwright.sources.sinks import shared_scratch

    summary, _report = build(_wh(spark, source_dir), warehouse_dir or shared_scratch(spark), target)
    return summary


def replicated_source_snapshot(spark: SparkSession, source_dir: str, name: str = "ret_orders", snapshot_dir: str | None = None) -> DataFrame:
    """Current state of a replicated table, written as a snapshot and read back."""
    from tillwright.plans.maintenance import write_snapshot
    from tillwright.sources.sinks import shared_scratch

    path = write_snapshot(read_source(spark, name, source_dir), snapshot_dir or shared_scratch(spark), name)
    return spark.read.parquet(path)


# Shipments and returns -------------------------------------------------------

def _current(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return current_state(read_source(spark, name, source_dir))


def shipment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units each store should have received of each product, from delivered shipments."""
    return A.shipment_plan(_current(spark, source_dir, "ret_shipments"), _current(spark, source_dir, "ret_shipment_lines"))


def inventory_variance_against_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every store and product whose stock differs from what shipments delivered, largest gap first."""
    w = _wh(spark, source_dir)
    return A.inventory_shipment_variance(
        w.int_inventory_status, None, shipment_plan(spark, source_dir), stores=w.stg_warehouses, products=w.stg_products
    )


def product_defect_rates(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_PARAMS.as_of) -> DataFrame:
    """Defective units returned per unit sold over the trailing year, per product with its vendor.

    Returns of orders that no longer exist are left out, as their sales are.
    """
    tables = (_current(spark, source_dir, name) for name in ("ret_returns", "ret_orders", "ret_order_items", "ret_products", "ret_vendors"))
    return A.product_defect_rates(*tables, as_of)


def returns_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns that no sale supports, with the reason."""
    return A.returns_audit(*(_current(spark, source_dir, name) for name in ("ret_returns", "ret_order_items", "ret_orders")))


# Stock, customers and baskets ------------------------------------------------

def stock_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening and closing stock per product, store and day, worked back from today's count."""
    return A.stock_ledger(*(_current(spark, source_dir, name) for name in ("ret_inventory", "ret_inventory_transactions")))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance."""
    return A.products_bought_together(*(_current(spark, source_dir, name) for name in ("ret_orders", "ret_order_items", "ret_products")))


def customer_churn_scores(spark: SparkSession, source_dir: str, score_date: date = date(2026, 1, 30), horizon: int = 90) -> DataFrame:
    """How likely each customer is to place no order in the days after ``score_date``."""
    from tillwright.operators.churn import customer_churn_scores as scores

    return scores(_current(spark, source_dir, "ret_orders"), score_date, horizon)


def source_version_history(spark: SparkSession, source_dir: str, name: str = "ret_orders", history_dir: str | None = None) -> DataFrame:
    """Every version of a source's rows with the period it was current.

    Adds the source's new versions to the history stored in ``history_dir``
    (by default a fresh folder below the cluster's checkpoint folder) and
    returns the whole history.
    """
    from tillwright.plans.history import record_versions, version_history
    from tillwright.sources.sinks import shared_scratch

    source, path = read_source(spark, name, source_dir), f"{history_dir or shared_scratch(spark)}/{name}_versions"
    record_versions(source, path)
    return version_history(spark.read.schema(source.schema).parquet(path))


def demo_batch_rollback(spark: SparkSession, source_dir: str, batch_id: str = "load_2026_02_17", target_dir: str | None = None) -> DataFrame:
    """Undo a tagged load: write the tagged tables without its rows, and count what went.

    They go to ``target_dir``, by default a fresh folder below the cluster's
    checkpoint folder.
    """
    from tillwright.plans.maintenance import rollback_batch
    from tillwright.sources.sinks import shared_scratch

    return rollback_batch(spark, source_dir, batch_id, target_dir or shared_scratch(spark))


# Stores ----------------------------------------------------------------------

def store_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units to move between stores so that stock meets the shipment plan."""
    return stores.store_transfers(_current(spark, source_dir, "ret_inventory"), shipment_plan(spark, source_dir))


def store_revenue_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods between which a store's daily revenue lastingly rose or fell."""
    return stores.store_revenue_shifts(_current(spark, source_dir, "ret_orders"))


def order_value_percentiles(
    spark: SparkSession, source_dir: str, first_day: date = date(2025, 5, 1), last_day: date = date(2026, 4, 30), summary_dir: str | None = None
) -> DataFrame:
    """Median and high order values per store over a period, answered from stored daily summaries.

    Stores the summaries in ``summary_dir`` (by default a fresh folder below
    the cluster's checkpoint folder); later periods need only these.
    """
    from tillwright.sources.sinks import shared_scratch

    path = f"{summary_dir or shared_scratch(spark)}/order_value_summaries"
    stores.order_value_summaries(_current(spark, source_dir, "ret_orders")).write.mode("overwrite").parquet(path)
    return stores.order_value_percentiles(spark.read.parquet(path), first_day, last_day)


def promotion_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue that each promotion added, against what its category would have sold anyway."""
    from tillwright.operators.promotions import category_days
    from tillwright.operators.promotions import promotion_uplift as uplift

    sales = (_current(spark, source_dir, name) for name in ("ret_orders", "ret_order_items", "ret_products", "ret_product_subcategories"))
    ensure_checkpoint_dir(spark)
    return uplift(_current(spark, source_dir, "ret_promotions"), category_days(*sales))


def demand_forecast(spark: SparkSession, source_dir: str, forecast_date: date = date(2026, 4, 1), horizon: int = 28) -> DataFrame:
    """Units each store will sell of each product in the days after ``forecast_date``, with a likely range."""
    from tillwright.operators.forecast import demand_forecast as forecast

    return forecast(_current(spark, source_dir, "ret_orders"), _current(spark, source_dir, "ret_order_items"), forecast_date, horizon)


# Customers and tables over time ----------------------------------------------

def orders_with_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the customer record that was valid when it was placed."""
    return customers.orders_with_customer_as_of(_current(spark, source_dir, "ret_orders"), read_source(spark, "ret_customers", source_dir))


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day the exact number of customers who ordered that day, in the last week and in the last four weeks."""
    return customers.rolling_active_customers(_current(spark, source_dir, "ret_orders"))


def table_changes(
    spark: SparkSession, source_dir: str, name: str = "ret_orders",
    from_time: datetime = datetime(2026, 2, 1, tzinfo=timezone.utc), to_time: datetime = datetime(2026, 6, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Rows of a source added, removed or changed between two times, and in which columns."""
    from tillwright.plans.changes import table_changes as changes

    return changes(read_source(spark, name, source_dir), from_time, to_time)


def erase_deleted_customers(spark: SparkSession, source_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Write copies of the tables without the personal data of deleted customers, and count what went.

    The copies go to ``cleaned_dir``, by default a fresh folder below the
    cluster's checkpoint folder.
    """
    from tillwright.plans.changes import erase_deleted_customers as erase
    from tillwright.sources.sinks import shared_scratch

    return erase(spark, source_dir, cleaned_dir or shared_scratch(spark))


def overdue_tickets(spark: SparkSession, source_dir: str, hours_allowed: int = 72, output_dir: str | None = None) -> DataFrame:
    """Tickets that passed their deadline unresolved, read as a stream until its end.

    Alerts and the stream's progress stay in ``output_dir`` (by default a fresh
    folder below the cluster's checkpoint folder), where a later run goes on.
    """
    from tillwright.sources.sinks import shared_scratch
    from tillwright.streaming.overdue_tickets import OverdueTickets

    base = output_dir or shared_scratch(spark)
    # A pattern, since a stream takes no single file by its name.
    stream = OverdueTickets(spark, f"{source_dir}/ret_tickets*", f"{base}/alerts", f"{base}/progress", hours_allowed)
    stream.start().awaitTermination()
    return stream.open_alerts()
