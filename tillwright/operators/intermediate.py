"""Intermediate models: joins and rollups shared by the marts.

Each function takes staged (or other intermediate) DataFrames and returns a
lazy DataFrame; composing them gives Catalyst one plan per mart, with column
pruning and filter pushdown across the whole chain.

Join strategy: the product taxonomy (12 categories, a few dozen
subcategories) and the store list are fixed-size tables and are broadcast.
Products, customers and orders grow with the data and are left to adaptive
execution, which broadcasts them only when their measured size is under the
broadcast threshold and otherwise uses a sort-merge join with skew splitting
(one product sits on about a tenth of all lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.config import DEFAULT_PARAMS, EXCLUDED_ORDER_STATUSES, Params
from tillwright.functions.expressions import (
    as_of_date,
    day_of_week_sunday_zero,
    days_between,
    flag,
    line_net_revenue,
    month_start,
    price_tier,
    safe_divide,
    year_start,
)


# Types of revenue totals: a sum of money lines, and a sum of exact
# discounted line amounts.  Totals of totals keep these types.
REVENUE_SUM = "decimal(20,2)"
NET_REVENUE_SUM = "decimal(37,6)"


def fixed_dimension(df: DataFrame) -> DataFrame:
    """Mark a table of fixed, known size (taxonomy, stores, promotions) for broadcast."""
    return F.broadcast(df)


def int_orders_enriched(stg_orders: DataFrame) -> DataFrame:
    """Order headers with status flags and calendar parts.

    Flags are true exactly when the status equals the label; a null status
    or another spelling gives false.  Day of week is 0 for Sunday.
    """
    status = F.col("order_status")
    return stg_orders.select(
        "order_id", "customer_id", "order_date", "order_status", "shipping_method",
        "shipping_address", "shipping_city", "shipping_state", "shipping_zip",
        "subtotal", "tax_amount", "shipping_cost", "total_amount", "created_at", "updated_at",
        flag(status == "returned").alias("is_returned"),
        flag(status == "cancelled").alias("is_cancelled"),
        flag(status == "completed").alias("is_completed"),
        month_start("order_date").alias("order_month"),
        year_start("order_date").alias("order_year"),
        day_of_week_sunday_zero("order_date").alias("order_day_of_week"),
    )


def product_taxonomy(stg_products: DataFrame, stg_subcategories: DataFrame, stg_categories: DataFrame) -> DataFrame:
    """Products left-joined to their subcategory and category (ids from the lookup side)."""
    sub = fixed_dimension(stg_subcategories.select(
        F.col("subcategory_id").alias("_sub_key"),
        F.col("subcategory_id").alias("tax_subcategory_id"),
        F.col("category_id").alias("_cat_key"),
        "subcategory_name",
    ))
    cat = fixed_dimension(stg_categories.select(
        F.col("category_id").alias("_cat_key2"),
        F.col("category_id").alias("tax_category_id"),
        "category_name",
    ))
    return (
        stg_products
        .join(sub, stg_products["subcategory_id"] == sub["_sub_key"], "left")
        .join(cat, F.col("_cat_key") == cat["_cat_key2"], "left")
        .drop("_sub_key", "_cat_key2")
    )


def int_products_enriched(stg_products: DataFrame, stg_subcategories: DataFrame, stg_categories: DataFrame) -> DataFrame:
    """Products with taxonomy names and a price tier (never null)."""
    return product_taxonomy(stg_products, stg_subcategories, stg_categories).select(
        "product_id", "sku", "product_name", "product_description", "brand", "unit_price",
        "weight_lbs", "is_active",
        F.col("tax_subcategory_id").alias("subcategory_id"),
        "subcategory_name",
        F.col("tax_category_id").alias("category_id"),
        "category_name",
        price_tier("unit_price").alias("price_tier"),
    )


def int_order_items_enriched(
    stg_order_items: DataFrame,
    stg_products: DataFrame,
    stg_subcategories: DataFrame,
    stg_categories: DataFrame,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Order lines with product and taxonomy context and discount-adjusted revenue.

    The chain ``lines -> products -> subcategories -> categories`` of left
    joins is evaluated as ``lines -> (products -> taxonomy)``: the later join
    conditions only read product columns, so the result is the same, and the
    large line table is joined once.  A line matching several product rows
    yields one row per match.  ``carried`` names further columns of the lines
    to keep.
    """
    products = product_taxonomy(stg_products, stg_subcategories, stg_categories).select(
        F.col("product_id").alias("_p_key"),
        "sku", "product_name", "brand",
        F.col("unit_price").alias("product_unit_price"),
        F.col("is_active").alias("product_is_active"),
        F.col("tax_subcategory_id").alias("subcategory_id"),
        "subcategory_name",
        F.col("tax_category_id").alias("category_id"),
        "category_name",
    )
    lines = stg_order_items.join(products, stg_order_items["product_id"] == products["_p_key"], "left")
    return lines.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct",
        F.col("line_total").alias("line_revenue"),
        line_net_revenue("line_total", "discount_pct").alias("line_revenue_after_discount"),
        "sku", "product_name", "brand", "product_unit_price", "product_is_active",
        "subcategory_id", "subcategory_name", "category_id", "category_name", *carried,
    )


def repeated_products(stg_products: DataFrame, stg_subcategories: DataFrame, stg_categories: DataFrame) -> DataFrame:
    """Product ids with several catalogue rows, each as often as it has rows; usually few or none."""
    rows = product_taxonomy(stg_products, stg_subcategories, stg_categories).groupBy("product_id").agg(F.count(F.lit(1)).cast("int").alias("_rows"))
    return rows.where(F.col("product_id").isNotNull() & (F.col("_rows") > 1)).select(F.explode(F.array_repeat("product_id", F.col("_rows"))).alias("product_id"))


def counted_lines(stg_order_items: DataFrame, repeated_products: DataFrame) -> DataFrame:
    """The revenue and units of the enriched lines, without their product context.

    A line counts once per catalogue row of its product, as it does among the
    enriched lines.  Only the repeated products are needed for that, so the
    lines stay where they are read while that table is small.
    """
    repeats = repeated_products.select(F.col("product_id").alias("_r_key"))
    return stg_order_items.join(repeats, stg_order_items["product_id"] == repeats["_r_key"], "left").select(
        "order_id", "quantity", F.col("line_total").alias("line_revenue"),
        line_net_revenue("line_total", "discount_pct").alias("line_revenue_after_discount"),
    )


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Enriched or counted lines rolled up to one row per order id.

    Shared by the customer summary, the daily revenue and the order fact;
    partial aggregation runs before the shuffle on ``order_id``.
    """
    return lines.groupBy("order_id").agg(
        F.sum("line_revenue").alias("order_revenue"),
        F.sum("line_revenue_after_discount").alias("order_revenue_after_discount"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").alias("total_quantity"),
    )


def orders_with_line_totals(int_orders_enriched: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order row with the totals of its lines (null without lines)."""
    totals = order_line_totals(lines).withColumnRenamed("order_id", "_ot_order_id")
    joined = int_orders_enriched.join(totals, int_orders_enriched["order_id"] == totals["_ot_order_id"], "left")
    return joined.drop("_ot_order_id")


def int_customer_order_summary(order_totals: DataFrame) -> DataFrame:
    """Per-customer order history over orders that are neither pending nor cancelled.

    A repeated order row counts its lines again in the sums; distinct counts
    count each order id once.  ``total_items_purchased`` counts lines, and the
    mean order value only averages orders that have lines.
    """
    joined = order_totals.where(~F.col("order_status").isin(*EXCLUDED_ORDER_STATUSES))
    returned_id = F.when(F.col("is_returned"), F.col("order_id"))
    summary = joined.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("order_revenue").cast(REVENUE_SUM).alias("lifetime_revenue"),
        F.sum("order_revenue_after_discount").cast(NET_REVENUE_SUM).alias("lifetime_revenue_after_discount"),
        F.count("order_revenue").alias("_orders_with_lines"),
        F.sum("item_count").alias("total_items_purchased"),
        F.countDistinct(returned_id).alias("returned_order_count"),
    )
    return summary.select(
        "customer_id",
        "total_orders",
        "first_order_date",
        "last_order_date",
        days_between("first_order_date", "last_order_date").alias("customer_tenure_days"),
        "lifetime_revenue",
        "lifetime_revenue_after_discount",
        (F.col("lifetime_revenue").cast("double") / F.col("_orders_with_lines").cast("double")).alias("avg_order_value"),
        "total_items_purchased",
        "returned_order_count",
        safe_divide("returned_order_count", "total_orders").alias("return_rate"),
    )


def int_customer_cohorts(
    stg_customers: DataFrame, int_customer_order_summary: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Every staged customer with order summary, first-order month and activity flag."""
    s = int_customer_order_summary.select(
        F.col("customer_id").alias("_s_customer_id"),
        "first_order_date", "last_order_date", "total_orders", "lifetime_revenue", "avg_order_value",
    )
    joined = stg_customers.join(s, stg_customers["customer_id"] == s["_s_customer_id"], "left")
    active = days_between("last_order_date", as_of_date(params)) <= params.active_days
    return joined.select(
        "customer_id", "full_name", "email", "customer_type", "state", "region",
        F.col("created_at").alias("signup_date"),
        "first_order_date", "last_order_date", "total_orders", "lifetime_revenue", "avg_order_value",
        month_start("first_order_date").alias("cohort_month"),
        days_between("created_at", "first_order_date").alias("days_to_first_order"),
        flag(active).alias("is_active_customer"),
    )


def int_customer_support_summary(stg_tickets: DataFrame) -> DataFrame:
    """Per-customer ticket counts, mean resolution hours and commonest issue.

    Open, resolved and closed count exact statuses; high priority counts
    exactly ``high``.  The commonest issue skips nulls and a tie goes to the
    lowest value.
    """
    status = F.col("ticket_status")
    return stg_tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(status == "open").alias("open_tickets"),
        F.count_if(status == "resolved").alias("resolved_tickets"),
        F.count_if(status == "closed").alias("closed_tickets"),
        F.count_if(F.col("priority") == "high").alias("high_priority_tickets"),
        (F.sum("resolution_hours").cast("double") / F.count("resolution_hours").cast("double")).alias("avg_resolution_hours"),
        F.min("created_at").alias("first_ticket_date"),
        F.max("created_at").alias("last_ticket_date"),
        F.mode("issue_type", deterministic=True).alias("most_common_issue_type"),
    )


def daily_revenue_from_order_totals(orders_with_totals: DataFrame) -> DataFrame:
    """Completed-order revenue per ``order_date`` value (the raw timestamp).

    ``orders_with_totals`` holds one row per order row (enriched header
    columns) with ``order_revenue`` and ``order_revenue_after_discount``
    summed over the order's lines (null without lines).  Only completed
    rows count.  Shared by the batch model and the streaming job.
    """
    joined = orders_with_totals.where(F.col("order_status") == "completed")
    daily = joined.groupBy("order_date", "order_month").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("order_revenue").cast(REVENUE_SUM).alias("daily_revenue"),
        F.sum("order_revenue_after_discount").cast(NET_REVENUE_SUM).alias("daily_revenue_after_discount"),
        F.sum("total_amount").alias("daily_total_billed"),
        F.countDistinct("shipping_state").alias("distinct_states"),
    )
    return daily.select(
        "order_date", "order_month", "order_count", "unique_customers", "daily_revenue",
        "daily_revenue_after_discount", "daily_total_billed",
        safe_divide("daily_revenue_after_discount", "daily_revenue").alias("avg_discount_factor"),
        "distinct_states",
    )


def int_inventory_status(
    stg_inventory: DataFrame, stg_products: DataFrame, stg_warehouses: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Stock rows with product and store context, reorder flag and days since restock."""
    p = stg_products.select(F.col("product_id").alias("_p_key"), "product_name", "sku", "brand")
    w = fixed_dimension(stg_warehouses.select(
        F.col("warehouse_id").alias("_w_key"),
        "warehouse_name",
        F.col("city").alias("warehouse_city"),
        F.col("state").alias("warehouse_state"),
        F.col("is_active").alias("warehouse_is_active"),
    ))
    joined = (
        stg_inventory
        .join(p, stg_inventory["product_id"] == p["_p_key"], "left")
        .join(w, stg_inventory["warehouse_id"] == w["_w_key"], "left")
    )
    return joined.select(
        "inventory_id", "product_id", "warehouse_id", "quantity_on_hand", "reorder_point",
        "reorder_quantity", "last_restocked_at", "updated_at", "product_name", "sku", "brand",
        "warehouse_name", "warehouse_city", "warehouse_state", "warehouse_is_active",
        flag(F.col("quantity_on_hand") <= F.col("reorder_point")).alias("needs_reorder"),
        days_between("last_restocked_at", as_of_date(params)).alias("days_since_restock"),
    )


def int_product_reviews_summary(stg_product_reviews: DataFrame) -> DataFrame:
    """Per-product review counts, rating statistics and shares of all rows."""
    rating = F.col("rating")
    summary = stg_product_reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("is_verified_purchase")).alias("verified_reviews"),
        (F.sum(rating).cast("double") / F.count(rating).cast("double")).alias("avg_rating"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        F.count_if(rating >= 4).alias("positive_reviews"),
        F.count_if(rating <= 2).alias("negative_reviews"),
        F.min("created_at").alias("first_review_date"),
        F.max("created_at").alias("last_review_date"),
    )
    return summary.select(
        "product_id", "total_reviews", "verified_reviews", "avg_rating", "min_rating", "max_rating",
        "positive_reviews", "negative_reviews",
        safe_divide("verified_reviews", "total_reviews").alias("verified_purchase_rate"),
        safe_divide("positive_reviews", "total_reviews").alias("positive_review_rate"),
        "first_review_date", "last_review_date",
    )


SALES_DESCRIPTORS = (
    "product_id", "product_name", "sku", "brand", "subcategory_id", "subcategory_name",
    "category_id", "category_name", "product_is_active", "price_tier",
)


def int_product_sales_summary(
    int_order_items_enriched: DataFrame, int_orders_enriched: DataFrame, int_products_enriched: DataFrame
) -> DataFrame:
    """Per-product sales over completed orders, from enriched lines and order headers."""
    orders = int_orders_enriched.select(F.col("order_id").alias("_o_key"), "order_date", "order_status")
    lines = int_order_items_enriched.join(orders, int_order_items_enriched["order_id"] == orders["_o_key"], "inner")
    return product_sales(lines, int_products_enriched)


def product_sales(order_lines: DataFrame, int_products_enriched: DataFrame) -> DataFrame:
    """Per-product sales over the lines of completed orders, grouped with the product's descriptive columns.

    ``order_lines`` are enriched lines with their order's date and status, as
    in the line fact.  Lines are summed per product before they meet the price
    tiers, so the lines of a best seller are partly summed where they are
    read.  Orders are counted apart, by ids alone: a product's names then
    never travel with each of its orders.  A product id with several tier rows
    counts its lines once for each.
    """
    tiers = int_products_enriched.groupBy(F.col("product_id").alias("_pe_key"), "price_tier").agg(F.count(F.lit(1)).alias("_tier_rows"))
    completed = order_lines.where(F.col("order_status") == "completed")
    orders = completed.groupBy(F.col("product_id").alias("_so_key")).agg(F.countDistinct("order_id").alias("orders_containing_product"))
    sold = completed.groupBy(*[name for name in SALES_DESCRIPTORS if name != "price_tier"]).agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum("line_revenue").alias("total_revenue"),
        F.sum("line_revenue_after_discount").alias("total_revenue_after_discount"),
        F.max("order_date").alias("last_sold_date"),
    )
    times = F.coalesce("_tier_rows", F.lit(1))
    sums = {name: (F.col(name) * times).cast(sold.schema[name].dataType).alias(name)
            for name in ("total_units_sold", "total_revenue", "total_revenue_after_discount")}
    counted = sold.join(orders, sold["product_id"].eqNullSafe(orders["_so_key"]))
    return counted.join(tiers, sold["product_id"] == tiers["_pe_key"], "left").select(
        *SALES_DESCRIPTORS, "orders_containing_product", *sums.values(), "last_sold_date"
    )
