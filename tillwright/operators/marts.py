"""Marts: the stored facts, dimensions and aggregates.

Four marts have two forms.  ``semantics="as_written"`` (the default)
reproduces the warehouse's published numbers, including its faults;
``semantics="intended"`` computes what the mart's description says:

* monthly growth: as written ``rev - prev / prev`` (that is ``rev - 1``),
  intended ``(rev - prev) / prev``;
* customer order velocity: as written ``orders / tenure / 30``, intended
  ``orders / (tenure / 30)``;
* order discount ratio: as written ``gross - net / gross``, intended
  ``(gross - net) / gross``;
* promotion results: as written the all-time totals of the promotion's
  category whatever the order's date or status, intended only completed
  orders dated inside the promotion.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.config import DEFAULT_PARAMS, EXCLUDED_ORDER_STATUSES, Params
from tillwright.functions.expressions import (
    as_of_date,
    classify_customer_tier,
    days_between,
    flag,
    month_start,
    round_half_away,
    safe_divide,
)
from tillwright.functions.ranking import with_ranks
from tillwright.functions.windows import running_and_trailing
from tillwright.operators.intermediate import fixed_dimension, int_order_items_enriched
from tillwright.sources.sinks import ensure_checkpoint_dir

AS_WRITTEN = "as_written"
INTENDED = "intended"


def _check_semantics(semantics: str) -> None:
    if semantics not in (AS_WRITTEN, INTENDED):
        raise ValueError(f"semantics must be {AS_WRITTEN!r} or {INTENDED!r}, not {semantics!r}")


def fct_orders(order_totals: DataFrame) -> DataFrame:
    """Every order row of any status with its line revenue, line count and units (0 without lines)."""
    zero2 = F.lit(Decimal("0.00"))
    return order_totals.select(
        "order_id", "customer_id", "order_date", "order_month", "order_year", "order_status",
        "shipping_method", "shipping_address", "shipping_city", "shipping_state", "shipping_zip",
        "subtotal", "tax_amount", "shipping_cost", "total_amount",
        F.coalesce("order_revenue", zero2).cast("decimal(20,2)").alias("order_revenue"),
        F.coalesce("order_revenue_after_discount", zero2).cast("decimal(37,6)").alias("order_revenue_after_discount"),
        F.coalesce("item_count", F.lit(0)).cast("long").alias("line_item_count"),
        F.coalesce("total_quantity", F.lit(0)).cast("long").alias("total_quantity"),
        "is_returned", "is_cancelled", "is_completed",
    )


def fct_order_items(
    stg_order_items: DataFrame,
    int_orders_enriched: DataFrame,
    stg_products: DataFrame,
    stg_subcategories: DataFrame,
    stg_categories: DataFrame,
) -> DataFrame:
    """Enriched lines with their order's customer, dates and status; lines without an order drop out.

    Lines meet their orders first and their products last, so that the
    product's names are added to rows that are not shuffled again.
    """
    o = int_orders_enriched.select(F.col("order_id").alias("_o_key"), "customer_id", "order_date", "order_status")
    li = stg_order_items.join(o, stg_order_items["order_id"] == o["_o_key"], "inner")
    enriched = int_order_items_enriched(
        li, stg_products, stg_subcategories, stg_categories, carried=("customer_id", "order_date", "order_status")
    )
    return enriched.select(
        "order_item_id", "order_id", "product_id", "subcategory_id", "category_id", "customer_id",
        "order_date", month_start("order_date").alias("order_month"), "order_status", "product_name", "sku", "brand",
        "subcategory_name", "category_name", "product_is_active", "quantity", "unit_price",
        "discount_pct", "line_revenue", "line_revenue_after_discount",
    )


def fct_tickets(stg_tickets: DataFrame, stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Tickets with their customer and, where present, their order."""
    c = stg_customers.select(
        F.col("customer_id").alias("_c_key"), F.col("full_name").alias("customer_name"),
        "customer_type", "region", "state",
    )
    o = stg_orders.select(
        F.col("order_id").alias("_o_key"), "order_date", "order_status",
        F.col("total_amount").alias("order_total_amount"),
    )
    t = stg_tickets
    joined = t.join(c, t["customer_id"] == c["_c_key"], "left").join(o, t["order_id"] == o["_o_key"], "left")
    return joined.select(
        "ticket_id", "customer_id", "order_id", "issue_type", "priority", "ticket_status",
        "ticket_description", F.col("created_at").alias("ticket_created_at"), "resolved_at",
        "resolution_hours", "customer_name", "customer_type", "region", "state", "order_date",
        "order_status", "order_total_amount",
        F.col("resolved_at").isNotNull().alias("is_resolved"),
        flag(F.col("priority") == "high").alias("is_high_priority"),
    )


# Movement types that add stock and that remove it; others (adjustment,
# transfer_in, unknown spellings) count in neither column.
STOCK_IN_TYPES = ("receipt", "return", "adjustment_in")
STOCK_OUT_TYPES = ("sale", "adjustment_out", "transfer_out")


def fct_inventory_transactions(
    stg_inventory_transactions: DataFrame, stg_products: DataFrame, stg_warehouses: DataFrame
) -> DataFrame:
    """Stock movements with product and store context and signed in/out quantities."""
    p = stg_products.select(F.col("product_id").alias("_p_key"), "product_name", "sku", "brand")
    w = fixed_dimension(stg_warehouses.select(
        F.col("warehouse_id").alias("_w_key"), "warehouse_name",
        F.col("city").alias("warehouse_city"), F.col("state").alias("warehouse_state"),
    ))
    t = stg_inventory_transactions
    joined = t.join(p, t["product_id"] == p["_p_key"], "left").join(w, t["warehouse_id"] == w["_w_key"], "left")
    kind = F.col("transaction_type")
    zero = F.lit(0).cast("long")
    return joined.select(
        "transaction_id", "product_id", "warehouse_id", "transaction_type", "quantity",
        "reference_id", "notes", F.col("created_at").alias("transaction_date"), "product_name",
        "sku", "brand", "warehouse_name", "warehouse_city", "warehouse_state",
        F.when(kind.isin(*STOCK_IN_TYPES), F.col("quantity")).otherwise(zero).alias("quantity_in"),
        F.when(kind.isin(*STOCK_OUT_TYPES), F.col("quantity")).otherwise(zero).alias("quantity_out"),
    )


def dim_customers(
    stg_customers: DataFrame,
    int_customer_order_summary: DataFrame,
    int_customer_support_summary: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Every staged customer with order and support history, tier and activity."""
    s = int_customer_order_summary.withColumnRenamed("customer_id", "_s_key")
    t = int_customer_support_summary.select(
        F.col("customer_id").alias("_t_key"), "total_tickets", "open_tickets", "resolved_tickets",
        "avg_resolution_hours", "most_common_issue_type",
    )
    c = stg_customers
    joined = c.join(s, c["customer_id"] == s["_s_key"], "left").join(t, c["customer_id"] == t["_t_key"], "left")
    lifetime = F.coalesce("lifetime_revenue", F.lit(Decimal("0.00"))).cast("decimal(20,2)")
    zero = F.lit(0).cast("long")
    active = days_between("last_order_date", as_of_date(params)) <= params.active_days
    return joined.select(
        "customer_id", "full_name", "first_name", "last_name", "email", "phone", "address", "city",
        "state", "zip", "region", "customer_type", F.col("created_at").alias("signup_date"),
        F.coalesce("total_orders", zero).alias("total_orders"),
        "first_order_date", "last_order_date",
        F.coalesce("customer_tenure_days", F.lit(0)).cast("int").alias("customer_tenure_days"),
        lifetime.alias("lifetime_revenue"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce("total_items_purchased", zero).alias("total_items_purchased"),
        F.coalesce("returned_order_count", zero).alias("returned_order_count"),
        F.coalesce("return_rate", F.lit(0.0)).alias("return_rate"),
        F.coalesce("total_tickets", zero).alias("total_support_tickets"),
        F.coalesce("open_tickets", zero).alias("open_tickets"),
        F.coalesce("resolved_tickets", zero).alias("resolved_tickets"),
        "avg_resolution_hours", "most_common_issue_type",
        classify_customer_tier(lifetime, params).alias("customer_tier"),
        flag(F.col("total_orders") > 0).alias("has_ever_ordered"),
        flag(active).alias("is_active"),
    )


def dim_products(
    int_products_enriched: DataFrame, int_product_sales_summary: DataFrame, int_product_reviews_summary: DataFrame
) -> DataFrame:
    """Every staged product with taxonomy, completed sales and reviews (measures 0 when missing)."""
    s = int_product_sales_summary.select(
        F.col("product_id").alias("_s_key"), "orders_containing_product", "total_units_sold",
        "total_revenue", "total_revenue_after_discount", "last_sold_date",
    )
    r = int_product_reviews_summary.select(
        F.col("product_id").alias("_r_key"), "total_reviews", "verified_reviews", "avg_rating",
        "positive_reviews", "negative_reviews", "verified_purchase_rate", "positive_review_rate",
    )
    p = int_products_enriched
    joined = p.join(s, p["product_id"] == s["_s_key"], "left").join(r, p["product_id"] == r["_r_key"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "product_id", "subcategory_id", "category_id", "product_name", "sku", "brand",
        "product_description", "is_active", "subcategory_name", "category_name", "price_tier",
        "unit_price", "weight_lbs",
        F.coalesce("orders_containing_product", zero).alias("orders_containing_product"),
        F.coalesce("total_units_sold", zero).alias("total_units_sold"),
        F.coalesce("total_revenue", F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce("total_revenue_after_discount", F.lit(Decimal("0.00"))).cast("decimal(37,6)").alias("total_revenue_after_discount"),
        "last_sold_date",
        F.coalesce("total_reviews", zero).alias("total_reviews"),
        F.coalesce("verified_reviews", zero).alias("verified_reviews"),
        "avg_rating",
        F.coalesce("positive_reviews", zero).alias("positive_reviews"),
        F.coalesce("negative_reviews", zero).alias("negative_reviews"),
        F.coalesce("verified_purchase_rate", F.lit(0.0)).alias("verified_purchase_rate"),
        F.coalesce("positive_review_rate", F.lit(0.0)).alias("positive_review_rate"),
    )


def agg_daily_revenue(int_daily_revenue: DataFrame) -> DataFrame:
    """Daily revenue with a trailing seven-row mean and a running total, by date.

    The daily table is keyed by the raw order timestamp, so it grows with
    the orders that carry a time of day.  ``running_and_trailing`` keeps the
    rows spread over many tasks at any size.
    """
    out = running_and_trailing(int_daily_revenue, "order_date", "daily_revenue", 6, "revenue_7d_avg", "cumulative_revenue")
    return out.orderBy(F.col("order_date").asc_nulls_last())


def agg_monthly_revenue(int_daily_revenue: DataFrame, semantics: str = AS_WRITTEN) -> DataFrame:
    """Monthly revenue with the previous month's revenue and month-over-month growth.

    ``as_written`` growth is ``revenue - (prev / prev)``, that is revenue
    minus one; ``intended`` is ``(revenue - prev) / prev``.  Both give 0 when
    the previous month had 0 and null in the first month.
    """
    _check_semantics(semantics)
    monthly = int_daily_revenue.groupBy("order_month").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("unique_customers").alias("total_customer_days"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("daily_revenue").alias("monthly_revenue"),
        F.sum("daily_revenue_after_discount").alias("monthly_revenue_after_discount"),
        F.sum("daily_total_billed").alias("monthly_total_billed"),
    )
    by_month = Window.orderBy(F.col("order_month").asc_nulls_last())
    rev = F.col("monthly_revenue")
    prev = F.lag(rev).over(by_month)
    if semantics == AS_WRITTEN:
        growth = F.when(prev == 0, F.lit(0.0)).otherwise(rev.cast("double") - prev.cast("double") / prev.cast("double"))
    else:
        growth = safe_divide(rev - prev, prev)
    return monthly.select(
        "order_month", "order_count", "total_customer_days", "active_days",
        F.col("monthly_revenue").cast("decimal(20,2)").alias("monthly_revenue"),
        F.col("monthly_revenue_after_discount").cast("decimal(37,6)").alias("monthly_revenue_after_discount"),
        F.col("monthly_total_billed").cast("decimal(20,2)").alias("monthly_total_billed"),
        safe_divide(rev, F.col("active_days")).alias("avg_daily_revenue"),
        prev.cast("decimal(20,2)").alias("prev_month_revenue"),
        growth.alias("mom_revenue_growth_pct"),
    ).orderBy(F.col("order_month").asc_nulls_last())


def agg_product_performance(int_product_sales_summary: DataFrame, int_product_reviews_summary: DataFrame) -> DataFrame:
    """Sold products ranked by revenue, units and rating, overall and within category.

    Ranks are descending, nulls first, with gaps after ties.  They are
    computed by ``with_ranks``, which range-partitions the values instead
    of pulling a whole catalogue (or a whole category) into one task.  The
    grand total for the revenue share is a scalar subquery evaluated once.
    """
    r = int_product_reviews_summary.select(
        F.col("product_id").alias("_r_key"), "total_reviews", "avg_rating", "positive_review_rate",
    )
    s = int_product_sales_summary
    joined = s.join(r, s["product_id"] == r["_r_key"], "left").select(
        *[c for c in s.columns],
        F.coalesce("total_reviews", F.lit(0).cast("long")).alias("total_reviews"),
        "avg_rating",
        F.coalesce("positive_review_rate", F.lit(0.0)).alias("positive_review_rate"),
        F.coalesce("avg_rating", F.lit(0.0)).alias("_rating_key"),
    )
    # The product rows are read by the ranks and the total: store them once
    # in the checkpoint folder so the sales rollup behind them runs once.
    ensure_checkpoint_dir(joined.sparkSession)
    joined = joined.checkpoint()
    # One-row grand total, broadcast to every row (no driver round trip).
    grand_total = F.broadcast(joined.agg(F.sum("total_revenue").alias("_grand_total")))
    ranked = with_ranks(joined, {
        "revenue_rank": ("total_revenue", ()),
        "volume_rank": ("total_units_sold", ()),
        "rating_rank": ("_rating_key", ()),
        "revenue_rank_in_category": ("total_revenue", ("category_id",)),
    })
    return ranked.crossJoin(grand_total).select(
        *s.columns, "total_reviews", "avg_rating", "positive_review_rate",
        "revenue_rank", "volume_rank", "rating_rank", "revenue_rank_in_category",
        safe_divide(F.col("total_revenue"), F.col("_grand_total")).alias("pct_of_total_revenue"),
    ).orderBy("revenue_rank")


def _velocity(total_orders: Column, tenure_days: Column, semantics: str) -> Column:
    t = F.greatest(tenure_days, F.lit(1)).cast("double")
    n = total_orders.cast("double")
    if semantics == AS_WRITTEN:
        return n / t / F.lit(30.0)
    return n / (t / F.lit(30.0))


def customer_lifetime_value(dim_customers: DataFrame, semantics: str = AS_WRITTEN) -> DataFrame:
    """Ordering customers with order velocity and a 12-month revenue projection.

    ``as_written`` velocity is ``orders / max(tenure, 1) / 30`` (900 times
    the intended rate's inverse scale); ``intended`` is
    ``orders / (max(tenure, 1) / 30)``.  The projection is mean order value x
    velocity x 12, rounded half away from zero to cents.
    """
    _check_semantics(semantics)
    opm = _velocity(F.col("total_orders"), F.col("customer_tenure_days"), semantics)
    return dim_customers.where(F.col("has_ever_ordered")).select(
        "customer_id", "full_name", "email", "state", "region", "customer_type", "customer_tier",
        "is_active", "total_orders", "first_order_date", "last_order_date", "customer_tenure_days",
        "lifetime_revenue", "avg_order_value",
        opm.alias("orders_per_month"),
        round_half_away(F.col("avg_order_value") * opm * F.lit(12.0), 2).alias("projected_12mo_revenue"),
        "total_support_tickets", "open_tickets", "avg_resolution_hours", "return_rate",
    ).orderBy(F.col("lifetime_revenue").desc_nulls_first())


# Discount band labels, lowest first.
NO_DISCOUNT = "no discount"
LIGHT_DISCOUNT = "light (<10%)"
MODERATE_DISCOUNT = "moderate (10–20%)"
HEAVY_DISCOUNT = "heavy (20%+)"


def _band(excess_over: Callable[[Decimal], Column], gross: Column, is_zero: Column) -> Column:
    """Band of a ratio decided exactly.

    ``excess_over(edge)`` is (ratio - edge) x gross, exact in decimal, so the
    ratio is below the edge when that product and gross have opposite signs.
    """
    sign = F.signum(gross)

    def below(edge: str) -> Column:
        return (excess_over(Decimal(edge)) * sign) < 0

    return (
        F.when(is_zero, NO_DISCOUNT)
        .when(below("0.1"), LIGHT_DISCOUNT)
        .when(below("0.2"), MODERATE_DISCOUNT)
        .otherwise(HEAVY_DISCOUNT)
    )


def order_margin_analysis(fct_orders: DataFrame, semantics: str = AS_WRITTEN) -> DataFrame:
    """Orders (not pending, not cancelled) with discount amount, ratio and band.

    ``as_written`` ratio is ``gross - net / gross``, so nearly every order is
    heavy; ``intended`` is ``(gross - net) / gross``.  Either is 0 when gross
    is 0.  The band compares the exact decimal ratio with its edges by
    cross-multiplying, so no rounding moves an order across a band.  Orders
    are sorted before these columns are added, which keeps the sorted rows short.
    """
    _check_semantics(semantics)
    orders = fct_orders.where(~F.col("order_status").isin(*EXCLUDED_ORDER_STATUSES)).select(
        "order_id", "customer_id", "order_date", "order_month", "order_status", "shipping_method",
        "order_revenue", "order_revenue_after_discount", "total_amount", "tax_amount", "shipping_cost",
        "line_item_count", "total_quantity", "is_returned", "is_cancelled",
    ).orderBy(F.col("order_date").asc_nulls_last(), F.col("order_id").asc_nulls_last())
    gross = F.col("order_revenue").cast("decimal(16,2)")
    net = F.col("order_revenue_after_discount").cast("decimal(24,6)")
    g, n = F.col("order_revenue").cast("double"), F.col("order_revenue_after_discount").cast("double")
    gross_zero = F.col("order_revenue") == 0
    if semantics == AS_WRITTEN:
        ratio = F.when(gross_zero, F.lit(0.0)).otherwise(g - n / g)

        def excess_over(edge: Decimal) -> Column:
            # (gross - net / gross - edge) x gross
            return gross * gross - net - F.lit(edge) * gross

        is_zero = (gross * gross - net) == 0
    else:
        ratio = F.when(gross_zero, F.lit(0.0)).otherwise((g - n) / g)

        def excess_over(edge: Decimal) -> Column:
            # ((gross - net) / gross - edge) x gross
            return (gross - net) - F.lit(edge) * gross

        is_zero = gross == net
    band = F.when(gross_zero, NO_DISCOUNT).otherwise(_band(excess_over, gross, is_zero))
    return orders.select(
        "order_id", "customer_id", "order_date", "order_month", "order_status", "shipping_method",
        "order_revenue", "order_revenue_after_discount", "total_amount", "tax_amount", "shipping_cost",
        (F.col("order_revenue") - F.col("order_revenue_after_discount")).cast("decimal(37,6)").alias("total_discount_amount"),
        ratio.alias("discount_pct"),
        band.alias("discount_band"),
        "line_item_count", "total_quantity", "is_returned", "is_cancelled",
    )


def agg_customer_cohorts(int_customer_cohorts: DataFrame) -> DataFrame:
    """Buyer cohorts by first-order month, customer type and region.

    Non-buyers are filtered out first, so the conversion rate is always 1.
    The cohort rows hold one row per staged customer row, so distinct
    customer counts are needed (a customer id may repeat).
    """
    c = int_customer_cohorts.where(F.col("cohort_month").isNotNull())
    cid = F.col("customer_id")
    agg = c.groupBy("cohort_month", "customer_type", "region").agg(
        F.countDistinct(cid).alias("cohort_size"),
        F.countDistinct(F.when(F.col("first_order_date").isNotNull(), cid)).alias("customers_with_orders"),
        F.countDistinct(F.when(F.col("is_active_customer"), cid)).alias("active_customers"),
        F.sum(F.coalesce("lifetime_revenue", F.lit(Decimal("0.00")))).alias("cohort_total_revenue"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.coalesce("avg_order_value", F.lit(0.0))).alias("_aov_sum"),
        F.sum(F.coalesce("days_to_first_order", F.lit(0))).alias("_days_sum"),
    )
    rows = F.col("_rows").cast("double")
    return agg.select(
        "cohort_month", "customer_type", "region", "cohort_size", "customers_with_orders",
        "active_customers",
        safe_divide("customers_with_orders", "cohort_size").alias("purchase_conversion_rate"),
        safe_divide("active_customers", "customers_with_orders").alias("retention_rate"),
        F.col("cohort_total_revenue").cast("decimal(20,2)").alias("cohort_total_revenue"),
        (F.col("cohort_total_revenue").cast("double") / rows).alias("cohort_avg_revenue_per_customer"),
        (F.col("_aov_sum") / rows).alias("cohort_avg_order_value"),
        (F.col("_days_sum").cast("double") / rows).alias("avg_days_to_first_order"),
    ).orderBy(
        F.col("cohort_month").asc_nulls_last(), F.col("customer_type").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
    )


PROMOTION_COLUMNS = (
    "promotion_id", "promotion_name", "discount_type", "discount_value", "min_order_amount",
    "applicable_category_id", "start_date", "end_date", "is_active",
)


def agg_promotion_performance(
    stg_promotions: DataFrame,
    int_order_items_enriched: DataFrame,
    int_orders_enriched: DataFrame,
    semantics: str = AS_WRITTEN,
) -> DataFrame:
    """Promotion results over the lines of the promotion's category.

    ``as_written``: all lines of the category, any date or status.  The lines
    are aggregated per category before the (12-row) join, so promotions are
    never joined to raw lines.  ``intended``: only lines joined to completed
    order rows whose order date falls inside the promotion.  Those lines meet
    the promotions in a broadcast equi-join on category with a date range
    condition (promotions are a fixed, small table), then are aggregated per
    promotion.  Neither form filters on ``is_active`` or ``min_order_amount``.
    """
    _check_semantics(semantics)
    promos = stg_promotions.select(*PROMOTION_COLUMNS)
    lines = int_order_items_enriched.where(F.col("category_id").isNotNull())
    measures = [
        F.countDistinct("order_id").alias("orders_in_promo_window"),
        F.countDistinct("order_item_id").alias("line_items_in_promo_window"),
        F.sum("line_revenue").alias("gross_revenue_in_window"),
        F.sum("line_revenue_after_discount").alias("net_revenue_in_window"),
        F.sum("quantity").alias("units_sold_in_window"),
    ]
    if semantics == AS_WRITTEN:
        per_category = lines.groupBy(F.col("category_id").alias("_cat")).agg(*measures)
        joined = promos.join(fixed_dimension(per_category), promos["applicable_category_id"] == F.col("_cat"), "left")
    else:
        orders = int_orders_enriched.where(F.col("order_status") == "completed").select(
            F.col("order_id").alias("_o_key"), F.to_date("order_date").alias("_order_day"),
        )
        dated = lines.join(orders, lines["order_id"] == orders["_o_key"], "inner")
        # Distinct, so a promotion listed twice does not count its lines twice.
        p = fixed_dimension(promos.select(
            F.col("promotion_id").alias("_promo"), F.col("applicable_category_id").alias("_pcat"),
            F.col("start_date").alias("_start"), F.col("end_date").alias("_end"),
        ).distinct())
        in_window = dated.join(
            p,
            (dated["category_id"] == p["_pcat"]) & F.col("_order_day").between(F.col("_start"), F.col("_end")),
            "inner",
        )
        keys = ["_promo", "_pcat", "_start", "_end"]
        per_promo = in_window.groupBy(*keys).agg(*measures)
        same_promotion = (
            promos["promotion_id"].eqNullSafe(per_promo["_promo"])
            & promos["applicable_category_id"].eqNullSafe(per_promo["_pcat"])
            & promos["start_date"].eqNullSafe(per_promo["_start"])
            & promos["end_date"].eqNullSafe(per_promo["_end"])
        )
        joined = promos.join(fixed_dimension(per_promo), same_promotion, "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        *PROMOTION_COLUMNS,
        F.coalesce("orders_in_promo_window", zero).alias("orders_in_promo_window"),
        F.coalesce("line_items_in_promo_window", zero).alias("line_items_in_promo_window"),
        "gross_revenue_in_window", "net_revenue_in_window", "units_sold_in_window",
    ).orderBy(F.col("start_date").desc_nulls_first())
