"""Analyses built on the models: weekly volume, store activity and segments,
stock against plan and over time, tickets per order, returns, products sold
together, and revenue reconciliation.

Store-level questions need the order's fulfilling store, which the staged
orders do not carry; ``store_orders`` reads it from the raw orders with the
same tombstone rule and status folding as staging.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.config import EXCLUDED_ORDER_STATUSES
from tillwright.functions.expressions import flag, not_deleted, safe_divide, week_start
from tillwright.operators.intermediate import fixed_dimension
from tillwright.sources.sinks import ensure_checkpoint_dir


def orders_by_week(fct_orders: DataFrame) -> DataFrame:
    """Weekly (Monday-start) order count, billed revenue and distinct customers, all statuses."""
    week = week_start("order_date")
    return (
        fct_orders.where(F.col("order_date").isNotNull())
        .groupBy(week.alias("order_week"))
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.sum("total_amount").cast("decimal(20,2)").alias("gross_revenue"),
            F.countDistinct("customer_id").alias("distinct_customers"),
        )
        .orderBy("order_week")
    )


def store_orders(raw_orders: DataFrame) -> DataFrame:
    """Live orders with a fulfilling store that are neither pending nor cancelled.

    Keeps rows whose tombstone is false or null, folds the status to lower
    case and drops rows without a status or a store.
    """
    status = F.lower("status")
    return raw_orders.where(
        not_deleted("_fivetran_deleted")
        & status.isNotNull()
        & ~status.isin(*EXCLUDED_ORDER_STATUSES)
        & F.col("warehouse_id").isNotNull()
    ).select(
        F.col("id").alias("order_id"), "customer_id", "warehouse_id", "order_date", "total_amount",
    )


def trailing_window(orders: DataFrame, days: int = 180, anchor: datetime | date | None = None) -> DataFrame:
    """Orders dated after ``anchor - days`` and at most ``anchor``.

    Without an anchor the latest order date of ``orders`` is used: a
    one-row aggregate broadcast to every task, so nothing is collected.
    """
    if anchor is None:
        latest = F.broadcast(orders.agg(F.max("order_date").alias("_anchor")))
        orders = orders.crossJoin(latest)
        end: Column = F.col("_anchor")
    else:
        end = F.lit(anchor).cast("timestamp_ntz")
    start = end - F.make_dt_interval(days=F.lit(days))
    kept = orders.where((F.col("order_date") > start) & (F.col("order_date") <= end))
    return kept.drop("_anchor") if anchor is None else kept


def customer_store_activity(windowed_orders: DataFrame) -> DataFrame:
    """Per customer and store: order rows, mean and largest order value in the window."""
    amount = F.col("total_amount")
    return windowed_orders.groupBy("customer_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        (F.sum(amount).cast("double") / F.count(amount).cast("double")).alias("avg_transaction_value"),
        F.max(amount).alias("max_transaction_value"),
    )


def customer_store_category_activity(windowed_orders: DataFrame, int_order_items_enriched: DataFrame) -> DataFrame:
    """Per customer, store and category: distinct windowed orders holding a line of the category."""
    lines = int_order_items_enriched.where(F.col("category_id").isNotNull()).select(
        F.col("order_id").alias("_l_order_id"), "category_id", "category_name",
    )
    joined = windowed_orders.join(lines, windowed_orders["order_id"] == lines["_l_order_id"], "inner")
    return joined.groupBy("customer_id", "warehouse_id", "category_id", "category_name").agg(
        F.countDistinct("order_id").alias("category_transaction_count")
    )


def customer_segments(
    activity: DataFrame,
    category_activity: DataFrame,
    stg_warehouses: DataFrame,
    vip_mean: float = 100,
    vip_min_orders: int = 3,
    big_spender_max: float = 300,
    loyal_min_orders: int = 10,
) -> DataFrame:
    """Customer-store pairs tagged VIP, Big spender or Category-loyal; a pair may be in several.

    VIP: mean order value above ``vip_mean`` with at least ``vip_min_orders``
    orders.  Big spender: largest order above ``big_spender_max``.
    Category-loyal: at least ``loyal_min_orders`` orders in one category, one
    row per such category.  Pairs in no segment are absent.
    """
    stores = fixed_dimension(stg_warehouses.select(F.col("warehouse_id").alias("_w_key"), F.col("warehouse_name").alias("store_name")))
    measures = ["transaction_count", "avg_transaction_value", "max_transaction_value"]
    vip = activity.where(
        (F.col("avg_transaction_value") > F.lit(float(vip_mean))) & (F.col("transaction_count") >= vip_min_orders)
    ).select("customer_id", "warehouse_id", F.lit("VIP").alias("segment_name"), *measures,
             F.lit(None).cast("string").alias("category"), F.lit(None).cast("long").alias("category_transaction_count"))
    big = activity.where(F.col("max_transaction_value") > F.lit(big_spender_max).cast("decimal(10,2)")).select(
        "customer_id", "warehouse_id", F.lit("Big spender").alias("segment_name"), *measures,
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("long").alias("category_transaction_count"))
    loyal_cats = category_activity.where(F.col("category_transaction_count") >= loyal_min_orders).select(
        F.col("customer_id").alias("_c"), F.col("warehouse_id").alias("_w"),
        F.col("category_name").alias("category"), "category_transaction_count",
    )
    loyal = loyal_cats.join(
        activity,
        loyal_cats["_c"].eqNullSafe(activity["customer_id"]) & loyal_cats["_w"].eqNullSafe(activity["warehouse_id"]),
        "inner",
    ).select("customer_id", "warehouse_id", F.lit("Category-loyal").alias("segment_name"), *measures,
             "category", "category_transaction_count")
    tagged = vip.unionByName(big).unionByName(loyal)
    named = tagged.join(stores, tagged["warehouse_id"] == stores["_w_key"], "left")
    return named.select(
        "customer_id", "warehouse_id", "store_name", "segment_name", *measures, "category", "category_transaction_count",
    )


def shipment_plan(shipments: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Expected units per destination store and product, from delivered, live shipments."""
    delivered = shipments.where(
        not_deleted("_fivetran_deleted") & (F.lower(F.trim("status")) == "delivered")
    ).select(F.col("id").alias("_s_id"), "destination_warehouse_id")
    lines = shipment_lines.where(not_deleted("_fivetran_deleted"))
    joined = lines.join(delivered, lines["shipment_id"] == delivered["_s_id"], "inner")
    return joined.groupBy(
        F.col("destination_warehouse_id").alias("warehouse_id"), "product_id"
    ).agg(
        F.sum("quantity").alias("expected_quantity"),
        F.countDistinct("shipment_id").alias("shipment_count"),
    )


def inventory_shipment_variance(
    int_inventory_status: DataFrame,
    product_id: int | None = 20000000000000,
    expected: int | DataFrame = 200,
    include_matched: bool = False,
    stores: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Stores whose stock of an item differs from what was expected, with the direction.

    ``expected`` is either one quantity for every store or a plan with
    ``warehouse_id``, ``product_id`` and ``expected_quantity`` (see
    ``shipment_plan``); against a plan a store or item missing on either side
    counts as 0 there.  ``stores`` and ``products`` (staged) then name what
    has no stock row.  Equal rows appear only with ``include_matched``.
    """
    stock = int_inventory_status
    if product_id is not None:
        stock = stock.where(F.col("product_id") == F.lit(product_id))
    if isinstance(expected, DataFrame):
        plan = expected
        if product_id is not None:
            plan = plan.where(F.col("product_id") == F.lit(product_id))
        plan = plan.select(F.col("warehouse_id").alias("_pw"), F.col("product_id").alias("_pp"), "expected_quantity")
        # A store may list an item twice; the plan holds for both rows together.
        stock = stock.where(F.col("quantity_on_hand").isNotNull()).groupBy("warehouse_id", "product_id").agg(
            *[F.min(name).alias(name) for name in ("warehouse_name", "warehouse_city", "product_name")], F.sum("quantity_on_hand").alias("quantity_on_hand")
        )
        joined = stock.join(
            plan, (stock["warehouse_id"] == plan["_pw"]) & (stock["product_id"] == plan["_pp"]), "full_outer"
        )
        rows = joined.select(
            F.coalesce("warehouse_id", "_pw").alias("warehouse_id"),
            F.coalesce("product_id", "_pp").alias("product_id"),
            "warehouse_name", "warehouse_city", "product_name",
            F.coalesce("quantity_on_hand", F.lit(0).cast("long")).alias("actual_quantity"),
            F.coalesce("expected_quantity", F.lit(0).cast("long")).cast("long").alias("expected_quantity"),
        )
        if stores is not None and products is not None:
            places = fixed_dimension(stores.groupBy("warehouse_id").agg(F.min("warehouse_name").alias("_store"), F.min("city").alias("_city")))
            items = products.groupBy("product_id").agg(F.min("product_name").alias("_item"))
            rows = rows.join(places, "warehouse_id", "left").join(items, "product_id", "left").select(
                "warehouse_id", "product_id", F.coalesce("warehouse_name", "_store").alias("warehouse_name"),
                F.coalesce("warehouse_city", "_city").alias("warehouse_city"), F.coalesce("product_name", "_item").alias("product_name"),
                "actual_quantity", "expected_quantity",
            )
    else:
        rows = stock.where(F.col("quantity_on_hand").isNotNull()).select(
            "warehouse_id", "product_id", "warehouse_name", "warehouse_city", "product_name",
            F.col("quantity_on_hand").alias("actual_quantity"),
            F.lit(int(expected)).cast("long").alias("expected_quantity"),
        )
    variance = F.col("actual_quantity") - F.col("expected_quantity")
    rows = rows.withColumn("variance_quantity", variance)
    if not include_matched:
        rows = rows.where(F.col("variance_quantity") != 0)
    direction = (
        F.when(F.col("variance_quantity") > 0, "over-count")
        .when(F.col("variance_quantity") < 0, "under-count")
        .otherwise("matched")
    )
    return rows.select(
        "warehouse_id", "product_id", "warehouse_name", "warehouse_city", "product_name",
        "actual_quantity", "expected_quantity", "variance_quantity", direction.alias("variance_direction"),
    ).orderBy(F.abs("variance_quantity").desc(), F.col("warehouse_id").asc_nulls_first(), F.col("product_id").asc_nulls_first())


def orders_with_ticket_context(int_orders_enriched: DataFrame, stg_tickets: DataFrame) -> DataFrame:
    """Every order row with its ticket count, an open-ticket flag and the latest ticket's status.

    Tickets are rolled up per order first (tickets without an order are
    ignored), then left-joined, so the order grain is kept.  The latest
    ticket is the one with the greatest ``(created_at, ticket_id)``, nulls
    counting as least; two versions of one ticket with the same creation
    time are told apart by the greater status, so the result is determined.
    """
    per_order = stg_tickets.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("_t_order_id")).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.bool_or(F.coalesce(F.col("ticket_status") == "open", F.lit(False))).alias("has_open_ticket_flag"),
        F.max_by("ticket_status", F.struct("created_at", "ticket_id", "ticket_status")).alias("last_ticket_status"),
    )
    o = int_orders_enriched
    joined = o.join(per_order, o["order_id"] == per_order["_t_order_id"], "left")
    return joined.select(
        *o.columns,
        F.coalesce("ticket_count", F.lit(0).cast("long")).alias("ticket_count"),
        flag(F.col("has_open_ticket_flag")).alias("has_open_ticket_flag"),
        "last_ticket_status",
    )


def product_defect_rates(
    returns: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    vendors: DataFrame,
    as_of: date,
    days: int = 365,
    high_rate: float = 0.2,
) -> DataFrame:
    """Defective returned units over units sold per product, with its vendor.

    Takes the five tables in their current state, so that replays and older
    versions count once on neither side.  Both sides cover the trailing
    ``days`` up to ``as_of``; sales leave out pending and cancelled orders,
    and returns need an order that still exists.  A product is flagged when its
    rate is above ``high_rate``.  Each side is aggregated per product before
    the two are joined.
    """
    end = F.lit(as_of)
    start = F.date_sub(end, days)
    day = F.to_date("order_date")
    placed = real_orders(orders).where((day > start) & (day <= end)).select(F.col("id").alias("order_id"))
    sold = order_items.join(placed, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    defective = (
        returns.where((F.lower(F.trim("return_reason")) == "defective") & (F.col("return_date") > start) & (F.col("return_date") <= end))
        .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .groupBy("product_id").agg(F.sum("quantity").alias("defective_units"))
    )
    units = {name: F.coalesce(name, F.lit(0)).alias(name) for name in ("units_sold", "defective_units")}
    rates = sold.join(defective, "product_id", "full_outer").select("product_id", *units.values())
    named = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "vendor_id")
    makers = vendors.select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name"))
    rate = F.try_divide(F.col("defective_units").cast("double"), F.col("units_sold"))
    return rates.join(named, "product_id", "left").join(makers, "vendor_id", "left").select(
        "product_id", "product_name", "vendor_id", "vendor_name", "units_sold", "defective_units",
        rate.alias("defect_rate"), flag(rate > F.lit(high_rate)).alias("is_high_defect_rate"),
    )


def revenue_totals_by_model(
    int_customer_order_summary: DataFrame,
    int_daily_revenue: DataFrame,
    int_product_sales_summary: DataFrame,
    fct_orders: DataFrame,
) -> DataFrame:
    """Total revenue as four models count it, with each total's gap to the daily total.

    The customer summary also counts returned, processing, shipped and
    delivered orders, while daily and product revenue count only completed
    orders, so the totals need not agree.
    """
    def total(df: DataFrame, column: str, model: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,2)").alias("revenue_total")).select(
            F.lit(model).alias("model"), "revenue_total"
        )

    daily_total = F.broadcast(int_daily_revenue.agg(
        F.coalesce(F.sum("daily_revenue"), F.lit(0)).cast("decimal(20,2)").alias("_daily_total")
    ))
    rows = (
        total(int_customer_order_summary, "lifetime_revenue", "int_customer_order_summary")
        .unionByName(total(int_daily_revenue, "daily_revenue", "int_daily_revenue"))
        .unionByName(total(int_product_sales_summary, "total_revenue", "int_product_sales_summary"))
        .unionByName(total(fct_orders.where(F.col("is_completed")), "order_revenue", "fct_orders"))
    )
    return rows.crossJoin(daily_total).select(
        "model", "revenue_total", (F.col("revenue_total") - F.col("_daily_total")).cast("decimal(20,2)").alias("gap_to_daily")
    )


def approx_daily_unique_customers(int_orders_enriched: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct customers per ``order_date`` value of completed orders.

    HyperLogLog sketches merge across partitions, so a day with very many
    orders never gathers its customer ids in one place.  They start sparse, so
    the many order times with few customers stay small.  The default size
    (under 1% standard deviation) keeps estimates well inside 5% of the exact
    count.
    """
    return (
        int_orders_enriched.where(F.col("order_status") == "completed")
        .groupBy("order_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_bits)).alias("approx_unique_customers"))
    )


def returns_audit(returns: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Returns that no sale supports, one row per return with at least one flag set.

    Takes the three tables in their current state.  A return is flagged when
    its line is unknown, names another product, belongs to an order placed
    after the return, or has more units returned in all than were sold.  A
    comparison with a missing value flags nothing.
    """
    lines = order_items.select(
        F.col("id").alias("_line"), F.col("product_id").alias("_sold_product"), F.col("order_id").alias("_order"),
        F.col("quantity").alias("sold_quantity"),
    )
    placed = orders.select(F.col("id").alias("_placed"), F.to_date("order_date").alias("_sold_on"))
    per_line = returns.groupBy(F.col("order_item_id").alias("_returned")).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("_units"))
    known = F.col("_line").isNotNull()
    audited = (
        returns.join(lines, F.col("order_item_id") == F.col("_line"), "left")
        .join(placed, F.col("_order") == F.col("_placed"), "left")
        .join(per_line, F.col("order_item_id") == F.col("_returned"), "left")
        .select(
            F.col("id").alias("return_id"), "order_item_id", "product_id", "quantity", "sold_quantity",
            F.when(known, F.col("_units")).alias("returned_quantity"),
            F.col("_line").isNull().alias("is_unknown_line"),
            F.coalesce(F.col("product_id") != F.col("_sold_product"), F.lit(False)).alias("is_wrong_product"),
            F.coalesce(F.col("return_date") < F.col("_sold_on"), F.lit(False)).alias("is_before_sale"),
            F.coalesce(known & (F.col("_units") > F.col("sold_quantity")), F.lit(False)).alias("is_over_returned"),
        )
    )
    return audited.where("is_unknown_line OR is_wrong_product OR is_before_sale OR is_over_returned")


def real_orders(orders: DataFrame) -> DataFrame:
    """Orders with a status other than pending and cancelled, whatever its case and stray blanks."""
    return orders.where(~F.lower(F.trim("status")).isin(*EXCLUDED_ORDER_STATUSES))


def stock_ledger(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Opening and closing stock per product, store and day with a movement.

    Takes both tables in their current state.  Stock is only counted today, so
    a day's closing is that count less whatever moved on later days.  Movements
    are summed per day before anything is ordered: a product that moves all
    the time has at most one row per store and day.  Both levels are null
    where no stock is counted.
    """
    place = ["product_id", "warehouse_id"]
    counted = inventory.groupBy(*place).agg(F.sum("quantity_on_hand").alias("_counted"))
    days = (
        movements.where("product_id IS NOT NULL AND warehouse_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(*place, F.to_date("created_at").alias("movement_date"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).alias("units_in"),
            F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).alias("units_out"),
        )
    )
    later = Window.partitionBy(*place).orderBy(F.desc("movement_date")).rowsBetween(Window.unboundedPreceding, -1)
    moved_later = F.coalesce(F.sum(F.col("units_in") - F.col("units_out")).over(later), F.lit(0))
    closing = F.col("_counted") - F.col("_moved_later")
    return days.withColumn("_moved_later", moved_later).join(counted, place, "left").select(
        *place, "movement_date", (closing - F.col("units_in") + F.col("units_out")).alias("opening_quantity"),
        "units_in", "units_out", closing.alias("closing_quantity"),
    )


def products_bought_together(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that shares an order, with how much more often than chance it does.

    Takes the three tables in their current state.  An order's basket is the
    set of products on its lines.  ``lift`` compares the baskets with both
    products to what two unrelated products as common as these would share.
    Baskets are stored once, since pairs, product counts and the total all
    read them.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    counted = real_orders(orders).select(F.col("id").alias("order_id"))
    baskets = (
        order_items.where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
        .join(counted, "order_id", "left_semi").checkpoint()
    )
    pairs = (
        baskets.withColumnRenamed("product_id", "product_id_a")
        .join(baskets.withColumnRenamed("product_id", "product_id_b"), "order_id")
        .where("product_id_a < product_id_b")
        .groupBy("product_id_a", "product_id_b").agg(F.count("*").alias("orders_together"))
    )
    # Every product in a basket, with its name where it has one.
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).join(
        products.select(F.col("id").alias("product_id"), "name"), "product_id", "left"
    )
    for side in ("a", "b"):
        pairs = pairs.join(sold.toDF(f"product_id_{side}", f"orders_{side}", f"product_name_{side}"), f"product_id_{side}")
    total = baskets.agg(F.count_distinct("order_id").cast("double").alias("_baskets"))
    lift = F.col("orders_together") * F.col("_baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(total)).select(
        "product_id_a", "product_id_b", "product_name_a", "product_name_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )
