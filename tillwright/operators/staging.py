"""Staging: one cleaned view per raw source.

Every staging model keeps the rows whose tombstone is false or null, renames
the business key to ``<entity>_id``, folds a few labels to a single case and
appends the raw tombstone (``is_deleted``) and the load time
(``fivetran_synced_at``).  Nothing is de-duplicated: replays and repeated
ids pass through, and values are neither trimmed nor null-filled.  The
physical row key and load tags are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.expressions import hour_boundaries_between, not_deleted


def _stage(raw: DataFrame, columns: list[Column | str]) -> DataFrame:
    return raw.where(not_deleted("_fivetran_deleted")).select(
        *columns,
        F.col("_fivetran_deleted").alias("is_deleted"),
        F.col("_fivetran_synced").alias("fivetran_synced_at"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers with a space-joined full name (null if either part is) and folded email, state and type."""
    return _stage(raw, [
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.lower("email").alias("email"),
        "phone",
        "address",
        "city",
        F.upper("state").alias("state"),
        "zip",
        "region",
        F.lower("customer_type").alias("customer_type"),
        "created_at",
        "updated_at",
    ])


def stg_orders(raw: DataFrame) -> DataFrame:
    """Order headers with the status folded to lower case and the shipping state to upper case."""
    return _stage(raw, [
        F.col("id").alias("order_id"),
        "customer_id",
        "order_date",
        F.lower("status").alias("order_status"),
        "shipping_method",
        "shipping_address",
        "shipping_city",
        F.upper("shipping_state").alias("shipping_state"),
        "shipping_zip",
        "subtotal",
        "tax_amount",
        "shipping_cost",
        "total_amount",
        "created_at",
        "updated_at",
    ])


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order lines under their stable names."""
    return _stage(raw, [
        F.col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "line_total",
        "created_at",
    ])


def stg_products(raw: DataFrame) -> DataFrame:
    """Products under the stable contract; the brand arrives as ``brand`` (see ``conform_source``)."""
    return _stage(raw, [
        F.col("id").alias("product_id"),
        "sku",
        F.col("name").alias("product_name"),
        F.col("description").alias("product_description"),
        "subcategory_id",
        "brand",
        "unit_price",
        "weight_lbs",
        "is_active",
        "created_at",
        "updated_at",
    ])


def stg_product_categories(raw: DataFrame) -> DataFrame:
    """Product categories."""
    return _stage(raw, [
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.col("description").alias("category_description"),
        "created_at",
        "updated_at",
    ])


def stg_product_subcategories(raw: DataFrame) -> DataFrame:
    """Product subcategories with their parent category id."""
    return _stage(raw, [
        F.col("id").alias("subcategory_id"),
        "category_id",
        F.col("name").alias("subcategory_name"),
        F.col("description").alias("subcategory_description"),
        "created_at",
        "updated_at",
    ])


def stg_product_reviews(raw: DataFrame) -> DataFrame:
    """Product reviews; out-of-range ratings stay."""
    return _stage(raw, [
        F.col("id").alias("review_id"),
        "product_id",
        "customer_id",
        "rating",
        "review_title",
        "review_text",
        "is_verified_purchase",
        "created_at",
    ])


def stg_inventory(raw: DataFrame) -> DataFrame:
    """Stock level per product and store; negative stock stays."""
    return _stage(raw, [
        F.col("id").alias("inventory_id"),
        "product_id",
        "warehouse_id",
        "quantity_on_hand",
        "reorder_point",
        "reorder_quantity",
        "last_restocked_at",
        "updated_at",
    ])


def stg_inventory_transactions(raw: DataFrame) -> DataFrame:
    """Stock movements with the movement type folded to lower case."""
    return _stage(raw, [
        F.col("id").alias("transaction_id"),
        "product_id",
        "warehouse_id",
        F.lower("transaction_type").alias("transaction_type"),
        "quantity",
        "reference_id",
        "notes",
        "created_at",
    ])


def stg_promotions(raw: DataFrame) -> DataFrame:
    """Promotions with the discount type folded to lower case."""
    return _stage(raw, [
        F.col("id").alias("promotion_id"),
        F.col("name").alias("promotion_name"),
        F.col("description").alias("promotion_description"),
        F.lower("discount_type").alias("discount_type"),
        "discount_value",
        "min_order_amount",
        "applicable_category_id",
        "start_date",
        "end_date",
        "is_active",
        "created_at",
    ])


def stg_tickets(raw: DataFrame) -> DataFrame:
    """Support tickets with folded labels and the hour boundaries crossed until resolution."""
    return _stage(raw, [
        F.col("id").alias("ticket_id"),
        "customer_id",
        "order_id",
        F.lower("issue_type").alias("issue_type"),
        F.lower("priority").alias("priority"),
        F.lower("status").alias("ticket_status"),
        F.col("description").alias("ticket_description"),
        "created_at",
        "resolved_at",
        hour_boundaries_between("created_at", "resolved_at").alias("resolution_hours"),
    ])


def stg_warehouses(raw: DataFrame) -> DataFrame:
    """Stores (a store is a warehouse) with the state folded to upper case."""
    return _stage(raw, [
        F.col("id").alias("warehouse_id"),
        F.col("name").alias("warehouse_name"),
        "address",
        "city",
        F.upper("state").alias("state"),
        "zip",
        "capacity_sqft",
        "is_active",
        "created_at",
    ])


STAGING_MODELS = {
    "stg_customers": ("ret_customers", stg_customers),
    "stg_orders": ("ret_orders", stg_orders),
    "stg_order_items": ("ret_order_items", stg_order_items),
    "stg_products": ("ret_products", stg_products),
    "stg_product_categories": ("ret_product_categories", stg_product_categories),
    "stg_product_subcategories": ("ret_product_subcategories", stg_product_subcategories),
    "stg_product_reviews": ("ret_product_reviews", stg_product_reviews),
    "stg_inventory": ("ret_inventory", stg_inventory),
    "stg_inventory_transactions": ("ret_inventory_transactions", stg_inventory_transactions),
    "stg_promotions": ("ret_promotions", stg_promotions),
    "stg_tickets": ("ret_tickets", stg_tickets),
    "stg_warehouses": ("ret_warehouses", stg_warehouses),
}
