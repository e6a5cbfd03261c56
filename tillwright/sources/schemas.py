"""Declared schemas of the replicated source tables.

Each raw table lands from the shop database through a replication
connector: a physical row key, the business ``id``, the table's own columns,
a tombstone flag and a load time.  Column names are lower case and in the
declared order.  Money is ``decimal(10,2)``; timestamps other than the load
time carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
INT = IntegerType()
BOOL = BooleanType()
DATE = DateType()
NTZ = TimestampNTZType()
TS = TimestampType()
MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)
WEIGHT = DecimalType(8, 2)


def _table(*middle: tuple[str, DataType], tail: tuple[tuple[str, DataType], ...] = ()) -> StructType:
    fields = [StructField("ctid_fivetran_id", STRING, False), StructField("id", LONG, True)]
    fields += [StructField(n, t, True) for n, t in middle]
    fields += [StructField("_fivetran_deleted", BOOL, True), StructField("_fivetran_synced", TS, True)]
    fields += [StructField(n, t, True) for n, t in tail]
    return StructType(fields)


SOURCE_SCHEMAS: dict[str, StructType] = {
    "ret_warehouses": _table(
        ("name", STRING), ("address", STRING), ("city", STRING), ("state", STRING),
        ("zip", STRING), ("capacity_sqft", LONG), ("is_active", BOOL), ("created_at", NTZ),
    ),
    "ret_product_categories": _table(
        ("name", STRING), ("description", STRING), ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "ret_product_subcategories": _table(
        ("category_id", LONG), ("name", STRING), ("description", STRING),
        ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "ret_promotions": _table(
        ("name", STRING), ("description", STRING), ("discount_type", STRING),
        ("discount_value", MONEY), ("min_order_amount", MONEY), ("applicable_category_id", LONG),
        ("start_date", DATE), ("end_date", DATE), ("is_active", BOOL), ("created_at", NTZ),
    ),
    "ret_customers": _table(
        ("first_name", STRING), ("last_name", STRING), ("email", STRING), ("phone", STRING),
        ("address", STRING), ("city", STRING), ("state", STRING), ("zip", STRING),
        ("region", STRING), ("customer_type", STRING), ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "ret_products": _table(
        ("sku", STRING), ("name", STRING), ("description", STRING), ("subcategory_id", LONG),
        ("brand", STRING), ("unit_price", MONEY), ("weight_lbs", WEIGHT), ("is_active", BOOL),
        ("created_at", NTZ), ("updated_at", NTZ),
        tail=(("demo_batch_id", STRING), ("vendor_id", LONG)),
    ),
    "ret_inventory": _table(
        ("product_id", LONG), ("warehouse_id", LONG), ("quantity_on_hand", LONG),
        ("reorder_point", LONG), ("reorder_quantity", LONG), ("last_restocked_at", NTZ),
        ("updated_at", NTZ),
        tail=(("demo_batch_id", STRING),),
    ),
    "ret_orders": _table(
        ("customer_id", LONG), ("order_date", NTZ), ("status", STRING), ("shipping_method", STRING),
        ("shipping_address", STRING), ("shipping_city", STRING), ("shipping_state", STRING),
        ("shipping_zip", STRING), ("subtotal", MONEY), ("tax_amount", MONEY),
        ("shipping_cost", MONEY), ("total_amount", MONEY), ("created_at", NTZ), ("updated_at", NTZ),
        tail=(("warehouse_id", LONG), ("demo_batch_id", STRING)),
    ),
    "ret_order_items": _table(
        ("order_id", LONG), ("product_id", LONG), ("quantity", LONG), ("unit_price", MONEY),
        ("discount_pct", PERCENT), ("line_total", MONEY), ("created_at", NTZ),
        tail=(("demo_batch_id", STRING),),
    ),
    "ret_inventory_transactions": _table(
        ("product_id", LONG), ("warehouse_id", LONG), ("transaction_type", STRING),
        ("quantity", LONG), ("reference_id", LONG), ("notes", STRING), ("created_at", NTZ),
    ),
    "ret_tickets": _table(
        ("customer_id", LONG), ("order_id", LONG), ("issue_type", STRING), ("priority", STRING),
        ("status", STRING), ("description", STRING), ("created_at", NTZ), ("resolved_at", NTZ),
    ),
    "ret_product_reviews": _table(
        ("product_id", LONG), ("customer_id", LONG), ("rating", INT), ("review_title", STRING),
        ("review_text", STRING), ("is_verified_purchase", BOOL), ("created_at", NTZ),
    ),
}

# Source tables that the staging layer does not read but that the shipment
# and returns analyses need.
AUXILIARY_SCHEMAS: dict[str, StructType] = {
    "ret_vendors": _table(
        ("name", STRING), ("contact_email", STRING), ("city", STRING), ("state", STRING),
        ("created_at", NTZ),
        tail=(("demo_batch_id", STRING),),
    ),
    "ret_returns": _table(
        ("order_id", LONG), ("order_item_id", LONG), ("product_id", LONG), ("customer_id", LONG),
        ("return_date", DATE), ("quantity", LONG), ("return_reason", STRING), ("notes", STRING),
        ("created_at", NTZ),
        tail=(("demo_batch_id", STRING),),
    ),
    "ret_shipments": _table(
        ("destination_warehouse_id", LONG), ("origin_warehouse_id", LONG),
        ("shipment_date", DATE), ("status", STRING), ("notes", STRING), ("created_at", NTZ),
        tail=(("demo_batch_id", STRING),),
    ),
    "ret_shipment_lines": _table(
        ("shipment_id", LONG), ("product_id", LONG), ("quantity", LONG), ("created_at", NTZ),
        tail=(("demo_batch_id", STRING),),
    ),
}

# Stable name -> other names a drifted source may use for the same column.
COLUMN_ALIASES: dict[str, dict[str, tuple[str, ...]]] = {
    "ret_products": {"brand": ("brand_name",)},
}

# The twelve sources in the order the build reads them.
SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Tables whose rows may carry a load tag that can be rolled back.
BATCH_TAGGED_SOURCES: tuple[str, ...] = ("ret_products", "ret_orders", "ret_order_items", "ret_inventory")


def declared_schema(name: str) -> StructType:
    """The declared schema of a source or auxiliary table."""
    if name in SOURCE_SCHEMAS:
        return SOURCE_SCHEMAS[name]
    if name in AUXILIARY_SCHEMAS:
        return AUXILIARY_SCHEMAS[name]
    raise KeyError(f"unknown source table {name!r}")
