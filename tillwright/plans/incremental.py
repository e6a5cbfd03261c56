"""Keeping the stored order fact current without rebuilding it.

A merge finds the orders touched by rows synced after the last applied load
time (the watermark): new or changed order rows, new or changed lines, and
lines of products or taxonomy rows that changed, since those joins decide how
often a line counts.  It recomputes those orders from the current sources with
the same model code as a full build and appends them; reading takes each
order's latest rows.  The watermarks (one per source) are recorded after the
rows.  A merge that was stopped is simply run again, and applying rows twice
changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.plans.models import Warehouse
from tillwright.sources.batches import append_batch, current_rows
from tillwright.sources.sinks import ensure_checkpoint_dir

FACT_SOURCES = ("ret_orders", "ret_order_items", "ret_products", "ret_product_subcategories", "ret_product_categories")


def synced_through(warehouse: Warehouse) -> dict[str, int | None]:
    """The latest load time of each source of the fact, in microseconds."""
    parts = [warehouse.raw(s).agg(F.unix_micros(F.max("_fivetran_synced"))).select(F.lit(s), "*") for s in FACT_SOURCES]
    return dict(reduce(DataFrame.union, parts).collect())


def record_watermarks(warehouse: Warehouse, table_path: str, reached: dict[str, int | None]) -> None:
    rows = warehouse.spark.createDataFrame(list(reached.items()), "source string, synced_through long")
    rows.coalesce(1).write.mode("append").parquet(f"{table_path}/watermarks")


def store_fact(warehouse: Warehouse, table_path: str) -> None:
    """Store the order fact of the current sources at a new place and record their watermarks."""
    # Taken first: rows that load while the fact is built are applied by the next merge.
    reached = synced_through(warehouse)
    append_batch(warehouse.fct_orders, f"{table_path}/rows", "order_id")
    record_watermarks(warehouse, table_path, reached)


def changed_order_ids(warehouse: Warehouse, watermarks: dict[str, int | None]) -> DataFrame:
    """Order ids whose fact row may differ from the stored one: one column ``order_id``.

    ``watermarks`` holds the load time already applied of each source, since
    sources load at different times.  Rows loaded at that very time are
    applied again.  The comparison is with a literal, so it reaches the
    Parquet reader and row groups synced earlier are skipped.
    """
    def after(name: str) -> DataFrame:
        synced, watermark = F.col("_fivetran_synced"), watermarks.get(name)
        if watermark is None:
            return warehouse.raw(name).where(synced.isNotNull())
        return warehouse.raw(name).where(synced >= F.timestamp_micros(F.lit(watermark)))

    cats = after("ret_product_categories").select(F.col("id").alias("_cat"))
    subs = after("ret_product_subcategories").select(F.col("id").alias("_sub"))
    subs_of_cats = warehouse.raw("ret_product_subcategories").join(
        F.broadcast(cats), F.col("category_id") == F.col("_cat"), "left_semi"
    ).select(F.col("id").alias("_sub"))
    touched_subs = subs.unionByName(subs_of_cats)
    products = after("ret_products").select(F.col("id").alias("_pid")).unionByName(
        warehouse.raw("ret_products").join(F.broadcast(touched_subs), F.col("subcategory_id") == F.col("_sub"), "left_semi")
        .select(F.col("id").alias("_pid"))
    )
    lines = warehouse.raw("ret_order_items")
    line_orders = after("ret_order_items").select("order_id").unionByName(
        lines.join(products, lines["product_id"] == products["_pid"], "left_semi").select("order_id")
    )
    order_rows = after("ret_orders").select(F.col("id").alias("order_id"))
    return order_rows.unionByName(line_orders).where(F.col("order_id").isNotNull()).distinct()


def merge_fact(warehouse: Warehouse, table_path: str) -> DataFrame:
    """Apply every source row synced after the stored watermark to the stored fact.

    ``warehouse`` reads the current sources.  Returns the stored fact,
    read back, in its own column order.
    """
    spark = warehouse.spark
    ensure_checkpoint_dir(spark)
    reached = synced_through(warehouse)
    applied = spark.read.parquet(f"{table_path}/watermarks").groupBy("source").agg(F.max("synced_through"))
    changed = changed_order_ids(warehouse, dict(applied.collect())).checkpoint()

    def of_changed(name: str) -> DataFrame:
        rows, key = warehouse.raw(name), {"ret_orders": "id", "ret_order_items": "order_id"}.get(name)
        return rows.join(changed.withColumnRenamed("order_id", key), key, "left_semi").select(*rows.columns) if key else rows

    # The full-build model over the rows of the changed orders alone.
    fresh = Warehouse(spark, raw=of_changed).fct_orders.checkpoint()
    append_batch(fresh, f"{table_path}/rows", "order_id", changed)
    record_watermarks(warehouse, table_path, reached)
    return current_rows(spark, f"{table_path}/rows", "order_id")
