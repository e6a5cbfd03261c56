"""Completed-order daily revenue kept current while orders and lines stream in.

Order rows and line rows arrive as files in two folders.  Both are read as
one file stream and staged exactly as in batch (tombstoned rows dropped,
labels folded; lines enriched with the product lookups, read in batch).
A streaming aggregation keyed by order id keeps, in Spark's state store,
each order's line totals and its live order rows.  In update mode every
micro-batch hands over only the orders whose state changed, with their
complete current state, so a late line or a late order row (old date, late
arrival) simply updates its order; no event-time watermark drops anything.

Each micro-batch appends the changed orders (one row per order row, with the
order's line totals).  Reading the result takes each order's latest rows and sums
them per day as the batch model does.  A batch retried after a stop appends the
same orders again, which replace themselves: nothing is lost or counted twice.
After all input is consumed the result equals the batch model over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.operators import intermediate as I
from tillwright.operators import staging as S
from tillwright.sources.batches import append_batch, current_rows
from tillwright.sources.readers import conform_source
from tillwright.sources.schemas import declared_schema

STATIC_SOURCES = ("ret_products", "ret_product_subcategories", "ret_product_categories")
TOTALS = ("order_revenue", "order_revenue_after_discount", "item_count", "total_quantity")


class DailyRevenueStream:
    """A restartable stream that keeps daily revenue current.

    ``static`` maps the product and taxonomy source names to their typed
    DataFrames, read in batch as lookups.  ``orders_table`` is where the order
    rows with their totals go; ``checkpoint_dir`` holds the stream's progress
    and state.
    """

    def __init__(
        self,
        spark: SparkSession,
        orders_dir: str,
        items_dir: str,
        static: dict[str, DataFrame],
        orders_table: str,
        checkpoint_dir: str,
    ):
        self.spark = spark
        self.orders_dir = orders_dir
        self.items_dir = items_dir
        self.static = static
        self.orders_table = orders_table
        self.checkpoint_dir = checkpoint_dir

    # Reading and per-order state -------------------------------------------
    def _read(self, name: str, folder: str, max_files_per_trigger: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(declared_schema(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return conform_source(reader.parquet(folder), declared_schema(name), table=name)

    def order_state(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Streaming per-order state: line totals and the live, enriched order rows."""
        orders = I.int_orders_enriched(S.stg_orders(self._read("ret_orders", self.orders_dir, max_files_per_trigger)))
        lines = I.int_order_items_enriched(
            S.stg_order_items(self._read("ret_order_items", self.items_dir, max_files_per_trigger)),
            S.stg_products(self.static["ret_products"]),
            S.stg_product_subcategories(self.static["ret_product_subcategories"]),
            S.stg_product_categories(self.static["ret_product_categories"]),
        )
        order_rows = orders.select("order_id", F.struct(*orders.columns).alias("_order_row"))
        line_rows = lines.select(
            "order_id", "line_revenue", "line_revenue_after_discount", "quantity", F.lit(1).alias("_line"),
        )
        both = order_rows.unionByName(line_rows, allowMissingColumns=True)
        return both.groupBy("order_id").agg(
            F.sum("line_revenue").alias("order_revenue"),
            F.sum("line_revenue_after_discount").alias("order_revenue_after_discount"),
            F.sum("_line").cast("long").alias("item_count"),
            F.sum("quantity").alias("total_quantity"),
            F.collect_list("_order_row").alias("_order_rows"),
        )

    def result(self) -> DataFrame:
        """Daily revenue of everything consumed so far, in the model's column order."""
        return I.daily_revenue_from_order_totals(current_rows(self.spark, self.orders_table, "order_id"))

    def process(self, updated: DataFrame, batch_id: int) -> None:
        """Append the orders that a micro-batch changed."""
        changed = updated.where(F.col("order_id").isNotNull())
        append_batch(changed.select(F.explode("_order_rows").alias("_r"), *TOTALS).select("_r.*", *TOTALS), self.orders_table, "order_id")

    # Running ---------------------------------------------------------------
    def start(self, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops once the current files are consumed."""
        writer = (
            self.order_state(max_files_per_trigger).writeStream.outputMode("update")
            .foreachBatch(self.process).option("checkpointLocation", self.checkpoint_dir)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
