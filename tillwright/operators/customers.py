"""Customers over time: the record valid at each order, and how many customers are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.asof import latest_value
from tillwright.functions.expressions import not_deleted
from tillwright.operators.analyses import real_orders

VALID_RECORD = ("email", "state", "region", "customer_type")


def orders_with_customer_as_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each current order with the customer record that was valid when it was placed.

    ``customers`` holds every version of the customers.  A version is valid
    from its ``updated_at``; the first one also before that.  An order without
    a date gets the last version.  Orders and versions are sorted together and
    the versions carried forward, so a customer with very many orders is spread
    over many tasks.
    """
    record = F.struct(F.col("ctid_fivetran_id").alias("customer_version"), *VALID_RECORD).alias("record")
    place = ["_when", "_at", "_is_order", "_synced", "_tie"]
    versions = customers.where(not_deleted()).select(
        F.col("id").alias("_customer"), F.when(F.col("updated_at").isNull(), 1).otherwise(2).alias("_when"), F.col("updated_at").alias("_at"),
        F.lit(0).alias("_is_order"), F.col("_fivetran_synced").alias("_synced"), F.col("ctid_fivetran_id").alias("_tie"), record,
    )
    # The first version once more, ahead of all orders.
    first = versions.groupBy("_customer").agg(F.min(F.struct(*place, "record")).alias("_first")).select("_customer", "_first.*")
    own = F.struct(F.col("id").alias("order_id"), "customer_id", "order_date", "total_amount").alias("own")
    placed = orders.where("customer_id IS NOT NULL").select(
        F.col("customer_id").alias("_customer"), F.when(F.col("order_date").isNull(), 3).otherwise(2).alias("_when"), F.col("order_date").alias("_at"),
        F.lit(1).alias("_is_order"), F.lit(None).cast("timestamp").alias("_synced"), F.col("id").cast("string").alias("_tie"), own,
    )
    rows = versions.unionByName(first.withColumn("_when", F.lit(0))).unionByName(placed, allowMissingColumns=True)
    matched = latest_value(rows, "_customer", place, "record", "valid").where("_is_order = 1").select("own", "valid")
    nobody = orders.where("customer_id IS NULL").select(own, F.lit(None).cast(matched.schema["valid"].dataType).alias("valid"))
    return matched.unionByName(nobody).select("own.*", "valid.*")


def rolling_active_customers(orders: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per calendar day the exact number of customers with an order in the days up to it, for each length of period.

    An order keeps its customer active for the length of the period or until
    the customer's next order day, whichever comes first.  So every order day
    adds one where it begins and takes one off where it ends, and a running sum
    over the days gives distinct counts without comparing customers again.
    """
    days = real_orders(orders).where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", F.to_date("order_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    ends = [F.struct(F.least(F.date_add("day", n), "following").alias("day"), *[F.lit(-int(m == n)).alias(f"change_{m}") for m in periods]) for n in periods]
    starts = F.struct("day", *[F.lit(1).alias(f"change_{n}") for n in periods])
    changes = days.withColumn("following", following).select(F.inline(F.array(starts, *ends)))
    per_day = changes.groupBy("day").agg(*[F.sum(f"change_{n}").alias(f"change_{n}") for n in periods])
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day, whatever the number of orders.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(per_day, "day", "left").select(
        F.col("day").alias("activity_date"), *[F.coalesce(F.sum(f"change_{n}").over(so_far), F.lit(0)).alias(f"active_{n}_day{'s' * (n > 1)}") for n in periods]
    )
