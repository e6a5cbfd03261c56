"""What changed in a replicated table between two times, and the erasure of personal data."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.expressions import flag
from tillwright.sources.readers import read_source

REPLICATION_COLUMNS = ("ctid_fivetran_id", "_fivetran_deleted", "_fivetran_synced")

# Personal columns of each table, after the column that names the customer.
PERSONAL_DATA = {
    "ret_customers": ("id", "first_name", "last_name", "email", "phone", "address", "zip"),
    "ret_orders": ("customer_id", "shipping_address", "shipping_zip"),
    "ret_tickets": ("customer_id", "description"),
    "ret_product_reviews": ("customer_id", "review_title", "review_text"),
    "ret_returns": ("customer_id", "notes"),
}


def table_changes(raw: DataFrame, from_time: datetime, to_time: datetime) -> DataFrame:
    """``id, change, changed_columns`` of every id whose row differs between two times.

    An id's row at a time is its latest version loaded until then, none if that
    is tombstoned.  Both states come from one pass: versions are reduced to two
    per id before the shuffle, and nothing is joined.
    """
    compared = sorted(set(raw.columns) - {"id", *REPLICATION_COLUMNS})
    synced = F.col("_fivetran_synced")
    version, place = F.struct("_fivetran_deleted", *compared), F.struct("_fivetran_synced", "ctid_fivetran_id")

    def state(time: datetime, name: str) -> F.Column:
        return F.max_by(F.when(synced <= F.lit(time), version), F.when(synced <= F.lit(time), place)).alias(name)

    states = raw.where(F.col("id").isNotNull() & (synced <= F.lit(max(from_time, to_time)))).groupBy("id").agg(state(from_time, "old"), state(to_time, "new"))
    had, has = (F.col(side).isNotNull() & ~flag(F.col(side)["_fivetran_deleted"]) for side in ("old", "new"))
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in compared]))
    change = F.when(had & has & (F.size("differing") > 0), "changed").when(has & ~had, "added").when(had & ~has, "removed")
    none = F.array().cast("array<string>")
    return states.withColumn("differing", differing).withColumn("change", change).where("change IS NOT NULL").select(
        "id", "change", F.when(F.col("change") == "changed", F.col("differing")).otherwise(none).alias("changed_columns")
    )


def erased_customers(customers: DataFrame) -> DataFrame:
    """``_erased``: ids whose latest row is tombstoned."""
    latest = customers.groupBy("id").agg(F.max_by("_fivetran_deleted", F.struct("_fivetran_synced", "ctid_fivetran_id")).alias("gone"))
    return latest.where("gone").select(F.col("id").alias("_erased"))


def erase_deleted_customers(spark: SparkSession, source_dir: str, cleaned_dir: str) -> DataFrame:
    """Write the tables that hold personal data to ``cleaned_dir`` without that of deleted customers.

    All versions and copies of their rows lose their personal columns; every
    other value and row stays.  The source is left as it is.  Returns
    ``table_name, column_name, values_erased``, counted while the tables are
    written.
    """
    gone = erased_customers(read_source(spark, "ret_customers", source_dir))
    counts = []
    for name, (customer, *personal) in PERSONAL_DATA.items():
        rows = read_source(spark, name, source_dir)
        marked = rows.join(gone, F.col(customer) == F.col("_erased"), "left")
        erased, seen = F.col("_erased").isNotNull(), Observation(f"erased from {name}")
        counted = marked.observe(seen, *[F.count_if(erased & F.col(c).isNotNull()).alias(c) for c in personal])
        kept = [F.when(~erased, F.col(c)).alias(c) if c in personal else F.col(c) for c in rows.columns]
        counted.select(*kept).write.mode("overwrite").parquet(os.path.join(cleaned_dir, f"{name}.parquet"))
        counts += [(name, column, seen.get[column]) for column in personal]
    return spark.createDataFrame(counts, "table_name string, column_name string, values_erased long")
