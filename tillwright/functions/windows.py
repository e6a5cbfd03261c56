"""Running and trailing aggregates over one global order without a single-task window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
Daily revenue is keyed by the raw order timestamp, so it grows with the data.
``running_and_trailing`` gives the same numbers while the rows stay spread out:

1. range-partition the rows on the ordering column and store them with their
   partition number, so that every later step sees the same partitions;
2. turn the row counts and sums of the partitions (one row each) into offsets,
   which give every row its place in the global order and its running sum;
3. cut the global order into chunks of equal length, copy the last rows of each
   chunk into the next, and take the trailing mean with one window per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.sources.sinks import ensure_checkpoint_dir

CHUNK_ROWS = 100_000


def running_and_trailing(
    df: DataFrame,
    order_by: str,
    value: str,
    trailing_rows: int,
    mean_name: str,
    running_name: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Append the trailing mean over this row and ``trailing_rows`` before it, and the running sum.

    Rows are ordered by ``order_by`` ascending with nulls last; the column
    should be unique (ties make any window order arbitrary).  Means and sums
    skip null values; the mean is a double, the running sum keeps the
    value's type.
    """
    if chunk_rows <= trailing_rows:
        raise ValueError("a chunk must be longer than the trailing window")
    ensure_checkpoint_dir(df.sparkSession)
    key, v = F.col(order_by).asc_nulls_last(), F.col(value)
    stored = df.repartitionByRange(key).withColumn("_w_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_w_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_w_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(v).alias("_s")).select(
        "_w_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_rows"), F.sum("_s").over(before).alias("_o_sum")
    )
    in_part = Window.partitionBy("_w_part").orderBy(key)
    local_sum = F.sum(v).over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    placed = (
        stored.withColumn("_w_idx", F.row_number().over(in_part)).withColumn("_w_run", local_sum)
        .join(offsets, "_w_part")
        .withColumn("_w_at", F.col("_o_rows") + F.col("_w_idx") - 1)
    )
    running = F.when(F.col("_w_run").isNull(), F.col("_o_sum")).otherwise(F.col("_w_run") + F.coalesce("_o_sum", F.lit(0)))
    chunk = F.floor(F.col("_w_at") / chunk_rows)
    needed_next = F.col("_w_at") % chunk_rows >= chunk_rows - trailing_rows
    spread = placed.withColumn("_w_chunk", F.explode(F.when(needed_next, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))))
    trailing = Window.partitionBy("_w_chunk").orderBy("_w_at").rowsBetween(-trailing_rows, 0)
    mean = F.sum(v).over(trailing).cast("double") / F.nullif(F.count(v).over(trailing), F.lit(0)).cast("double")
    return (
        spread.withColumn(mean_name, mean).where(F.col("_w_chunk") == chunk)
        .select(*df.columns, mean_name, running.cast(df.schema[value].dataType).alias(running_name))
    )
