"""The latest earlier value per key, for keys of any size.

``last(...) OVER (PARTITION BY key ...)`` gathers all rows of a key in one task.
``latest_value`` sorts the rows over all tasks instead, so that a key with many
rows spans several, and hands the last value of each partition on to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.sources.sinks import ensure_checkpoint_dir


def latest_value(rows: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Append as ``name`` the last ``value`` that isn't null among the rows of the same key up to this one.

    Rows are ordered by the columns ``order``, ascending with nulls first; the
    columns should tell all rows of a key apart.  ``key`` may not be null.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    stored = rows.repartitionByRange(key, *order).withColumn("_l_part", F.spark_partition_id()).checkpoint()
    filled = F.when(F.col(value).isNotNull(), F.struct(key, *order, value))
    ends = stored.groupBy("_l_part").agg(F.max(filled).alias("_l_end"))
    before = Window.orderBy("_l_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_l_part", F.last("_l_end", ignorenulls=True).over(before).alias("_l_before"))
    in_part = Window.partitionBy("_l_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = stored.withColumn("_l_own", F.last(value, ignorenulls=True).over(in_part)).join(F.broadcast(carried), "_l_part")
    from_before = F.when(F.col("_l_before")[key] == F.col(key), F.col("_l_before")[value])
    return local.select(*rows.columns, F.coalesce("_l_own", from_before).alias(name))
