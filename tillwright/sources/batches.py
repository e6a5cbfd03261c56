"""Parquet tables that change by appending.

A batch holds all rows of the keys it changes.  Reading keeps each key's latest
batch, so nothing stored is ever rewritten.  A batch that was stopped or runs
twice does no harm: the next one holds the same keys again and replaces it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH, EXISTS = "_batch", "_exists"


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before the first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_batch(rows: DataFrame, path: str, key: str, changed: DataFrame | None = None) -> None:
    """Append ``rows`` as the table's next batch.

    ``changed`` lists keys (one column ``key``); those without rows are gone
    from now on.  One job at a time may write to a table.
    """
    before = read_if_stored(rows.sparkSession, path)
    last = before.agg(F.max(BATCH)).first()[0] if before else None
    marked = rows.withColumn(EXISTS, F.lit(True))
    if changed is not None:
        gone = changed.select(key).join(rows.select(key), key, "left_anti").withColumn(EXISTS, F.lit(False))
        marked = marked.unionByName(gone, allowMissingColumns=True)
    marked.withColumn(BATCH, F.lit((last or 0) + 1).cast("long")).write.mode("append").parquet(path)


def current_rows(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The rows of each key's latest batch."""
    latest = F.max(BATCH).over(Window.partitionBy(key))
    return spark.read.parquet(path).withColumn("_latest", latest).where(f"{BATCH} = _latest AND {EXISTS}").drop(BATCH, EXISTS, "_latest")
