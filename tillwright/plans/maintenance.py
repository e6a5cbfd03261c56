"""Keeping stored tables current: snapshots of replicated sources, rolling back
a tagged load, and merging newly synced rows into a stored fact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.readers import source_path
from tillwright.sources.schemas import BATCH_TAGGED_SOURCES


def current_state(raw: DataFrame) -> DataFrame:
    """The current version of each business id of a replicated table.

    The current version is the row with the greatest load time, ties broken
    by the greatest physical key; exact replays collapse into it.  Ids whose
    current version is tombstoned are dropped, and rows without an id are
    ignored.  Picking the version is an aggregation (``max_by``) rather than
    a window, so versions are reduced on the map side and an id with very
    many versions never has to sit sorted in one task.
    """
    cols = raw.columns
    latest = (
        raw.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("_fivetran_synced", "ctid_fivetran_id")).alias("_row"))
        .select("_row.*")
    )
    deleted = F.col("_fivetran_deleted")
    return latest.where(deleted.isNull() | ~deleted).select(*cols)


def write_snapshot(raw: DataFrame, location: str, name: str) -> str:
    """Write the current state of a replicated table, replacing the previous snapshot."""
    path = os.path.join(location, f"{name}_current")
    current_state(raw).write.mode("overwrite").parquet(path)
    return path


def rollback_batch(spark: SparkSession, source_dir: str, batch_id: str, target_dir: str, tables: tuple[str, ...] = BATCH_TAGGED_SOURCES) -> DataFrame:
    """Write the tables of ``source_dir`` to ``target_dir`` without the rows of one load, and count what went.

    Rows whose ``demo_batch_id`` equals ``batch_id`` exactly go; every other
    row, untagged rows included, stays as it is.  Rolling back the written
    tables again removes nothing.  Returns one row per table with the rows
    removed and the rows left, counted while it is written.
    """
    counts = []
    for name in tables:
        tagged, seen = F.col("demo_batch_id").eqNullSafe(F.lit(batch_id)), Observation(f"rollback of {name}")
        rows = spark.read.parquet(source_path(source_dir, name)).observe(seen, F.count_if(tagged).alias("removed"), F.count_if(~tagged).alias("left"))
        rows.where(~tagged).write.parquet(source_path(target_dir, name))
        counts.append((name, seen.get["removed"], seen.get["left"]))
    return spark.createDataFrame(counts, "table_name string, rows_removed long, rows_left long")
