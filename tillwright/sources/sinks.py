"""Where built models go: session views, stored mart tables and scratch space.

Marts are stored as Parquet folders ``<warehouse>/<schema>/<table>``.  The
schema is ``<target>_<layer>`` for a layer (``marts`` or ``marketing``) and
``<target>`` without one.  Writing always replaces the previous table.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Builds write every model they share and every mart; this takes less disk than the default.
COMPRESSION = "zstd"


def schema_name(target: str, layer: str | None = None) -> str:
    """Schema a model is stored in: the target, suffixed with the trimmed layer if any."""
    if layer is None or not layer.strip():
        return target
    return f"{target}_{layer.strip()}"


def table_path(warehouse: str, target: str, name: str, layer: str | None = None) -> str:
    return os.path.join(warehouse, schema_name(target, layer), name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging or intermediate result to SQL for the rest of the session."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(
    df: DataFrame,
    name: str,
    warehouse: str,
    target: str = "dev",
    layer: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Store a mart, replacing any previous table of that name; returns its path."""
    path = table_path(warehouse, target, name, layer)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)
    return path


def read_table(spark: SparkSession, warehouse: str, name: str, target: str = "dev", layer: str | None = None) -> DataFrame:
    """Read back a stored mart."""
    return spark.read.parquet(table_path(warehouse, target, name, layer))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set from ``spark.checkpoint.dir`` when unset.

    In local mode with neither set, a local temporary folder is used; on a
    cluster an unset checkpoint folder is an error, since executors cannot
    share a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tillwright-checkpoints-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def shared_scratch(spark: SparkSession) -> str:
    """A fresh folder for this run below the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  When neither is set and Spark runs in local mode, a local
    temporary folder is created and registered as the checkpoint directory;
    on a cluster an unset checkpoint folder is an error, since executors
    cannot share a machine-local path.
    """
    return os.path.join(ensure_checkpoint_dir(spark), "tillwright", uuid.uuid4().hex)
