"""A Spark session configured for the models."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the models rely on: UTC session time, ANSI arithmetic (overflow and
# invalid casts fail instead of turning null) and adaptive execution, which
# re-plans joins from measured sizes, coalesces small shuffle partitions and
# splits skewed ones (one product is on about a tenth of all lines).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (one entry per order) lives in RocksDB on local disk,
    # not in executor memory, and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings of the Spark context, fixed when it starts: builds cut lineage
# with checkpoints, which are removed once no plan refers to them.
CONTEXT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tillwright", conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CONTEXT_CONF, **RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for reading ``input_bytes`` of raw tables.

    Scan splits and shuffle partitions aim at ``target_partition_bytes``
    each, so a task's input fits in executor memory at any data size.  The
    shuffle partition count is an upper bound: adaptive execution coalesces
    partitions down to the advisory size when a stage moves less data, and
    splits skewed ones.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
