"""Every version of a replicated table's rows, with the period it was current.

The stored history only grows: a run appends the versions it does not hold yet,
so versions stay when the source drops them, and a run that was stopped is
simply run again.  Periods follow from the versions' order and are worked out
when the history is read.  That makes the order of loading irrelevant and
spares rewriting old versions when a newer one ends their period.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.functions.expressions import flag


def stored_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The recorded versions, or None before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def record_versions(source: DataFrame, path: str) -> None:
    """Append the source's versions that the history at ``path`` lacks; exact copies count once.

    One job at a time may write to a history.
    """
    versions = source.dropDuplicates(["ctid_fivetran_id"])
    known = stored_versions(source.sparkSession, path, source.schema)
    if known is not None:
        versions = versions.join(known.select("ctid_fivetran_id"), "ctid_fivetran_id", "left_anti")
    versions.write.mode("append").parquet(path)


def version_history(versions: DataFrame) -> DataFrame:
    """Versions with ``valid_from``, ``valid_to`` (null for an id's last) and ``is_current``.

    An id's last version is current unless it is tombstoned.
    """
    by_load = Window.partitionBy("id").orderBy("_fivetran_synced", "ctid_fivetran_id")
    until = F.lead("_fivetran_synced").over(by_load)
    return versions.select("*", F.col("_fivetran_synced").alias("valid_from"), until.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull() & ~flag(F.col("_fivetran_deleted"))
    )
