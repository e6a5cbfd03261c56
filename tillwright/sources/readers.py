"""Typed scans of the raw replicated tables.

A source is read under its declared schema: names are matched without regard
to case, renamed columns are found under their known aliases, and every
column is cast to its declared type.  A cast that cannot hold a value fails
the scan (ANSI mode, Spark's default) instead of turning it into null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.sources.schemas import COLUMN_ALIASES, declared_schema


class MissingColumnsError(ValueError):
    """A source lacks declared columns under every accepted name."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"source {table} lacks declared column(s): {', '.join(missing)}")


def source_path(location: str, name: str) -> str:
    """Where a raw table lives below a source folder."""
    return os.path.join(location, f"{name}.parquet")


def conform_source(
    df: DataFrame,
    schema: StructType,
    aliases: dict[str, tuple[str, ...]] | None = None,
    table: str = "source",
) -> DataFrame:
    """Select a possibly drifted table under its stable, declared names and types.

    Columns are matched case-insensitively; a declared column absent under its
    own name is taken from the first alias present.  Columns that are not
    declared are dropped.  Raises ``MissingColumnsError`` naming every declared
    column found under no accepted name, before any job runs.
    """
    aliases = aliases or {}
    found = {c.lower(): c for c in df.columns}
    cols, missing = [], []
    for field in schema.fields:
        candidates = (field.name, *aliases.get(field.name, ()))
        actual = next((found[c.lower()] for c in candidates if c.lower() in found), None)
        if actual is None:
            missing.append(field.name)
            continue
        cols.append(F.col(f"`{actual}`").cast(field.dataType).alias(field.name))
    if missing:
        raise MissingColumnsError(table, missing)
    return df.select(*cols)


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Scan a named raw table (Parquet under ``location``) under its declared schema."""
    raw = spark.read.parquet(source_path(location, name))
    return conform_source(raw, declared_schema(name), COLUMN_ALIASES.get(name), table=name)


# Options of the source system's delimited export: upper-case header, quoted
# fields, empty for null, zone-less times with milliseconds and a zoned load time.
CSV_EXTRACT_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS Z",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    # Blanks are data (labels arrive with stray spaces), never trimmed.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def load_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Load a delimited extract of a raw table, typed by its declared schema.

    The header is matched to the declared columns without regard to case, so
    the export's upper-case names come back lower case.  No type is inferred.
    """
    schema = declared_schema(name)
    csv_schema = StructType([f.__class__(f.name.upper(), f.dataType, True) for f in schema.fields])
    df = spark.read.options(**CSV_EXTRACT_OPTIONS).schema(csv_schema).csv(path)
    return conform_source(df, schema, COLUMN_ALIASES.get(name), table=name)


def load_extracts(spark: SparkSession, extract_dir: str, target_dir: str, names: tuple[str, ...] | None = None) -> DataFrame:
    """Load each source's delimited extract ``<extract_dir>/<name>.csv`` and store it as Parquet.

    Each table is written to ``<target_dir>/<name>.parquet`` under its
    declared schema.  Returns one row per table with the rows loaded, counted
    from the stored copy.
    """
    from functools import reduce

    from tillwright.sources.schemas import SOURCE_NAMES

    counts = []
    for name in names or SOURCE_NAMES:
        out = source_path(target_dir, name)
        load_csv(spark, name, os.path.join(extract_dir, f"{name}.csv")).write.mode("errorifexists").parquet(out)
        counts.append(
            spark.read.parquet(out).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
                F.lit(name).alias("table_name"), "rows_loaded"
            )
        )
    return reduce(DataFrame.unionByName, counts)
