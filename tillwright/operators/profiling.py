"""Data inspection: what a column holds, how two tables relate, how fresh a model is.

These answer the questions asked before writing a new model: the real
values of a label, whether a join key fans out, whether a date window is
stale, and whether an enrichment kept its grain.  All of them aggregate on
the executors; only ``preview`` returns rows, and it returns at most ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillwright.sources.schemas import COLUMN_ALIASES, SOURCE_SCHEMAS


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` (null included, compared exactly) with its row count."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def profile_labels(df: DataFrame, column: str) -> DataFrame:
    """Spellings of one label that differ only by case or outer blanks.

    Groups on the trimmed, lower-cased value (nulls form one group) and counts
    the raw spellings, the rows with outer blanks and the rows whose trimmed
    value is not lower case.
    """
    raw = F.col(column).cast("string")
    trimmed = F.trim(raw)
    return df.groupBy(F.lower(trimmed).alias("normal_label")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(raw).alias("spellings"),
        F.count_if(raw != trimmed).alias("rows_with_blanks"),
        F.count_if(trimmed != F.lower(trimmed)).alias("rows_not_lower"),
    )


def profile_recency(df: DataFrame, column: str, as_of: date, days: int = 180) -> DataFrame:
    """Latest value of a date column, its age in days and the rows in the trailing window.

    The window holds values after ``as_of - days`` and up to the end of the
    day ``as_of``, that is calendar days ``as_of - days + 1`` to ``as_of``.
    """
    c = F.col(column)
    day = F.to_date(c)
    end = F.lit(as_of)
    in_window = (day > F.date_sub(end, days)) & (day <= end)
    agg = df.agg(
        F.max(c).alias("latest_value"),
        F.count_if(in_window).alias("rows_in_window"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c.isNull()).alias("null_rows"),
    )
    return agg.select(
        F.col("latest_value").cast("timestamp_ntz").alias("latest_value"),
        F.datediff(end, F.col("latest_value")).cast("int").alias("days_since_latest"),
        "rows_in_window", "total_rows", "null_rows",
    )


def profile_join(child: DataFrame, child_id: str, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Coverage, fan-out and class of a child-to-parent key relationship.

    Child and parent are each counted per key (partial aggregation before the
    shuffle), and the two per-key tables are joined, so no row-level join
    between the two tables is made.
    """
    k = F.col(key)
    per_child_key = child.where(k.isNotNull()).groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("_children"))
    per_parent_key = (
        parent.where(F.col(parent_key).isNotNull())
        .groupBy(F.col(parent_key).alias("_pk"))
        .agg(F.count(F.lit(1)).alias("_parents"))
    )
    matched = per_child_key.join(per_parent_key, per_child_key["_k"] == per_parent_key["_pk"], "inner").agg(
        F.coalesce(F.sum("_children"), F.lit(0)).cast("long").alias("matched_rows"),
        F.count(F.lit(1)).alias("matched_keys"),
        F.coalesce(F.max("_children"), F.lit(0)).cast("long").alias("max_children_per_key"),
        F.coalesce(F.max("_parents"), F.lit(0)).cast("long").alias("max_parents_per_key"),
    )
    base = child.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.countDistinct(child_id).alias("distinct_child_ids"),
        F.count(k).alias("rows_with_key"),
        F.countDistinct(k).alias("distinct_keys"),
    )
    row = base.crossJoin(matched)
    cls = (
        F.when(F.col("matched_rows") == 0, "no relationship")
        .when((F.col("max_children_per_key") == 1) & (F.col("max_parents_per_key") == 1), "one-to-one")
        .when((F.col("max_children_per_key") > 1) & (F.col("max_parents_per_key") == 1), "many-to-one")
        .otherwise("many-to-many")
    )
    return row.select(
        "child_rows", "distinct_child_ids", "rows_with_key", "distinct_keys", "matched_rows", "matched_keys",
        "max_children_per_key", "max_parents_per_key", cls.alias("relationship_class"),
        (F.col("rows_with_key") > F.col("matched_rows")).alias("partially_unmatched"),
    )


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows under ``order_by`` followed by every other column, nulls first.

    Completing the order with all remaining columns makes the result exact
    up to wholly equal rows.  Spark plans this as a per-partition top-n
    followed by a final top-n, so only ``n`` rows per partition move.
    """
    named = [c for c in order_by if isinstance(c, str)]
    rest = [c for c in df.columns if c not in named]
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    order += [F.col(c).asc_nulls_first() for c in rest]
    return df.orderBy(*order).limit(n)


def check_grain_preserved(before: DataFrame, after: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Whether an enrichment kept the rows per key and every earlier column and type.

    Rows per key are counted on each side and compared with a null-safe full
    outer join of the two count tables.  Column lists are compared from the
    schemas, without touching the data.
    """
    keys = [key] if isinstance(key, str) else list(key)
    after_types = {f.name: f.dataType for f in after.schema.fields}
    lost = sorted(f.name for f in before.schema.fields if f.name not in after_types)
    retyped = sorted(f.name for f in before.schema.fields if f.name in after_types and after_types[f.name] != f.dataType)
    b = before.groupBy(*[F.col(k).alias(f"_b_{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("_bn"))
    a = after.groupBy(*[F.col(k).alias(f"_a_{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("_an"))
    cond = None
    for i in range(len(keys)):
        c = b[f"_b_{i}"].eqNullSafe(a[f"_a_{i}"])
        cond = c if cond is None else cond & c
    diff = b.join(a, cond, "full_outer").agg(
        F.count_if(~F.coalesce(F.col("_bn"), F.lit(-1)).eqNullSafe(F.coalesce(F.col("_an"), F.lit(-1)))).alias("keys_changed"),
        F.coalesce(F.sum("_bn"), F.lit(0)).cast("long").alias("before_rows"),
        F.coalesce(F.sum("_an"), F.lit(0)).cast("long").alias("after_rows"),
    )
    lost_col = F.array(*[F.lit(c) for c in lost]).cast(ArrayType(StringType())) if lost else F.array().cast(ArrayType(StringType()))
    retyped_col = F.array(*[F.lit(c) for c in retyped]).cast(ArrayType(StringType())) if retyped else F.array().cast(ArrayType(StringType()))
    return diff.select(
        "before_rows", "after_rows", F.col("keys_changed").cast("long").alias("keys_changed"),
        lost_col.alias("lost_columns"), retyped_col.alias("retyped_columns"),
        ((F.col("before_rows") == F.col("after_rows")) & (F.col("keys_changed") == 0) & F.lit(not lost and not retyped)).alias("passed"),
    )


DRIFT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("declared_type", StringType(), True),
    StructField("found_type", StringType(), True),
    StructField("status", StringType(), False),
])


def drift_rows(table: str, found: StructType) -> list[tuple]:
    """Column-by-column comparison of a source's found schema with its declared one."""
    declared = SOURCE_SCHEMAS[table]
    aliases = COLUMN_ALIASES.get(table, {})
    found_types = {f.name.lower(): f.dataType for f in found.fields}
    used: set[str] = set()
    rows = []
    for f in declared.fields:
        name = f.name.lower()
        if name in found_types:
            used.add(name)
            ft = found_types[name]
            rows.append((table, f.name, f.dataType.simpleString(), ft.simpleString(), "ok" if ft == f.dataType else "retyped"))
            continue
        alias = next((a.lower() for a in aliases.get(f.name, ()) if a.lower() in found_types), None)
        if alias is not None:
            used.add(alias)
            ft = found_types[alias]
            rows.append((table, f.name, f.dataType.simpleString(), ft.simpleString(), "aliased" if ft == f.dataType else "retyped"))
            continue
        rows.append((table, f.name, f.dataType.simpleString(), None, "missing"))
    for f in found.fields:
        if f.name.lower() not in used:
            rows.append((table, f.name.lower(), None, f.dataType.simpleString(), "extra"))
    return rows

