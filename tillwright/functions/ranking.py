"""Ranking without a single-task window.

``rank() over (order by v desc)`` with no partition key makes Spark move every
row into one task, and a partition key with a hot value (one category holding
a third of the catalogue) does the same for that group.  ``with_ranks`` ranks
the distinct values instead of the rows, for all rankings together:

1. count the rows per ranking and distinct ``(group, value)`` (partial
   aggregation first, so a value shared by millions of rows is one row after
   the map side);
2. range-partition those in rank order and store them with their partition
   number, so that the later steps see the same partitions;
3. take the running count of rows before each value within its partition, and
   add, per ranking and group, the rows held by earlier partitions.

A row's rank is 1 + the number of rows of its group ordered strictly before
it, which is SQL ``rank()``: ties share a rank and leave a gap after them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.sources.sinks import ensure_checkpoint_dir


def _same(pairs: Sequence[tuple[Column, Column]]) -> Column:
    return reduce(lambda a, b: a & b, [left.eqNullSafe(right) for left, right in pairs])


def with_ranks(df: DataFrame, rankings: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """Append one column per ranking: the SQL rank of a value within its group, greatest first.

    ``rankings`` maps the new column to its value column and the columns of
    its group (none: one order over all rows).  Nulls rank first, as SQL does
    in descending order, and null group keys form their own group.  ``df`` is
    read once for the ranks and once for the result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = {value: f"_rank_v_{value}" for value, _ in rankings.values()}
    groups = {key: f"_rank_g_{key}" for _, keys in rankings.values() for key in keys}

    def entry(number: int, value: str, keys: Sequence[str]) -> Column:
        """The columns this ranking orders by; those of the others stay null."""
        columns = [(name, alias, name in keys) for name, alias in groups.items()] + [(name, alias, name == value) for name, alias in values.items()]
        filled = [(F.col(name) if used else F.lit(None).cast(df.schema[name].dataType)).alias(alias) for name, alias, used in columns]
        return F.struct(F.lit(number).alias("_rank_of"), *filled)

    entries = F.explode(F.array(*[entry(i, value, keys) for i, (value, keys) in enumerate(rankings.values())])).alias("_rank")
    within = ["_rank_of", *groups.values()]
    order = [F.col(alias).desc_nulls_first() for alias in values.values()]
    counts = df.select(entries).select("_rank.*").groupBy(*within, *values.values()).agg(F.count(F.lit(1)).alias("_rank_n"))
    ranged = counts.repartitionByRange(*[F.col(key).asc_nulls_first() for key in within], *order)
    ranged = ranged.withColumn("_rank_part", F.spark_partition_id()).checkpoint()

    before = Window.partitionBy("_rank_part", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*within).orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_rank_before", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)))
    offsets = ranged.groupBy("_rank_part", *within).agg(F.sum("_rank_n").alias("_rank_rows")).select(
        *[F.col(key).alias(f"_off{key}") for key in ("_rank_part", *within)],
        F.coalesce(F.sum("_rank_rows").over(earlier), F.lit(0)).alias("_rank_offset"),
    )
    placed = local.join(offsets, _same([(local[key], offsets[f"_off{key}"]) for key in ("_rank_part", *within)]))
    rank = (F.lit(1) + F.col("_rank_before") + F.col("_rank_offset")).cast("int")
    for number, (name, (value, keys)) in enumerate(rankings.items()):
        own = {values[value]: value} | {groups[key]: key for key in keys}
        ranks = placed.where(F.col("_rank_of") == number).select(*own, rank.alias(name))
        df = df.join(ranks, _same([(df[column], ranks[alias]) for alias, column in own.items()]), "left").drop(*own)
    return df
