"""Mixing of sources to target weights.

Documents get hash-random keys and are ranked by key within their source.
Running word counts along the keys tell where each source reaches its budget.
Keys are cut into equal ranges, so a hot source spreads over many tasks: range
totals give each range its offset, and only the range that holds the cut is
summed row by row.  The cut is then one key per source, and taking a document
or not is a comparison: texts are never sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.sources.sinks import ensure_checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
RANGES = 4096
# Cuts are broadcast up to this many sources (about 100 bytes each), else joined.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text; null has none.

    With one word appended, white space and word pairs cover the whole text,
    so replacing each by one letter leaves the count plus one.
    """
    padded = F.concat(F.coalesce(text, F.lit("")), F.lit(" w"))
    return (F.length(F.regexp_replace(padded, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "w")) - 1).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all sizes.  A target stops at ``most`` times its source's
    size; what is over is shared again by weight among the others.  The common
    level of the others is found in one pass over the sources, ordered by how
    early they stop.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    caps = totals.withColumn("weight", weight).withColumn("stop", most * F.col("source_size"))
    order = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (share / most * F.sum("stop").over(Window.partitionBy()) - F.coalesce(F.sum("stop").over(before), F.lit(0.0))) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = caps.withColumn("level", level).withColumn("place", F.row_number().over(order))
    open_from = F.min(F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.struct("place", "level"))).over(Window.partitionBy())
    return levels.withColumn("common", open_from["level"]).select("source", "source_size", F.least("stop", F.coalesce(F.col("common") * F.col("weight"), "stop")).alias("target"))


def source_cuts(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's budget ends: ``source, source_size, target, epochs, cut_key, cut_id, cut_size``.

    Whole passes over the source come first.  In the last pass every document
    before (``cut_key``, ``cut_id``) is taken whole and that one gives
    ``cut_size`` words, so that the words taken equal the rounded target.
    """
    budget = F.round("target").cast("long")
    plan = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")).withColumn(
        "left", budget - F.col("epochs") * F.col("source_size")
    )
    span = F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * RANGES).cast("int")
    ranged = keyed.withColumn("span", span)
    spans = ranged.groupBy("source", "span").agg(F.sum("size").alias("span_size"))
    by_span = Window.partitionBy("source").orderBy("span")
    offsets = spans.withColumn("start", F.sum("span_size").over(by_span) - F.col("span_size"))
    same = F.col("p.source").eqNullSafe(F.col("o.source"))
    holding = (
        plan.alias("p").join(offsets.alias("o"), same & (F.col("left") > F.col("start")) & (F.col("left") <= F.col("start") + F.col("span_size")))
        .select(F.col("p.source").alias("source"), "span", (F.col("left") - F.col("start")).alias("need"))
    )
    inside = (
        ranged.alias("r").join(holding.alias("h"), F.col("r.source").eqNullSafe(F.col("h.source")) & (F.col("r.span") == F.col("h.span")))
        .select("r.source", "key", "doc_id", "size", "need")
        .withColumn("end", F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)))
    )
    crossing = inside.where("end >= need AND end - size < need").select("source", F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"), (F.col("need") - F.col("end") + F.col("size")).alias("cut_size"))
    return plan.alias("p").join(crossing.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select("p.source", "source_size", "target", "epochs", "cut_key", "cut_id", "cut_size")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``docs`` with ``size, source_size, target, taken``: how many words the mix takes of each.

    ``size`` is the document's word count, ``taken`` counts repeats: at most
    ``most`` times the size.  Per source the taken words equal the rounded
    target.  The choice depends only on ``doc_id``, ``source``, sizes and the
    seed, so reruns agree.  Null sources form one source, null texts have no
    words, and an empty table gives an empty result.  Given columns with the
    names of the results are replaced; other columns stay.  Rows that share a
    ``doc_id`` and a source are taken alike, also where the source is cut.
    """
    added = ["size", "source_size", "target", "taken"]
    others = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in added]
    row = docs.select(F.struct(*others).alias("doc"))
    keyed = row.select(
        "doc", F.col("doc.source").alias("source"), F.col("doc.doc_id").alias("doc_id"),
        word_count(F.col("doc.text")).alias("size"), F.xxhash64(F.lit(seed), F.col("doc.doc_id")).alias("key"),
    )
    narrow = keyed.select("source", "doc_id", "size", "key")
    ensure_checkpoint_dir(docs.sparkSession)
    cuts = source_cuts(narrow, source_targets(narrow, weights, share, most).checkpoint()).checkpoint()
    cuts = F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts
    here, cut = F.struct("key", "doc_id"), F.struct("cut_key", "cut_id")
    last = F.when(F.col("cut_key").isNull() | (here > cut), F.lit(0)).when(here < cut, F.col("size")).otherwise(F.least("size", "cut_size"))
    return (
        keyed.alias("k").join(cuts.alias("c"), F.col("k.source").eqNullSafe(F.col("c.source")))
        .select("doc.*", "size", "source_size", "target", (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"))
    )


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """One row for each time the mix takes a document; its last part is cut after the words taken.

    Takes the result of ``mix_sources`` and returns its other columns.
    Documents that the mix leaves out are gone.
    """
    added = {"size", "source_size", "target", "taken"}
    start = F.col("copy") * F.col("size")
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", -1)
    part = F.when(F.col("taken") - start >= F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), (F.col("taken") - start).cast("int")), "")
    )
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    repeated = mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    return repeated.select(*[part.alias("text") if name == "text" else F.col(f"`{name}`") for name in mixed.columns if name.lower() not in added])
