"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.sources.sinks import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it reaches.

    Returns ``node, root``; nodes without a link to another node are absent.
    Alternates two local steps until nothing changes: neighbours above a node
    attach to the node's smallest neighbour, then neighbours below it do.
    The number of steps grows with the logarithm of the node count.  Each step
    is checkpointed, so lost executors cost one step at most.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def settle(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        kept = pairs.where("a != b").distinct().checkpoint()
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))

    edges, mark = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("of", F.least("of", "low").alias("low"))
        above = both.where("b > a").join(low, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = above.distinct()
        low = smallest(above)
        below = above.join(low, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges, now = settle(below.unionByName(low.select(F.col("of").alias("a"), F.col("low").alias("b"))))
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
