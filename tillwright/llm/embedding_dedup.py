"""Near-duplicate embeddings: every pair whose cosine reaches a threshold, and the groups they form.

Vectors are dealt into strips, and a task compares two strips tile by tile.  A
tile product multiplies vectors rounded to 8-bit numbers.  Each vector's rounding
error is known, which bounds the true cosine from both sides: nearly all pairs
are decided by the bounds, and only the rest is computed in double precision.  No
pair is missed and no pair leaves its task: tasks return the number of links of
each vector and a tree that spans the vectors they connect.

The work grows with the square of the number of distinct vectors, since in many
dimensions no partitioning rules out pairs at such a threshold.  Copies are
compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.components import connected_components
from tillwright.llm.vectors import as_matrix, is_finite
from tillwright.sources.sinks import ensure_checkpoint_dir

TILE_ROWS = 1024
# Numbers in a strip: a task holds two strips, whatever the vectors' length.
STRIP_NUMBERS = 1 << 22
LEAST_STRIPS = 8
# More than single precision adds to a tile product's error.
ROUNDING = 1e-5
# Beyond this length, sums of products of 8-bit numbers no longer fit in single precision.
SINGLE_LENGTH = 1040


class Strip:
    """Vectors of one length as unit vectors, with their 8-bit form and a bound on its error."""

    def __init__(self, table: pa.Table) -> None:
        given = as_matrix(table["embedding"]).astype(np.float64)
        given /= np.abs(given).max(axis=1, keepdims=True)
        self.units = given / np.linalg.norm(given, axis=1, keepdims=True)
        self.copies = table["copies"].to_numpy()
        step = np.abs(self.units).max(axis=1, keepdims=True) / 127
        rounded = np.rint(self.units / step)
        self.error = np.linalg.norm(self.units - rounded * step, axis=1)
        self.step = step[:, 0].astype(np.float32)
        self.codes = rounded.astype(np.int8)

    def tiles(self) -> Iterator[slice]:
        return (slice(at, min(at + TILE_ROWS, len(self.codes))) for at in range(0, len(self.codes), TILE_ROWS))


def tile_links(one: Strip, rows: slice, other: Strip, columns: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both strips of the pairs of a tile with a cosine of at least ``threshold``."""
    # Products of 8-bit numbers are exact in this type, and fast.
    kind = np.float32 if one.codes.shape[1] <= SINGLE_LENGTH else np.float64
    cosines = one.codes[rows].astype(kind) @ other.codes[columns].astype(kind).T
    cosines *= one.step[rows, None]
    cosines *= other.step[columns]
    a, b = one.error[rows], other.error[columns]
    i, j = np.nonzero(cosines >= threshold - (a.max() + b.max() + a.max() * b.max() + ROUNDING))
    close, bound = cosines[i, j].astype(np.float64), a[i] + b[j] + a[i] * b[j] + ROUNDING
    linked = close - bound >= threshold
    open_pairs = np.flatnonzero(~linked & (close + bound >= threshold))
    for part in np.array_split(open_pairs, len(open_pairs) // 65536 + 1):
        exact = np.einsum("ij,ij->i", one.units[rows.start + i[part]], other.units[columns.start + j[part]])
        linked[part] = exact >= threshold
    return rows.start + i[linked], columns.start + j[linked]


def connect(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after linking a to b; every node's root is the smallest position of its group."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def compare_strips(one: Strip, other: Strip | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked vectors (copies included) and root of each vector of both strips, or of one strip compared with itself."""
    second, shift = (one, 0) if other is None else (other, len(one.copies))
    count = len(one.copies) + (len(other.copies) if other else 0)
    links, roots = np.zeros(count, np.int64), np.arange(count)
    for rows, columns in product(one.tiles(), second.tiles()):
        if other is None and rows.start > columns.start:
            continue
        i, j = tile_links(one, rows, second, columns, threshold)
        if other is None and rows == columns:
            i, j = i[i < j], j[i < j]
        np.add.at(links, i, second.copies[j])
        np.add.at(links, j + shift, one.copies[i])
        roots = connect(roots, i, j + shift)
    return links, roots


def near_vectors(distinct: DataFrame, threshold: float) -> DataFrame:
    """``node, links, root`` from every comparison of two strips that linked the node."""
    count, length = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    strips = max(LEAST_STRIPS, -(-count * (length or 0) // STRIP_NUMBERS))

    def compare(table: pa.Table) -> pa.Table:
        found = [pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})]
        lengths = pc.list_value_length(table["embedding"])
        for size in pc.unique(lengths).to_pylist():
            alike = table.filter(pc.equal(lengths, size))
            ids = pc.unique(table["strip"]).to_pylist()
            pair = [own for strip in ids if (own := alike.filter(pc.equal(alike["strip"], strip))).num_rows]
            if len(ids) < 2 and table["alone"][0].as_py():
                links, roots = compare_strips(Strip(pair[0]), None, threshold)
            elif len(pair) == 2:
                links, roots = compare_strips(Strip(pair[0]), Strip(pair[1]), threshold)
            else:
                continue
            nodes = np.concatenate([own["node"].to_numpy() for own in pair])
            linked = links > 0
            found.append(pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[roots[linked]]}))
        return pa.concat_tables(found)

    strip = F.pmod(F.xxhash64("node"), F.lit(strips)).cast("int")
    dealt = distinct.select("node", "copies", "embedding", strip.alias("strip"), F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("with"))
    low, high = F.least("strip", "with"), F.greatest("strip", "with")
    pairs = dealt.select("node", "copies", "embedding", "strip", (F.col("strip") == F.col("with")).alias("alone"), (low.cast("long") * strips + high).alias("pair"))
    return pairs.groupBy("pair").applyInArrow(compare, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors(vec_id, embedding)``.

    Vectors with a cosine of at least ``threshold`` are linked; ``n_links``
    counts the other rows a row is linked with, ``component_id`` is the smallest
    ``vec_id`` reachable over links, and ``kept`` marks the row that has it.
    Vectors that are null, empty or zero or hold null, NaN or infinity link with
    nothing, and vectors of different length not with each other.  Rows that
    share a ``vec_id`` count as several vectors.  An empty table gives an empty
    result; other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = is_finite("embedding") & F.exists("embedding", lambda c: c != 0)
    # Two hashes tell texts of numbers apart; rows that cannot link have none.
    marks = [F.when(usable, F.xxhash64(F.lit(seed), "embedding")).alias(name) for seed, name in enumerate(("mark", "second_mark"))]
    given = vectors.select(F.col("vec_id").cast("long"), "embedding")
    rows = given.select("vec_id", *marks)
    classes = given.where(usable).select("vec_id", "embedding", *marks).groupBy("mark", "second_mark", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = classes.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    near = near_vectors(distinct, threshold).checkpoint()
    groups = connected_components(near.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = near.groupBy("node").agg(F.sum("links").alias("links"))
    placed = distinct.drop("embedding").join(links, "node", "left").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = placed.join(lowest, "root").select("mark", "second_mark", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, ["mark", "second_mark"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
