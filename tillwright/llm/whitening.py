"""Whitening of embeddings: uncorrelated directions of equal variance.

The covariances come from variances alone.  For whole numbers x and y,
Var(x + y) - Var(x) - Var(y) is twice their covariance, so every task sums the
squares of each dimension and of each sum of two dimensions.  Vectors are put on
a grid of whole numbers and shifted by their rounded mean first.  All sums are
then exact, whatever their order, and nothing cancels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.vectors import as_matrix, is_finite
from tillwright.sources.sinks import ensure_checkpoint_dir

GRID = 256
# Larger grid values count as this, so that sums of squares stay within 38 digits.
LARGEST = 2**48
# A direction with less than this share of all variance is a rounding error.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with their rounded ``means`` and what the rounding left of each sum (``rests``);
    ``components`` in rows with their ``variances``, largest first, and the variance of all directions."""

    n: int
    means: np.ndarray
    rests: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def on_grid(vectors: DataFrame, grid: int = GRID) -> DataFrame:
    """``vec_id, x``: the usable vectors in whole steps of ``1 / grid``, rounded down.

    Vectors that are null or empty, hold null, NaN or infinity, or have another
    length than most vectors are left out.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(is_finite("embedding") & (F.size("embedding") > 0))
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    step = F.transform("embedding", lambda c: F.least(F.greatest(F.floor(c * grid), F.lit(-LARGEST)), F.lit(LARGEST)))
    return usable.where(F.size("embedding") == (length["length"] if length else 0)).select("vec_id", step.alias("x"))


def _exact(values: np.ndarray, sums: int) -> np.ndarray:
    """The whole numbers in a type in which ``sums`` of their products stay exact."""
    largest = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))), 1)
    return values if 4 * largest * largest * max(sums, 1) < 2**62 else values.astype(object)


def _summed(rows: DataFrame, partial) -> list[int]:
    """Exact totals of the vectors of whole numbers that ``partial`` makes of each batch of ``x``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + partial(as_matrix(batch["x"])).astype(object)
        if np.ndim(total):
            numbers = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), numbers], ["at", "total"])

    totals = rows.select("x").mapInArrow(add, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return [int(row["total"]) for row in totals.orderBy("at").collect()]


def _pair_squares(shifted: np.ndarray) -> np.ndarray:
    """Sums of squares of x_i + x_j for all i <= j."""
    exact = _exact(shifted, len(shifted))
    return np.concatenate([((exact[:, i:] + exact[:, i : i + 1]) ** 2).sum(axis=0) for i in range(exact.shape[1])])


def fit_whitening(distinct: DataFrame, components: int = 4) -> Whitening | None:
    """Directions of largest variance of the vectors ``x``; None for an empty table.

    The driver receives one number per pair of dimensions, whatever the number of rows.
    """
    first = _summed(distinct, lambda x: np.append(_exact(x, len(x)).sum(axis=0), len(x)))
    if not first:
        return None
    *sums, n = first
    means = [(2 * s + n) // (2 * n) for s in sums]
    rests = [s - n * m for s, m in zip(sums, means, strict=True)]
    shift = np.array(means)
    squares = iter(_summed(distinct, lambda x: _pair_squares(x - shift)))
    size = len(sums)
    # n * n times the variance of x_i + x_j, as whole numbers; that of x_i + x_i is four times that of x_i.
    spread = {(i, j): n * next(squares) - (rests[i] + rests[j]) ** 2 for i in range(size) for j in range(i, size)}
    covariance = np.empty((size, size))
    for (i, j), value in spread.items():
        twice = value - (spread[i, i] + spread[j, j]) // 4
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    variances, directions = np.linalg.eigh(covariance)
    top = slice(None, -min(components, size) - 1, -1)
    return Whitening(n, shift, np.array(rests), directions.T[top], np.maximum(variances[top], 0), float(np.trace(covariance)))


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``: the projections of each ``x``, in units of each component's deviation.

    ``deviation`` is the exact sum of (n * x - sum of all x)^2 over the
    dimensions.  A component without variance gives null.
    """
    n, rests = fitted.n, fitted.rests
    real = fitted.variances > LEAST_SHARE * fitted.total_variance
    scaled = fitted.components[real].T / np.sqrt(fitted.variances[real])
    rest_squares = sum(int(r) ** 2 for r in rests)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shifted = as_matrix(batch["x"]) - fitted.means
            exact = _exact(shifted, shifted.shape[1])
            mixed = _exact(np.maximum(np.abs(shifted).max(axis=0), np.abs(rests)), len(rests)).dtype
            squares, products = (exact * exact).sum(axis=1), (shifted.astype(mixed) * rests.astype(mixed)).sum(axis=1)
            deviation = [Decimal(n * n * int(q) - 2 * n * int(p) + rest_squares) for q, p in zip(squares, products, strict=True)]
            values = np.full((len(shifted), len(real)), np.nan)
            values[:, real] = (shifted - rests / n) @ scaled
            whitened = pa.ListArray.from_arrays(np.arange(len(shifted) + 1, dtype=np.int32) * len(real), pa.array(values.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(deviation, pa.decimal128(38, 0)), whitened], ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(distinct: DataFrame, fitted: Whitening) -> float | None:
    """Largest gap between the covariance of the whitened vectors and the identity, measured over ``distinct``."""
    real = np.flatnonzero(fitted.variances > LEAST_SHARE * fitted.total_variance).tolist()
    if not real:
        return None
    whitened = whiten(distinct.select(F.lit(None).cast("long").alias("vec_id"), "x"), fitted)
    part = {i: F.col("whitened")[i] for i in real}
    gaps = [F.abs(F.covar_pop(part[i], part[j]) - int(i == j)) for i in real for j in real if i <= j]
    return max(whitened.agg(*gaps).first())


def whitened_embeddings(vectors: DataFrame, components: int = 4, grid: int = GRID) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per usable vector and component.

    Copies of a vector count once in the fit and all get their rows; so do rows
    that share a ``vec_id``.  Components count from 1, by falling variance.
    ``explained`` is a component's share of all variance, null without any.
    See ``on_grid`` for vectors that are left out.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = on_grid(vectors, grid)
    distinct = rows.select("x").distinct().checkpoint()
    fitted = fit_whitening(distinct, components)
    names = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], names)
    shares = [F.lit(float(v / fitted.total_variance) if fitted.total_variance else None).cast("double") for v in fitted.variances]
    error = F.lit(identity_error(distinct, fitted)).cast("double")
    placed = whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return placed.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.array(*shares)[F.col("at")].alias("explained"), error.alias("identity_error"),
    )
