"""Embedding whitening and near-duplicates against dense numpy versions. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillwright.llm.embedding_dedup import Strip, connect, near_duplicate_vectors, tile_links
from tillwright.llm.whitening import whitened_embeddings

COLUMNS = "vec_id long, embedding array<float>, label int, n long, node string, strip int, copies string, x double"
ODD = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [0.0] * 7]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, 1, "n", 2, "c", 0.5) for i, v in enumerate(vectors)], COLUMNS)


def clustered(count, size=8, seed=0):
    """Random vectors around few centres, so that cosines lie on both sides of the threshold."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, size))
    return (centres[draw.integers(0, 12, count)] + draw.normal(scale=0.35, size=(count, size))).astype(np.float32)


def test_near_duplicates_equal_all_pairs(spark):
    vectors = clustered(600)
    vectors[500:560] = vectors[3]  # copies
    vectors[560:570] = 4 * vectors[5]  # the same direction
    rows = [*ODD, *vectors.tolist(), [1.0, 2.0], [2.0, 4.0]]
    got = {row["vec_id"]: tuple(row)[1:] for row in near_duplicate_vectors(table(spark, rows)).collect()}
    units = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    group = np.arange(len(vectors))
    while ((lower := np.where(near, group, len(vectors)).min(axis=1)) != group).any():
        group = lower
    first = len(ODD)
    for i in range(len(vectors)):
        assert got[i + first] == (near[i].sum() - 1, group[i] + first, group[i] == i)
    assert all(got[i] == (0, i, True) for i in range(first))
    last = len(rows) - 1
    assert got[last] == (1, last - 1, False) and got[last - 1] == (1, last - 1, True)


def test_bounds_decide_like_double_precision():
    vectors = clustered(900, size=48, seed=4)
    strip = Strip(pa.table({"embedding": pa.array(vectors.tolist(), pa.list_(pa.float32())), "copies": np.ones(900, np.int64)}))
    for threshold in (0.5, 0.8, 0.9):
        i, j = tile_links(strip, slice(0, 900), strip, slice(0, 900), threshold)
        assert set(zip(i.tolist(), j.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(strip.units @ strip.units.T >= threshold))))


def test_connecting_in_steps_keeps_groups():
    roots = np.arange(8)
    for links in ([(6, 7)], [(1, 6), (2, 3)], [(7, 2)], [(5, 5)]):
        a, b = np.array(links).T
        roots = connect(roots, a, b)
    assert roots.tolist() == [0, 1, 1, 1, 4, 5, 1, 1]


def test_empty_tables(spark):
    for rows in ([], ODD):
        assert near_duplicate_vectors(table(spark, rows)).count() == len(rows)
    assert whitened_embeddings(table(spark, [])).count() == 0


def test_whitening_equals_dense_covariance(spark):
    vectors = clustered(300, seed=2) @ np.diag([3, 2, 1.5, 1, 0.5, 0.4, 0.3, 0.2]).astype(np.float32)
    rows = [*ODD, *vectors.tolist(), *vectors[:40].tolist(), [1.0, 2.0]]
    got = whitened_embeddings(table(spark, rows)).toPandas()
    grid = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    fit = np.unique(np.vstack([grid, [[0] * 8]]), axis=0)  # the zero vector is usable here
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert len(got) == 4 * (len(vectors) + 41)
    for component in range(1, 5):
        own = got[(got["component"] == component) & (got["vec_id"] >= len(ODD))].sort_values("vec_id")
        expected = (grid - sums / n) @ directions[:, -component] / np.sqrt(variances[-component])
        values = own["whitened"].to_numpy()
        sign = np.sign(values[0] * expected[0])
        np.testing.assert_allclose(values[:300] * sign, expected, atol=1e-9)
        np.testing.assert_array_equal(values[300:], values[:40])
        assert abs(own["explained"].iloc[0] - variances[-component] / variances.sum()) < 1e-9
        deviation = ((n * grid - sums) ** 2).sum(axis=1)
        assert [int(d) for d in own["deviation"]][:300] == deviation.tolist()


def test_whitening_without_variance_and_with_huge_values(spark):
    same = whitened_embeddings(table(spark, [[1.0, 2.0]] * 3)).toPandas()
    assert len(same) == 6 and same["whitened"].isna().all() and (same["deviation"] == 0).all() and same["identity_error"].isna().all()
    huge = whitened_embeddings(table(spark, [[3e38, 1.0], [-3e38, 2.0], [1e9, 7.0]])).toPandas()
    assert len(huge) == 6 and huge["identity_error"].max() < 1e-4
