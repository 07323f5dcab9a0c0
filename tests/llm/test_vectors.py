"""Whitening and hard negatives against brute force, on small tables with odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierflow.llm.hard_negatives import mine_hard_negatives
from tierflow.llm.spectrum import count_above, leading_components
from tierflow.llm.vectors import on_grid
from tierflow.llm.whitening import whiten

# Columns whose names the operators use themselves.
SCHEMA = "vec_id long, embedding array<double>, label int, id int, component string, score int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, 1, "x", 2) for i, v, label in rows], SCHEMA).repartition(4)


def invented_vectors(size: int, count: int, seed: int = 5):
    """Rows (made up for the test) of which a third repeat one vector, so that many scores tie."""
    rng = np.random.default_rng(seed)
    vectors = np.round(rng.standard_normal((count, size)) + 0.5, 2)
    vectors[::3] = vectors[0]
    return [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(vectors)]


ODD = [
    (900, None, 1), (1000, [math.nan, 1.0, 1.0, 1.0], 1), (1100, [math.inf, 1.0, 1.0, 1.0], 0), (1200, [None, 1.0, 1.0, 1.0], 2),
    (1300, [], 0), (1400, [1.0, 2.0], 1), (1500, [1e300, 1.0, 1.0, 1.0], 1),
]


@pytest.mark.parametrize("shape", [1, 3, 12])
def test_components_agree_with_an_eigenvalue_solver(shape):
    rng = np.random.default_rng(shape)
    rows = rng.standard_normal((40, shape))
    values, vectors = leading_components(rows.T @ rows, 8)
    assert np.allclose(values, np.linalg.eigvalsh(rows.T @ rows)[::-1][:8], rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(rows.T @ rows @ vectors, vectors * values, atol=1e-10)


def test_counts_of_eigenvalues_and_equal_ones():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a = rng.standard_normal((7, 7))
        shift = rng.standard_normal()
        assert count_above(a + a.T, shift) == (np.linalg.eigvalsh(a + a.T) > shift).sum()
    turned, _ = np.linalg.qr(rng.standard_normal((5, 5)))
    values, vectors = leading_components(turned @ np.diag([2.0, 2, 2, 1, 0]) @ turned.T, 8)
    assert np.allclose(values, [2, 2, 2, 1])
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitening(spark):
    rows = invented_vectors(4, 60)
    df = table(spark, [*rows, *ODD, rows[5]]).withColumn("embedding", F.transform(on_grid("embedding", 1024), lambda x: x + 100000))
    found = whiten(df, components=3).collect()
    kept = [*rows, rows[5]]
    x = np.array([[math.floor(1024 * c) + 100000 for c in v] for _, v, _ in kept])
    n, centred = len(x), x - x.mean(axis=0)
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1][:3]
    assert len(found) == 3 * n
    assert {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for (i, *_), row in zip(kept, x)}
    assert all(r.deviation == exact[r.vec_id] for r in found)
    for component in (1, 2, 3):
        own = {r.vec_id: r for r in found if r.component == component}
        assert math.isclose(own[0].explained, values[component - 1] / np.trace(covariance), rel_tol=1e-9)
        white = np.array([own[i].whitened for i, *_ in kept])
        assert math.isclose((white**2).mean(), 1, rel_tol=1e-9)
        axis = np.linalg.lstsq(centred, white, rcond=None)[0]
        assert np.allclose(covariance @ axis, values[component - 1] * axis, atol=1e-6)


def test_whitening_without_variance_or_rows(spark):
    same = table(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])
    for rows in (same, same.where("vec_id > 5"), same.where("vec_id = 1")):
        assert whiten(rows.withColumn("embedding", on_grid("embedding", 8))).collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    df = spark.createDataFrame([(1, [0]), (2, [1 << 39]), (3, [(1 << 39) + 1])], "vec_id long, embedding array<long>")
    assert {r.deviation for r in whiten(df).collect()} == {None}


def brute_force(rows, every, positives=5, negatives=10):
    rows = [(i, [math.floor(256 * c) for c in v], label) for i, v, label in rows]
    found = set()
    for a, va, la in rows:
        if a % every:
            continue
        ranked = sorted(((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in rows if i != a))
        for top, p, _ in [r for r in ranked if r[2] == la][:positives]:
            below = [(s, i) for s, i, label in ranked if label != la and 30 * -top <= 100 * -s <= 90 * -top]
            found |= {(a, p, k + 1, i, -top, -s) for k, (s, i) in enumerate(below[:negatives])}
    return found


@pytest.mark.parametrize("size", [1, 4])
def test_hard_negatives(spark, size):
    rows = invented_vectors(size, 700)
    rows += [(701, [0.0] * size, 1), (707, [0.0] * size, 2), (703, [0.0] * size, 1), (750, [0.0] * size, 1), (800, [9.0] * size, 7)]
    df = table(spark, [*rows, *ODD, rows[50], (910, rows[0][1], None), (None, rows[0][1], 1)]).withColumn("embedding", on_grid("embedding", 256))
    df = df.where(F.coalesce(F.size("embedding"), F.lit(0)) != 1) if size > 1 else df
    found = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 50 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, 50)


def test_hard_negatives_of_nothing(spark):
    df = table(spark, [(1, [1.0], 0), (50, [1.0], 1)]).withColumn("embedding", on_grid("embedding", 256))
    for rows in (df, df.where("vec_id = 1"), df.where("vec_id > 99")):
        assert mine_hard_negatives(rows, F.col("vec_id") % 50 == 0).collect() == []
