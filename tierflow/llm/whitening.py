"""Whitening of embeddings: uncorrelated components of variance one, the leading ones first.

The covariance is exact: vectors are whole numbers, their mean is taken off before they are multiplied, and
Spark adds up the products of every part of the table. Only this one matrix, whose size depends on the
length of the vectors alone, reaches the driver, where :mod:`tierflow.llm.spectrum` takes it apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.spectrum import leading_components
from tierflow.llm.vectors import matrix, whole_vectors

_WHOLE = pa.decimal128(38, 0)


def _summed(vectors: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> np.ndarray:
    """The sum over all rows of a matrix that ``part`` gives for any number of them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(b.column(0), length)) for b in batches if b.num_rows)
        if np.ndim(total):
            row, column = (x.ravel() for x in np.indices(total.shape))
            values = pa.array([Decimal(int(v)) for v in total.ravel()], _WHOLE) if exact else pa.array(total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), values], ["i", "j", "value"])

    parts = vectors.mapInArrow(read, f"i long, j long, value {'decimal(38,0)' if exact else 'double'}")
    cells = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    total = np.zeros([max(c[k] for c in cells) + 1 for k in (0, 1)], object if exact else float)
    for i, j, value in cells:
        total[i, j] = int(value) if exact else value
    return total


def _products(centred: np.ndarray) -> np.ndarray:
    """``centredᵀ centred`` without rounding or overflow."""
    largest = int(np.abs(centred).max())
    if largest**2 * len(centred) < 1 << 53:
        real = centred.astype(float)
        return (real.T @ real).astype(np.int64).astype(object)
    wide = centred.astype(object)
    return wide.T @ wide


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    ``vector_col`` holds longs (see :func:`tierflow.llm.vectors.on_grid`). Rows with an unusable vector, as
    :func:`~tierflow.llm.vectors.whole_vectors` says, are left out of the fit and of the result; repeated rows
    count as often as they occur. Columns: ``id_col``; ``component``; ``n``, the number of vectors; ``deviation``,
    the sum over the dimensions of ``(n * x - sum of all x)²``, NULL where a long can't hold it; ``whitened``;
    ``explained``, the component's share of the variance; ``identity_error``, by how much the covariance of the
    whitened vectors differs from the identity at most. Components without variance are left out, so a table of
    equal vectors, or an empty one, gives no rows.
    """
    usable, length = whole_vectors(df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")), "x")
    schema = f"{id_col} {dict(df.dtypes)[id_col]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not length:
        return df.sparkSession.createDataFrame([], schema)
    vectors = usable.select("x")
    sums = _summed(vectors, length, lambda x: np.array([[len(x), *x.astype(object).sum(axis=0)]], object))[0]
    n, sums = sums[0], sums[1:]
    middle = np.array([round(s / n) for s in sums], np.int64)  # whole numbers next to the mean, which keep products exact
    left = np.array([s - n * int(m) for s, m in zip(sums, middle)], object)
    products = _summed(vectors, length, lambda x: _products(x - middle))
    covariance = ((n * products - np.outer(left, left)) / (n * n)).astype(float)
    values, axes = leading_components(covariance, components)
    if not len(values):
        return df.sparkSession.createDataFrame([], schema)
    scaled, mean = axes / np.sqrt(values), (left / n).astype(float)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - mean) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        z = project(x)
        return np.vstack([z.sum(axis=0), z.T @ z])

    moment = _summed(vectors, length, moments, exact=False) / n
    error = float(np.abs(moment[1:] - np.outer(moment[0], moment[0]) - np.eye(len(values))).max())
    explained, count = values / np.trace(covariance), len(values)
    rest = left.astype(float)
    wrapped = np.array([int(v) % (1 << 64) for v in left], np.uint64)

    def deviations(x: np.ndarray) -> pa.Array:
        # Unsigned numbers wrap around, which leaves every sum that fits a long exact.
        exact = (((x - middle).astype(np.uint64) * np.uint64(n) - wrapped) ** 2).sum(axis=1, dtype=np.uint64)
        about = ((n * (x - middle).astype(float) - rest) ** 2).sum(axis=1)
        return pa.array(exact.view(np.int64), mask=about >= 2.0**63 * (1 - 1e-9))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), length)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            columns = [
                batch.column(0).take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                deviations(x).take(each),
                pa.array(project(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.select("id", "x").mapInArrow(read, schema)
