"""Vectors of whole numbers: sums and products of these are exact, whatever the order of the rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LARGEST = 1 << 40


def on_grid(vector: Column | str, steps: int) -> Column:
    """The entries of ``vector`` in steps of ``1 / steps``, rounded down, as longs.

    NULL and non-finite entries are NULL, and so are those of 2**40 steps or more.
    """

    def whole(entry: Column) -> Column:
        scaled = entry.cast("double") * steps
        return F.when(F.abs(scaled) < _LARGEST, F.floor(scaled))

    return F.transform(vector, whole)


def whole_vectors(df: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """The rows of ``df`` with a usable vector, and the length of those vectors.

    Unusable are NULL, an empty array, one with a NULL entry, and one whose length is not that of most rows
    (of equally frequent lengths, the greatest counts).
    """
    vector = F.col(vector_col)
    whole = df.where(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()))
    lengths = whole.groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = most["length"] if most else 0
    return whole.where(F.size(vector) == length), length


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """An Arrow array of equally long vectors as a matrix, one row for each."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)
