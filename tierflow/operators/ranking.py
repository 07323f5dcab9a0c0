"""Newest row per key.

Implemented as a grouped ``max`` over a struct whose first field is the ordering
time and whose later fields are the tie-breakers. Struct comparison is field by
field with NULL lowest, so the maximum is exactly "latest time, NULL times last,
then the greatest tie-breakers". Unlike a window, the aggregate is combined
map-side before the shuffle, so a key holding a large share of the rows costs
one partial row per task instead of a skewed sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tie_breakers: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the greatest ``order_by`` (NULL last), ties to the greatest tie-breakers.

    ``keep`` lists the output columns (default: every column); rows equal on the
    ordering and tie-breaker fields but different elsewhere are resolved by the
    remaining columns in ``keep`` order, so the result is deterministic.
    """
    keys = list(keys)
    keep = list(keep) if keep is not None else list(df.columns)
    order_fields = [order_by, *tie_breakers]
    rest = [c for c in keep if c not in keys and c not in order_fields]
    packed = F.struct(*[F.col(c) for c in order_fields + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"_best.{k}").alias(k) for k in keep])
