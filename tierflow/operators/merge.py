"""Upsert by key as a pure DataFrame function.

``merge_rows(target, updates, keys)`` returns the table after the upsert:
every update row, whole (an incoming NULL replaces a value), plus the target
rows whose key no update row has. Keys match with ``=``, so a NULL key never
matches: NULL-key target rows are kept and NULL-key update rows are inserted
again on every run.

The plan is a left-anti join of the target against the updates' keys, then a
union. An anti join, unlike a full outer join, is eligible for adaptive skew
handling and for a runtime broadcast of a small update batch, and it never
multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateUpdateKeyError(ValueError):
    """Several update rows match one existing target row."""


def check_keys(keys: Sequence[str]) -> list[str]:
    """Reject an empty key list."""
    keys = [keys] if isinstance(keys, str) else list(keys or [])
    if not keys:
        raise ValueError("merge keys must contain at least one column")
    return keys


def _align(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in columns])


def merge_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after upserting ``updates`` by ``keys`` (see the module docstring).

    Output columns are the target's, then any column only the updates have;
    target rows read NULL for the new ones.
    """
    keys = check_keys(keys)
    columns = list(target.columns) + [c for c in updates.columns if c not in target.columns]
    # Update keys are de-duplicated map-side first: a key repeated in the batch is one row in the join.
    # Target rows without a key match nothing, so they need not meet in one partition.
    whole = reduce(and_, (F.col(k).isNotNull() for k in keys))
    kept = target.where(whole).join(updates.select(*keys).distinct(), on=keys, how="left_anti").unionByName(target.where(~whole))
    # Cast update columns to the target's types where both have the column.
    target_types = dict(target.dtypes)
    typed_updates = updates.select(
        *[
            F.col(c).cast(target_types[c]).alias(c) if c in target_types else F.col(c)
            for c in updates.columns
        ]
    )
    return _align(typed_updates, columns).unionByName(_align(kept, columns))


def duplicate_matches(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update keys held by several update rows that also exist in the target.

    The update side is aggregated map-side before its shuffle; the semi join
    then only needs the target's key columns.
    """
    keys = check_keys(keys)
    repeated = updates.groupBy(*keys).count().where(F.col("count") > 1)
    return repeated.join(target.select(*keys).distinct(), on=keys, how="left_semi")


def assert_no_duplicate_matches(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateUpdateKeyError` when several update rows match one target row."""
    found = duplicate_matches(target, updates, keys).limit(5).collect()
    if found:
        shown = ", ".join(str(tuple(r[k] for k in check_keys(keys))) for r in found)
        raise DuplicateUpdateKeyError(
            f"several update rows match one target row for key(s) {shown}; nothing was changed"
        )
