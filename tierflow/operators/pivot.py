"""Pivot typed rows into one row per key with prefixed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_by_type(
    df: DataFrame,
    key: str,
    type_column: str,
    types: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """One row per distinct key; for each listed type, ``<type>_<field>`` = MAX of that field.

    MAX is taken per column over the key's rows of that exact type, so fields of
    different rows may blend; a missing type gives NULLs; rows of unlisted types
    add nothing but still give their key a row. The types are listed by the
    caller, so no discovery pass over the data is needed.
    """
    aggs = [
        F.max(F.when(F.col(type_column) == F.lit(t), F.col(f))).alias(f"{t}_{f}")
        for t in types
        for f in fields
    ]
    return df.groupBy(key).agg(*aggs)
