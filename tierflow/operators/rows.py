"""Row-level operators: filters, casts, generators and flattening."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keep rows whose key columns are all present (the filter reaches the scan)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def exclude_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose value is one of ``values``; a NULL value is dropped too."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values)))


def explode_distinct(df: DataFrame, array_column: str, alias: str, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct array element; NULL or empty arrays give no row."""
    keep = list(keep) if keep is not None else [c for c in df.columns if c != array_column]
    return df.select(*keep, F.explode(F.array_distinct(F.col(array_column))).alias(alias))


def flatten_struct(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Lift nested fields to top-level columns: ``{output name: dotted path}``.

    Only the named leaves are selected, so nested column pruning keeps the scan narrow.
    """
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a CPU-heavy input over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    A large scan already splits into many partitions and is returned unchanged;
    a small file with few row groups would otherwise leave most cores idle
    while its rows are parsed. Only the partition count is inspected (no job runs).
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
