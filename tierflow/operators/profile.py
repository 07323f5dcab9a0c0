"""Profiling a table: NULL counts, key cardinality, summary statistics and column profiles.

Each profile is one aggregation over the table (map-side combined), turned
into one row per column with ``inline``; only the small per-column result
exists at the end, never the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.times import utc_wall_clock

# Quartiles reported by summary_stats and the sketch accuracy (relative rank error 1/accuracy).
QUARTILES = (0.25, 0.5, 0.75)
PERCENTILE_ACCURACY = 10000


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, row_count, null_count`` in a single pass."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)
    ]
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def key_cardinality(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """``table_name, key_column, row_count, distinct_keys`` over rows whose key is present."""
    present = df.where(F.col(key).isNotNull())
    return present.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
    )


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column over its non-NULL values: count, mean, sample stddev, min, quartiles, max.

    Quartiles come from Spark's quantile sketch (``percentile_approx``): each is
    a value of the column whose rank is within count/accuracy of the exact one.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_c{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.percentile_approx(x, list(QUARTILES), PERCENTILE_ACCURACY).alias(f"_q{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_c{i}").alias("count"),
                F.col(f"_m{i}").alias("mean"),
                F.col(f"_s{i}").alias("stddev"),
                F.col(f"_lo{i}").alias("min"),
                F.col(f"_q{i}")[0].alias("p25"),
                F.col(f"_q{i}")[1].alias("p50"),
                F.col(f"_q{i}")[2].alias("p75"),
                F.col(f"_hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def _as_text(c: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        return utc_wall_clock(c).cast("string")
    if data_type == "binary":
        return F.hex(c)
    return c.cast("string")


def column_profile(df: DataFrame, approximate: bool = False, lg_buckets: int = 14) -> DataFrame:
    """One row per column: ``data_type, null_count, distinct_count, min_value, max_value``.

    Minimum and maximum are taken on the typed values (strings by code point)
    and written as text; timestamps as UTC ``yyyy-MM-dd HH:mm:ss`` with a
    fraction only when it is not zero.

    NULL counts, extremes (and, with ``approximate``, HyperLogLog distinct
    sketches of ``2 ** lg_buckets`` buckets, by default about 1 % off) come from one keyless
    aggregation. Exact distinct counts stack every non-NULL value as
    ``(column index, value text)``, de-duplicate with a hash aggregation that
    is combined map-side, and count per column — one shuffle of distinct pairs
    instead of one expanded copy of the table per column.
    """
    dtypes = df.dtypes
    aggs = []
    for i, (c, t) in enumerate(dtypes):
        x = F.col(c)
        aggs += [F.count_if(x.isNull()).alias(f"_n{i}"), F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
        if approximate:
            value = x if t in ("bigint", "int", "string") else _distinct_text(x, t)
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_buckets)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("_i"),
                F.lit(c).alias("column_name"),
                F.lit(t).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
                (F.col(f"_d{i}") if approximate else F.lit(None)).cast("bigint").alias("distinct_count"),
                _as_text(F.col(f"_lo{i}"), t).alias("min_value"),
                _as_text(F.col(f"_hi{i}"), t).alias("max_value"),
            )
            for i, (c, t) in enumerate(dtypes)
        ]
    )
    stats = one.select(F.inline(rows))
    if approximate:
        return stats.drop("_i")
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("_i"), _distinct_text(F.col(c), t).alias("_v")) for i, (c, t) in enumerate(dtypes)]))
    ).where(F.col("_v").isNotNull())
    counts = pairs.distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("_exact"))
    out = stats.join(counts, "_i", "left")
    return out.select(
        "column_name", "data_type", "null_count",
        F.coalesce(F.col("_exact"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value", "max_value",
    )


def _distinct_text(c: Column, data_type: str) -> Column:
    """A text form that is equal exactly when the values are equal."""
    if data_type == "binary":
        return F.base64(c)
    if data_type in ("double", "float"):
        return F.when(c == 0, F.lit("0")).otherwise(c.cast("string"))
    if data_type == "timestamp":  # as text, two instants can look the same when clocks go back
        return F.unix_micros(c).cast("string")
    return c.cast("string")
