"""Data-quality checks as lazy one-row-per-check DataFrames.

Every check produces rows of the audit schema: ``check_name, layer,
table_name, status, row_count, run_timestamp, column_name``. Row-level checks
on one table (NULL counts, values outside a list, the row count) are fused into
a single aggregation, so a table is scanned once for all of them; duplicate-key
and reconciliation checks add one aggregation each. Nothing is collected: the
checks are unioned into one DataFrame that is written to the audit table, and
only the failures are read back to decide the gate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
NO_DUPLICATES = "no_duplicates"
RECONCILIATION = "row_count_reconciliation"
VALID_VALUES = "valid_values"


class DataQualityError(AssertionError):
    """Raised by the gate when at least one check failed."""


def _status(fail: Column) -> Column:
    return F.when(fail, F.lit("FAIL")).otherwise(F.lit("PASS"))


def _check_struct(check_name: str, layer: str, table_name: str, count: Column, fail: Column, column_name):
    return F.struct(
        F.lit(check_name).alias("check_name"),
        F.lit(layer).alias("layer"),
        F.lit(table_name).alias("table_name"),
        _status(fail).alias("status"),
        count.cast("bigint").alias("row_count"),
        F.lit(column_name).cast("string").alias("column_name"),
    )


def _finish(df: DataFrame, run_timestamp: Column) -> DataFrame:
    return df.select(
        "check_name", "layer", "table_name", "status",
        F.coalesce(F.col("row_count"), F.lit(0).cast("bigint")).alias("row_count"),
        run_timestamp.alias("run_timestamp"), "column_name",
    )


def table_checks(
    df: DataFrame,
    *,
    layer: str,
    table_name: str,
    not_null: Sequence[str] = (),
    valid_values: Mapping[str, Sequence[str]] | None = None,
    upstream: DataFrame | None = None,
    run_timestamp: Column,
) -> DataFrame:
    """Every row-level check of one table, and its reconciliation with ``upstream``, in one aggregation.

    The table's rows and the upstream rows are unioned with a side marker
    (upstream rows carry no columns), so one pass counts the NULLs, the values
    outside their lists and both row counts — no join of separate counts.
    """
    valid_values = dict(valid_values or {})
    cols = list(dict.fromkeys([*not_null, *valid_values]))
    side = F.col("_side")
    rows = df.select(F.lit(1).alias("_side"), *cols)
    if upstream is not None:
        rows = rows.unionByName(upstream.select(F.lit(0).alias("_side"), *[F.lit(None).cast(t).alias(c) for c, t in df.select(*cols).dtypes]))
    here = side == 1
    aggs = [F.count_if(here).alias("_down"), F.count_if(side == 0).alias("_up")]
    checks = []
    for i, c in enumerate(not_null):
        aggs.append(F.count_if(here & F.col(c).isNull()).alias(f"_nn{i}"))
        checks.append((NOT_NULL, F.col(f"_nn{i}"), F.col(f"_nn{i}") > 0, c))
    for i, (c, allowed) in enumerate(valid_values.items()):
        aggs.append(F.count_if(here & F.col(c).isNotNull() & ~F.col(c).isin(list(allowed))).alias(f"_vv{i}"))
        checks.append((VALID_VALUES, F.col(f"_vv{i}"), F.col(f"_vv{i}") > 0, c))
    if upstream is not None:
        diff = F.abs(F.col("_up") - F.col("_down"))
        checks.append((RECONCILIATION, diff, F.col("_down") > F.col("_up"), None))
    if not checks:
        raise ValueError("table_checks needs a column to check or an upstream table")
    counts = rows.agg(*aggs)
    out = F.array(*[_check_struct(name, layer, table_name, n, fail, column) for name, n, fail, column in checks])
    return _finish(counts.select(F.inline(out)), run_timestamp)


def duplicate_check(df: DataFrame, keys: Sequence[str], *, layer: str, table_name: str, run_timestamp: Column) -> DataFrame:
    """row_count = key values held by more than one row (NULL is a value); passes at 0."""
    keys = list(keys)
    repeated = df.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).alias("n"))
    return _finish(
        repeated.select(
            F.inline(F.array(_check_struct(NO_DUPLICATES, layer, table_name, F.col("n"), F.col("n") > 0, ",".join(keys))))
        ),
        run_timestamp,
    )


def run_time(run_timestamp: datetime | None = None) -> Column:
    """The run's timestamp as a literal; by default now, in UTC."""
    ts = run_timestamp or datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts).cast("timestamp")


def union_checks(checks: Sequence[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def failed_checks(audit_rows: DataFrame) -> DataFrame:
    """The audit rows whose status is FAIL."""
    return audit_rows.where(F.col("status") == "FAIL")


def raise_on_failures(failed: DataFrame) -> None:
    """Raise :class:`DataQualityError` naming each failed check and table; the rows are few (one per check)."""
    rows = failed.select("check_name", "table_name", "column_name", "row_count").collect()
    if rows:
        listed = "; ".join(
            f"{r['check_name']} on {r['table_name']}" + (f".{r['column_name']}" if r["column_name"] else "")
            + f" ({r['row_count']})"
            for r in rows
        )
        raise DataQualityError(f"{len(rows)} data quality check(s) failed: {listed}")


def orphan_rows(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    *,
    child_table: str,
    parent_table: str,
) -> DataFrame:
    """``child_rows`` with a non-NULL key and ``orphan_rows`` whose key matches no parent row.

    Child rows are first counted per key (combined map-side), so a key held by a
    large share of the rows is one row in the join; parent keys are
    de-duplicated the same way. The left join therefore never multiplies or
    concentrates rows, and adaptive execution broadcasts a side at runtime only
    when it turns out small.
    """
    per_key = (
        child.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    )
    parents = (
        parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        .withColumn("_hit", F.lit(True))
    )
    counts = per_key.join(parents, "_k", "left").agg(
        F.sum("_n").alias("child_rows"),
        F.sum(F.when(F.col("_hit").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("orphan_rows"),
    )
    return counts.select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_key).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.lit(parent_key).alias("parent_column"),
        F.coalesce("child_rows", F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
    )
