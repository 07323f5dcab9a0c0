"""The monthly order summary kept up to date load by load, and what each load changed in months already reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.times import utc_month
from tierflow.plans.current_orders import order_documents, update_current_orders
from tierflow.plans.retail import build_monthly_order_summary
from tierflow.session import new_run_folder
from tierflow.sinks.keyed import KeyedTable
from tierflow.sinks.partitioned import replace_partitions
from tierflow.sinks.tables import TableStore
from tierflow.sources.feeds import read_feed

SUMMARY = ("gold", "order_summary_current")
RESTATEMENTS = ("gold", "monthly_restatements")
_TOUCHED = ("silver", "order_months_before")
_FIGURES = ("total_orders", "total_items", "total_amount")


def month_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The new figures of each ``transaction_month`` that differ between two summaries, and the change of its amount.

    A month's figures are sums over its customers; NULLs add nothing, and a month without rows has zeros.
    """
    old = [F.when(F.col("_new"), 0).otherwise(F.col(c)).alias(f"_{c}") for c in _FIGURES]
    new = [F.when(F.col("_new"), F.col(c)).otherwise(0).alias(c) for c in _FIGURES]
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*_FIGURES, *(f"_{c}" for c in _FIGURES))]
    months = both.select("transaction_month", *old, *new).groupBy("transaction_month").agg(*sums)
    differs = reduce(lambda a, b: a | b, (F.col(c) != F.col(f"_{c}") for c in _FIGURES))
    return months.where(differs).select("transaction_month", *_FIGURES, (F.col("total_amount") - F.col("_total_amount")).alias("amount_change"))


def _is_among(month: Column, months: list[str | None]) -> Column:
    return month.isin([m for m in months if m is not None]) | (month.isNull() & F.lit(None in months))


def refresh_order_summary(store: TableStore, lines: DataFrame, run: str, buckets: int = 16) -> DataFrame:
    """Bring the current orders and their monthly summary up to date with newly loaded order lines; return the summary.

    Only months in which the loaded orders stood before or stand now are computed again, and only those that differ
    are written; the files of all others stay. What changed is appended to ``gold.monthly_restatements``. The months of before are stored first and the
    summary last, so a run stopped in between ends the same way when repeated, and a finished one changes nothing.
    """
    if store.written_in(run, *SUMMARY):
        return store.read(*SUMMARY)
    orders = KeyedTable(store, "silver", "orders_current", ["order_id"], buckets)
    loaded = store.staged(order_documents(lines).where("order_id is not null").select("order_id").distinct(), "silver", "loaded_orders")

    def months() -> DataFrame:
        return orders.matching(loaded).select(utc_month("transaction_timestamp").alias("transaction_month")).distinct()

    if not store.written_in(run, *_TOUCHED):
        store.append(months() if orders.exists() else store.spark.createDataFrame([], "transaction_month string"), *_TOUCHED, run)
    before = store.spark.read.parquet(store.written_in(run, *_TOUCHED))
    current = update_current_orders(store, lines, run, buckets)
    touched = [row[0] for row in before.union(months()).distinct().collect()]  # calendar months: few

    fresh = store.staged(build_monthly_order_summary(current.where(_is_among(utc_month("transaction_timestamp"), touched))), *SUMMARY)
    reported = store.read(*SUMMARY).where(_is_among(F.col("transaction_month"), touched)) if store.exists(*SUMMARY) else fresh.limit(0)
    if not store.written_in(run, *RESTATEMENTS):
        store.append(month_changes(reported, fresh).select(F.lit(run).alias("run_month"), "*"), *RESTATEMENTS, run)
    # A row found on one side only has changed; each side has one row for a customer and month.
    changed = reported.unionByName(fresh).groupBy(*fresh.columns).count().where("count = 1").select("transaction_month").distinct()
    changed = [row[0] for row in changed.collect()]
    return replace_partitions(store, fresh.where(_is_among(F.col("transaction_month"), changed)), *SUMMARY, "transaction_month", changed, run)


def monthly_restatements(spark: SparkSession, feed_folder: str) -> DataFrame:
    """How late and re-sent orders changed the reported months, with one load for each UTC month in which lines landed."""
    store = TableStore(spark, new_run_folder(spark, "monthly-restatements"))
    feed = read_feed(spark, feed_folder, "order_feed").withColumn("_month", utc_month("landed_at"))
    for (month,) in sorted(feed.where("_month is not null").select("_month").distinct().collect()):
        refresh_order_summary(store, feed.where(F.col("_month") == month).select("value", "landed_at"), month, buckets=4)
    return store.read(*RESTATEMENTS)
