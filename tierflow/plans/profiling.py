"""Profiling jobs over the raw feeds and the silver order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators import profile
from tierflow.operators.quality import union_checks
from tierflow.plans.jobs import RetailRun
from tierflow.sources.feeds import read_feed

# Each feed's natural key, as the feed sends it.
FEED_KEYS = (
    ("customer_feed", "customer_id"),
    ("address_feed", "customer_id"),
    ("payment_feed", "payment_id"),
    ("refund_feed", "refund_id"),
    ("card_files", "path"),
)
ORDER_LINE_MEASURES = ("price", "quantity", "total_amount")


def null_counts(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Row and NULL counts of every customer_feed column in one pass."""
    return profile.null_counts(read_feed(spark, feed_folder, "customer_feed"))


def key_cardinality(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Rows against distinct non-NULL key values for each feed's natural key."""
    return union_checks(
        [profile.key_cardinality(read_feed(spark, feed_folder, t), k, t) for t, k in FEED_KEYS]
    )


def summary_stats(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Count, mean, stddev, extremes and approximate quartiles of the order-line measures."""
    return profile.summary_stats(RetailRun(spark, feed_folder).silver("orders"), ORDER_LINE_MEASURES)


def column_profile(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Type, NULLs, exact distinct values, minimum and maximum of every payment_feed column."""
    return profile.column_profile(read_feed(spark, feed_folder, "payment_feed"))


def approx_column_profile(spark: SparkSession, feed_folder: str) -> DataFrame:
    """The payment_feed column profile with sketched distinct counts, for very large tables."""
    return profile.column_profile(read_feed(spark, feed_folder, "payment_feed"), approximate=True)
