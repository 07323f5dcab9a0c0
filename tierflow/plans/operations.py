"""Operational views of the feeds: how late rows land, and how payments split by method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.json import parse_json_typed, repair_order_date
from tierflow.functions.times import parse_utc_timestamp, utc_month
from tierflow.operators.quality import union_checks
from tierflow.plans.jobs import RetailRun
from tierflow.sources.feeds import read_feed

# A row counts as late when it lands more than this many days after its own event time.
LATE_AFTER_DAYS = 30
SECONDS_PER_DAY = 86400

# Feed → the event time text each row carries.
EVENT_TIMES = {
    "customer_feed": lambda df: F.col("created_timestamp"),
    "payment_feed": lambda df: F.col("payment_date"),
    "refund_feed": lambda df: F.col("refund_timestamp"),
    "order_feed": lambda df: parse_json_typed(
        repair_order_date("value"), "STRUCT<transaction_timestamp: STRING>"
    ).getField("transaction_timestamp"),
}


def lateness(feed: DataFrame, feed_name: str, event_text: Column, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing month: rows, rows landed more than ``late_after_days`` after their event, worst delay in days.

    Rows whose event time does not parse count as rows but are never late.
    """
    delay = (F.unix_micros(F.col("landed_at")) - F.unix_micros(parse_utc_timestamp(event_text))) / F.lit(1e6 * SECONDS_PER_DAY)
    rows = feed.select(utc_month("landed_at").alias("landing_month"), delay.alias("_delay"))
    return rows.groupBy("landing_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
        F.max("_delay").alias("max_delay_days"),
    ).select(F.lit(feed_name).alias("feed"), "landing_month", "rows", "late_rows", "max_delay_days")


def late_arrivals(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Rows landed more than 30 days after their event time, per feed and landing month."""
    parts = []
    for name, event in EVENT_TIMES.items():
        feed = read_feed(spark, feed_folder, name)
        parts.append(lateness(feed, name, event(feed)))
    return union_checks(parts)


def method_mix(payments: DataFrame) -> DataFrame:
    """Payments per UTC month and lower-cased method, with the method's share of the month.

    The share is a window over the aggregated rows (a handful of methods per
    month), never over the payments themselves.
    """
    monthly = payments.groupBy(
        F.date_format("payment_date", "yyyy-MM").alias("payment_month"),
        F.lower("payment_method").alias("payment_method"),
    ).agg(F.count(F.lit(1)).alias("payments"))
    month_total = F.sum("payments").over(Window.partitionBy("payment_month"))
    return monthly.withColumn("share", F.col("payments") / month_total)


def payment_method_mix(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Monthly payments per normalised method and its share of the month, from silver payments."""
    return method_mix(RetailRun(spark, feed_folder).silver("payments"))
