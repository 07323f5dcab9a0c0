"""Customers over time: what each month's load changed, earlier states of the table, and the spans in which records held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.times import utc_month
from tierflow.plans.jobs import RetailRun
from tierflow.plans.retail import CUSTOMER_KEYS, clean_customers, typed_customers
from tierflow.session import new_run_folder
from tierflow.sinks.keyed import KeyedTable
from tierflow.sinks.tables import TableStore
from tierflow.sources.feeds import bronze_customers_from_snapshot, read_feed

# The month whose state the restored table has.
RESTORED_MONTH = "2024-06"


def load_by_month(spark: SparkSession, feed_folder: str, buckets: int = 4) -> KeyedTable:
    """Silver customers after one recorded upsert for each UTC month in which customer rows landed."""
    table = KeyedTable(TableStore(spark, new_run_folder(spark, "customers-by-month")), "silver", "customers", CUSTOMER_KEYS, buckets)
    feed = read_feed(spark, feed_folder, "customer_feed").withColumn("_month", utc_month("landed_at"))
    for (month,) in sorted(feed.select("_month").distinct().collect()):
        landed = bronze_customers_from_snapshot(feed.where(F.col("_month") == month))
        table.upsert(clean_customers(landed), month, record_changes=True)
    return table


def customer_change_feed(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Every customer row that a monthly load inserted or changed, with its values before and after."""
    return load_by_month(spark, feed_folder).changes().withColumnRenamed("run", "run_month")


def restore_customers(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Silver customers put back, after all monthly loads, to what they were after June 2024."""
    return load_by_month(spark, feed_folder).restore(RESTORED_MONTH)


def record_spans(typed: DataFrame) -> DataFrame:
    """One row per customer and record that differs from the one before it, with the time span in which it held.

    ``typed`` has typed customer records and ``loyalty_tier``. Of records made at the same time only the greatest counts
    (by name, birth date, email, member-since date, telephone and tier, NULL lowest). Records without a time are left out.
    """
    columns = ["customer_name", "date_of_birth", "email", "member_since", "telephone", "loyalty_tier"]
    single = typed.where("created_timestamp is not null").groupBy("customer_id", F.col("created_timestamp").alias("valid_from"))
    records = single.agg(F.max(F.struct(*columns)).alias("record"))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    changed = records.withColumn("before", F.lag("record").over(in_time)).where("before is null or not record <=> before")
    ends = changed.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return ends.select("customer_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "record.*")


def customer_history(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Every version of each customer record and when it was valid."""
    run = RetailRun(spark, feed_folder)
    return run.store.overwrite(record_spans(typed_customers(run.bronze("customers"), ["loyalty_tier"])), "silver", "customer_history")
