"""Payments and refunds that need a look: rows that break expectations, and refunds that no payment supports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.text import PAYMENT_STATUS_LABELS
from tierflow.operators.expectations import Expectation, apply_expectations
from tierflow.plans.customer_insight import newest_amounts
from tierflow.plans.jobs import RetailRun
from tierflow.sources.feeds import read_feed


def payment_expectations() -> list[Expectation]:
    """What a loaded payment should have to be of use."""
    return [
        Expectation("has_customer", F.col("customer_id").isNotNull(), "drop"),
        Expectation("has_time", F.col("payment_date").isNotNull(), "drop"),
        Expectation("known_status", F.col("payment_status").isin(list(PAYMENT_STATUS_LABELS)), "drop"),
        Expectation("has_method", F.col("payment_method").isNotNull(), "warn"),
    ]


def quarantine_payments(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Loaded payments without customer, time or known status, with the expectations they fail."""
    run = RetailRun(spark, feed_folder)
    return apply_expectations(run.bronze("payments"), payment_expectations(), run.store, "checked_payments")[1]


def refund_problems(payments: DataFrame, amounts: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per payment whose refunds have a problem, the first that applies.

    ``unknown_payment``: no payment has the id; ``not_paid``: none of its rows was successful; ``over_refunded``: more
    was refunded than paid. Rows sent twice count once. Refunds that name no payment form one row.
    """
    refunded = F.coalesce(F.sum("refund_amount"), F.lit(0)).cast("decimal(20,2)").alias("refunded_amount")
    claims = refunds.distinct().groupBy("payment_id").agg(F.count("*").alias("refund_count"), refunded)
    paid = payments.groupBy("payment_id").agg(F.coalesce(F.max(F.col("payment_status") == "Success"), F.lit(False)).alias("was_paid"))
    both = claims.join(paid, "payment_id", "left").join(newest_amounts(amounts), "payment_id", "left")
    problem = (
        F.when(F.col("was_paid").isNull(), "unknown_payment").when(~F.col("was_paid"), "not_paid").when(F.col("refunded_amount") > F.col("amount"), "over_refunded")
    )
    found = both.select("payment_id", problem.alias("problem"), "refund_count", "refunded_amount", F.col("amount").cast("decimal(20,2)").alias("paid_amount"))
    return found.where("problem is not null")


def unsupported_refunds(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Refunds of unknown or unsuccessful payments, or together higher than the payment."""
    run = RetailRun(spark, feed_folder)
    return refund_problems(run.silver("payments"), read_feed(spark, feed_folder, "payment_amount_feed"), run.silver("refunds"))
