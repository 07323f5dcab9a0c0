"""What customers come back for: revenue by loyalty tier, retention, refunds and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.times import month_index
from tierflow.operators.ranking import latest_per_key
from tierflow.operators.rows import drop_null_keys, exclude_values
from tierflow.plans.jobs import RetailRun
from tierflow.plans.retail import EXCLUDED_ORDER_STATUSES, clean_customers
from tierflow.sources.feeds import conform_to_ddl, read_feed

PAYMENT_AMOUNTS_DDL = "payment_id BIGINT, amount DECIMAL(10,2)"


def tier_revenue(summary: DataFrame, tiers: DataFrame) -> DataFrame:
    """Revenue and active customers per month and ``loyalty_tier``; ``tiers`` has one row per customer.

    Sales of customers without a record or a tier count under a NULL tier, so the rows add up to all revenue.
    """
    sales = summary.join(tiers.select("customer_id", "loyalty_tier"), "customer_id", "left")
    return sales.groupBy("transaction_month", "loyalty_tier").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count("customer_id").alias("active_customers"),  # the summary has a customer once a month
    )


def customer_tier_revenue(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Monthly revenue per loyalty tier of each customer's newest record."""
    run = RetailRun(spark, feed_folder)
    return tier_revenue(run.gold("order_summary_monthly"), clean_customers(run.bronze("customers"), extra=["loyalty_tier"]))


def retention(summary: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since: how many of those customers bought again.

    ``retention`` is their share of all customers who first bought in ``cohort_month``.
    """
    own = drop_null_keys(summary, ["customer_id", "transaction_month"])
    own = own.withColumn("cohort_month", F.min("transaction_month").over(Window.partitionBy("customer_id")))
    since = (month_index("transaction_month") - month_index("cohort_month")).cast("int")
    active = own.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_customers"))
    # In the first month all customers of a cohort are active.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_customers",
        (F.col("active_customers") / size).alias("retention"),
    )


def customer_retention(spark: SparkSession, feed_folder: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later month."""
    return retention(RetailRun(spark, feed_folder).gold("order_summary_monthly"))


def newest_amounts(amounts: DataFrame) -> DataFrame:
    """Each payment's amount: of those sent, the one that landed last, rounded to cents."""
    newest = latest_per_key(
        drop_null_keys(amounts, "payment_id"), keys=["payment_id"], order_by="landed_at", tie_breakers=["amount"], keep=["payment_id", "amount"]
    )
    return conform_to_ddl(newest, PAYMENT_AMOUNTS_DDL)


def refund_rates(payments: DataFrame, amounts: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds of each month against its successful payments, by count and by amount.

    ``amounts`` holds each payment's amounts as sent; the one that landed last counts. Rows sent twice
    count once, missing amounts add nothing, and rates are NULL in months without payments.
    """
    paid = payments.distinct().where("payment_status = 'Success'").join(newest_amounts(amounts), "payment_id", "left")
    month = "date_format({}, 'yyyy-MM') AS month"
    rows = paid.selectExpr(month.format("payment_date"), "1 AS payment", "amount AS paid").unionByName(
        refunds.distinct().selectExpr(month.format("refund_date"), "1 AS refund", "refund_amount AS refunded"), allowMissingColumns=True
    )

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(name), F.lit(0).cast("decimal(20,2)")).alias(f"{name}_amount")

    months = rows.groupBy("month").agg(
        F.count("payment").alias("payment_count"), total("paid"), F.count("refund").alias("refund_count"), total("refunded")
    )
    return months.select(
        "*",
        (F.col("paid_amount") - F.col("refunded_amount")).cast("decimal(20,2)").alias("net_amount"),
        F.try_divide("refund_count", "payment_count").alias("refund_count_rate"),
        F.try_divide(F.col("refunded_amount").cast("double"), F.col("paid_amount").cast("double")).alias("refund_amount_rate"),
    )


def refund_rate_by_month(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Refund count and refunded amount per calendar month against that month's payments."""
    run = RetailRun(spark, feed_folder)
    return refund_rates(run.silver("payments"), read_feed(spark, feed_folder, "payment_amount_feed"), run.silver("refunds"))


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Each pair of products found in one basket, and how much more often than chance (``lift``).

    ``baskets`` has distinct rows (``order_id``, ``item_id``) and is read several times, so store it first.
    """
    items = baskets.groupBy("item_id").agg(F.count("*").alias("orders"))
    others = baskets.select("order_id", F.col("item_id").alias("item_b"))
    pairs = baskets.withColumnRenamed("item_id", "item_a").join(others, "order_id").where("item_a < item_b")
    pairs = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(items.withColumnsRenamed({"item_id": f"item_{side}", "orders": f"orders_{side}"}), f"item_{side}")
    orders = baskets.select("order_id").distinct().count()
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def bought_together(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Which products are ordered together, over all realised orders."""
    run = RetailRun(spark, feed_folder)
    lines = exclude_values(run.silver("orders"), "order_status", EXCLUDED_ORDER_STATUSES)
    baskets = drop_null_keys(lines.select("order_id", "item_id"), ["order_id", "item_id"]).distinct()
    return product_pairs(run.store.overwrite(baskets, "gold", "baskets"))
