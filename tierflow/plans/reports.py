"""Report measures over the gold tables (the dashboard's numbers as queries)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.times import month_index, month_start

CUSTOMER_ADDRESS_FIELDS = [
    "customer_name", "date_of_birth", "email", "telephone",
    "shipping_address_line_1", "shipping_city", "shipping_state", "shipping_postcode",
    "billing_address_line_1", "billing_city", "billing_state", "billing_postcode",
]
SUMMARY_COLUMNS = ["customer_id", "transaction_month", "total_orders", "total_items", "total_amount"]


def sales_with_customer(summary: DataFrame, customer_address: DataFrame) -> DataFrame:
    """Each monthly summary row with its customer's profile and addresses (left join).

    The summary keeps every row, so grouped totals still add up to the
    summary's; a customer with several address rows repeats the summary row.
    """
    return summary.select(*SUMMARY_COLUMNS).join(
        customer_address.select("customer_id", *CUSTOMER_ADDRESS_FIELDS), "customer_id", "left"
    )


def _kpis(df: DataFrame) -> DataFrame:
    revenue = F.sum("total_amount")
    orders = F.sum("total_orders")
    customers = F.count_distinct("customer_id")
    return df.agg(
        revenue.alias("total_revenue"),
        orders.alias("total_orders"),
        F.sum("total_items").alias("total_items"),
        F.try_divide(revenue.cast("double"), orders.cast("double")).alias("average_order_value"),
        customers.alias("active_customers"),
        F.try_divide(revenue.cast("double"), customers.cast("double")).alias("revenue_per_customer"),
    )


def sales_kpis(summary: DataFrame) -> DataFrame:
    """One row: revenue, orders, items, average order value, active customers, revenue per customer.

    Ratios are NULL when the divisor is 0 or NULL.
    """
    return _kpis(summary)


def sliced_kpis(
    sales: DataFrame,
    first_month: str,
    last_month: str,
    states: Sequence[str] | None = None,
    state_filter: Column | None = None,
) -> DataFrame:
    """The headline figures over a month range (inclusive ``yyyy-MM``) and a set of billing states.

    The states are either listed or given as a predicate on ``billing_state``;
    both filters are applied before the aggregation.
    """
    month = F.col("transaction_month")
    cond = month.isNotNull() & (month >= F.lit(first_month)) & (month <= F.lit(last_month))
    if states is not None:
        cond = cond & F.col("billing_state").isin(list(states))
    if state_filter is not None:
        cond = cond & state_filter
    return _kpis(sales.where(cond))


def revenue_by_month(summary: DataFrame) -> DataFrame:
    """Revenue per month keyed by the month's first day; the NULL month is one row."""
    return summary.groupBy(month_start("transaction_month").alias("month_start")).agg(
        F.sum("total_amount").alias("total_revenue")
    )


def revenue_by_state(sales: DataFrame) -> DataFrame:
    """Revenue per billing state (exact text); no customer or no state is the NULL group."""
    return sales.groupBy("billing_state").agg(F.sum("total_amount").alias("total_revenue"))


def top_customers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer names with the most revenue; ties by name, NULLs last.

    Planned as a partial aggregation then a top-k (``TakeOrderedAndProject``):
    no full sort.
    """
    totals = sales.groupBy("customer_name").agg(F.sum("total_amount").alias("total_revenue"))
    return totals.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_last()).limit(n)


def customer_detail(sales: DataFrame) -> DataFrame:
    """Per (name, email): orders, revenue and revenue per distinct customer id."""
    revenue = F.sum("total_amount")
    customers = F.count_distinct("customer_id")
    return sales.groupBy("customer_name", "email").agg(
        F.sum("total_orders").alias("total_orders"),
        revenue.alias("total_revenue"),
        F.try_divide(revenue.cast("double"), customers.cast("double")).alias("revenue_per_customer"),
    )


def revenue_mom(summary: DataFrame) -> DataFrame:
    """Month-over-month change against the previous calendar month (not the previous row).

    Monthly totals are tiny (one row per calendar month), so the lookup of the
    previous month is a join on ``month index − 1`` over that small table. A
    month without rows gives a NULL previous revenue; a NULL or 0 previous
    revenue gives a NULL change. Filter months after this step.
    """
    monthly = (
        summary.where(F.col("transaction_month").isNotNull())
        .groupBy("transaction_month")
        .agg(F.sum("total_amount").alias("total_revenue"))
        .withColumn("_idx", month_index("transaction_month"))
    )
    previous = monthly.select(
        (F.col("_idx") + 1).alias("_idx"), F.col("total_revenue").alias("previous_revenue")
    )
    joined = monthly.join(previous, "_idx", "left")
    change = F.try_divide(
        (F.col("total_revenue") - F.col("previous_revenue")).cast("double"),
        F.nullif(F.col("previous_revenue"), F.lit(0)).cast("double"),
    )
    return joined.select("transaction_month", "total_revenue", "previous_revenue", change.alias("revenue_mom"))
