"""Physical plans: one JSON parse per line, no Python evaluation, pruned and filtered scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierflow.operators.rows import exclude_values
from tierflow.plans import profiling, reports, retail, semistructured
from tierflow.plans.jobs import RetailRun
from tierflow.sources.feeds import read_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_are_parsed_once_per_line(spark, sf0001):
    bronze = RetailRun(spark, sf0001).bronze("orders")
    plan = plan_text(retail.clean_orders(bronze))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "build",
    [
        lambda run: retail.clean_customers(run.bronze("customers")),
        lambda run: retail.clean_addresses(run.bronze("addresses")),
        lambda run: retail.clean_payments(run.bronze("payments")),
        lambda run: retail.clean_refunds(run.bronze("refunds")),
        lambda run: retail.clean_memberships(run.bronze("memberships")),
        lambda run: reports.revenue_mom(run.gold("order_summary_monthly")),
        lambda run: semistructured.nest_order_items(run.silver("orders")),
        lambda run: run.checks(),
    ],
)
def test_no_python_evaluation(spark, sf0001, build):
    plan = plan_text(build(RetailRun(spark, sf0001)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_are_pruned_and_filtered(spark, sf0001):
    orders = RetailRun(spark, sf0001).silver("orders")
    df = exclude_values(orders, "order_status", ["Cancelled"]).select("order_id")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,Cancelled))]" in plan
    assert "ReadSchema: struct<order_id:bigint,order_status:string>" in plan


def test_card_bytes_are_not_read_for_counts(spark, sf0001):
    plan = plan_text(read_feed(spark, sf0001, "card_files").select("path").where(F.col("length") > 0))
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_customers_is_a_top_k(spark, sf0001):
    plan = plan_text(reports.top_customers(RetailRun(spark, sf0001).sales(), 10))
    assert "TakeOrderedAndProject" in plan


def test_exact_profile_has_no_expand(spark, sf0001):
    plan = plan_text(profiling.column_profile(spark, sf0001))
    assert "Expand" not in plan
