"""The standard data-quality suite over the silver tables, its audit log and its gate."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tierflow.functions.text import PAYMENT_STATUS_LABELS
from tierflow.operators.quality import (
    duplicate_check,
    failed_checks,
    raise_on_failures,
    run_time,
    table_checks,
    union_checks,
)
from tierflow.sinks.tables import TableStore

LAYER = "silver"
AUDIT_LAYER, AUDIT_TABLE = "audit", "dq_results"


def standard_checks(
    silver: Mapping[str, DataFrame],
    bronze: Mapping[str, DataFrame],
    run_timestamp: datetime | None = None,
) -> DataFrame:
    """The sixteen standard checks as one lazy DataFrame of audit rows.

    ``silver`` holds customers, payments, refunds, addresses and orders;
    ``bronze`` holds customers, payments and refunds (the reconciliation
    upstreams; bronze customers are counted over rows with an id).
    """
    ts = run_time(run_timestamp)
    customers, payments, refunds = silver["customers"], silver["payments"], silver["refunds"]
    addresses, orders = silver["addresses"], silver["orders"]
    checks = [
        table_checks(
            customers, layer=LAYER, table_name="customers", not_null=["customer_id"],
            upstream=bronze["customers"].where("customer_id IS NOT NULL"), run_timestamp=ts,
        ),
        table_checks(
            payments, layer=LAYER, table_name="payments", not_null=["payment_id"],
            valid_values={"payment_status": list(PAYMENT_STATUS_LABELS.values())},
            upstream=bronze["payments"], run_timestamp=ts,
        ),
        table_checks(
            refunds, layer=LAYER, table_name="refunds", not_null=["refund_id", "refund_source"],
            upstream=bronze["refunds"], run_timestamp=ts,
        ),
        table_checks(addresses, layer=LAYER, table_name="addresses", not_null=["customer_id"], run_timestamp=ts),
        table_checks(orders, layer=LAYER, table_name="orders", not_null=["order_id", "order_status"], run_timestamp=ts),
        duplicate_check(customers, ["customer_id"], layer=LAYER, table_name="customers", run_timestamp=ts),
        duplicate_check(payments, ["payment_id"], layer=LAYER, table_name="payments", run_timestamp=ts),
        duplicate_check(refunds, ["refund_id"], layer=LAYER, table_name="refunds", run_timestamp=ts),
        duplicate_check(addresses, ["customer_id"], layer=LAYER, table_name="addresses", run_timestamp=ts),
        duplicate_check(orders, ["order_id", "item_id"], layer=LAYER, table_name="orders", run_timestamp=ts),
    ]
    return union_checks(checks)


def log_checks(store: TableStore, checks: DataFrame, run_id: str | None = None) -> DataFrame:
    """Append one run's check rows to the audit table, keeping every earlier run; return this run's rows."""
    return store.append(checks, AUDIT_LAYER, AUDIT_TABLE, run_id)


def gate(run_rows: DataFrame) -> DataFrame:
    """After the rows are written: raise when any check failed, listing them; else return no rows."""
    failed = failed_checks(run_rows)
    raise_on_failures(failed)
    return failed
