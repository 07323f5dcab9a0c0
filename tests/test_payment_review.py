"""Expectations, unsupported refunds and rolling profiles on small rows and against brute force."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tierflow.operators.expectations import Expectation, apply_expectations
from tierflow.operators.quality import DataQualityError
from tierflow.plans.customer_versions import record_spans
from tierflow.plans.payment_review import quarantine_payments, refund_problems
from tierflow.plans.rolling_profile import PAYMENT_COLUMNS, rolling_payment_profile, rolling_profile, summarise_months
from tierflow.session import new_run_folder
from tierflow.sinks.tables import TableStore
from tests.conftest import rows_of


def test_expectations_split_rows_and_log_counts(spark):
    store = TableStore(spark, new_run_folder(spark, "expectations"))
    rows = spark.createDataFrame([(1, "a"), (None, "a"), (None, "a"), (-1, None), (2, None)], "n int, s string")
    expected = [Expectation("positive", F.col("n") > 0, "drop"), Expectation("named", F.col("s").isNotNull(), "warn")]
    passed, quarantined = apply_expectations(rows, expected, store, "things")
    assert rows_of(passed.collect()) == rows_of([(1, "a"), (2, None)])
    assert rows_of(quarantined.collect()) == rows_of([(None, "a", "positive"), (None, "a", "positive"), (-1, None, "positive,named")])
    log = store.read("audit", "expectations").select("expectation", "action", "failing_rows")
    assert rows_of(log.collect()) == rows_of([("positive", "drop", 3), ("named", "warn", 2)])
    with pytest.raises(DataQualityError, match="small"):
        apply_expectations(rows, [*expected, Expectation("small", F.col("n") < 2, "fail")], store, "things")
    assert store.read("silver", "things").count() == 2 and store.read("quarantine", "things").count() == 3
    assert apply_expectations(rows.where("false"), expected[1:], store, "nothing")[1].count() == 0
    with pytest.raises(ValueError):
        Expectation("x", F.lit(True), "ignore")


def test_quarantined_payments(spark, odd):
    found = quarantine_payments(spark, odd)
    bad = "customer_id is null or payment_date is null or payment_status is null or payment_status not in ('1', '2', '3', '4')"
    assert found.count() > 0 and found.where(f"not ({bad})").count() == 0
    assert found.where("payment_method is null and not endswith(failed_expectations, 'has_method')").count() == 0


def test_first_problem_of_a_refunded_payment(spark):
    payments = spark.createDataFrame([(1, "Success"), (1, "Failed"), (2, None), (3, "Success"), (None, "Success")], "payment_id long, payment_status string")
    sent = [(1, 10.0, 1), (1, 5.0, 2), (2, 1.0, 1), (3, None, 1), (9, 7.0, 1)]
    amounts = spark.createDataFrame([(i, a, datetime(2024, 1, d)) for i, a, d in sent], "payment_id long, amount double, landed_at timestamp")
    claims = [(1, 1, "3.00"), (2, 1, "3.00"), (2, 1, "3.00"), (3, 2, "1.00"), (4, 3, "99.00"), (5, None, "1.00"), (6, 9, None)]
    refunds = spark.createDataFrame([(r, p, Decimal(a) if a else None) for r, p, a in claims], "refund_id long, payment_id long, refund_amount decimal(10,2)")
    assert rows_of(refund_problems(payments, amounts, refunds).collect()) == rows_of([
        (1, "over_refunded", 2, Decimal(6), Decimal(5)), (2, "not_paid", 1, Decimal(1), Decimal(1)),
        (None, "unknown_payment", 1, Decimal(1), None), (9, "unknown_payment", 1, Decimal(0), Decimal(7)),
    ])


def test_spans_of_records(spark):
    schema = "customer_id long, created_timestamp timestamp, customer_name string, date_of_birth date, email string, member_since date, telephone string, loyalty_tier string"
    made = [(3, "b"), (1, None), (2, None), (2, None), (4, "b"), (5, "a"), (5, "c")]
    rows = spark.createDataFrame([(1, datetime(2024, 1, d), name, None, None, None, None, None) for d, name in made], schema)
    found = record_spans(rows).select("valid_from", "valid_to", "is_current", "customer_name").collect()
    assert rows_of(found) == rows_of([
        (datetime(2024, 1, 1), datetime(2024, 1, 3), False, None), (datetime(2024, 1, 3), datetime(2024, 1, 5), False, "b"),
        (datetime(2024, 1, 5), None, True, "c"),
    ])


def test_rolling_profile_against_all_rows(spark, sf001):
    feeds = [(pd.read_parquet(os.path.join(sf001, f"{name}.parquet")), columns) for name, columns in (("payment_feed", PAYMENT_COLUMNS), ("payment_amount_feed", ["amount"]))]
    found = {(r.month, r.column_name): r for r in rolling_payment_profile(spark, sf001).collect()}
    count = 0
    for feed, columns in feeds:
        landed = feed["landed_at"].dt.year * 12 + feed["landed_at"].dt.month - 1
        for end in sorted(landed.unique()):
            window = feed[(landed <= end) & (landed > end - 12)]
            for column in columns:
                count += 1
                row, values = found[f"{end // 12}-{end % 12 + 1:02d}", column], window[column].dropna()
                assert (row.row_count, row.null_count) == (len(window), len(window) - len(values))
                assert abs(row.distinct_count - values.nunique()) <= 0.05 * values.nunique()
                if column != "amount":
                    assert row.median is None and row.p95 is None
                    continue
                for value, rank in ((row.median, 0.5), (row.p95, 0.95)):
                    assert (values == value).any()
                    assert (values < value).mean() - 0.01 <= rank <= (values <= value).mean() + 0.01
    assert len(found) == count


def test_profile_of_a_column_without_values(spark):
    rows = spark.createDataFrame([(datetime(2024, 1, 1), None), (datetime(2025, 3, 1), 2.5)], "landed_at timestamp, amount double")
    found = rolling_profile(summarise_months(rows, ["amount"], ["amount"]))
    assert rows_of(found.collect()) == rows_of([("2024-01", "amount", 1, 1, 0, None, None), ("2025-03", "amount", 1, 0, 1, 2.5, 2.5)])
