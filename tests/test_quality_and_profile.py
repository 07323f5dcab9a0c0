"""Data-quality checks, the gate and the profiles on small rows and against brute force."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tierflow.operators import profile
from tierflow.operators.quality import (
    DataQualityError,
    duplicate_check,
    raise_on_failures,
    run_time,
    table_checks,
)
from tierflow.plans import profiling

TS = dt.datetime(2026, 1, 2, 3, 0, tzinfo=dt.timezone.utc)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_not_null_counts_nulls(spark):
    visits = spark.createDataFrame([("", 7.5), ("kiosk", None), (None, None), ("web", float("nan"))], "channel string, minutes double")
    columns = ["channel", "minutes"]
    for rows, nulls in ((visits, [1, 2]), (visits.where("minutes > 7"), [0, 0]), (visits.where("false"), [0, 0])):
        found = table_checks(rows, layer="bronze", table_name="visits", not_null=columns, run_timestamp=run_time(TS)).collect()
        assert {(r.column_name, r.row_count, r.status) for r in found} == {(c, n, "FAIL" if n else "PASS") for c, n in zip(columns, nulls)}
        assert {(r.check_name, r.run_timestamp) for r in found} == {("not_null", dt.datetime(2026, 1, 2, 3, 0))}


def test_duplicates_count_repeated_keys_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "id bigint")
    r = one(duplicate_check(df, ["id"], layer="silver", table_name="t", run_timestamp=run_time(TS)))
    assert (r.status, r.row_count) == ("FAIL", 2)


def test_reconciliation_reports_difference_even_on_pass(spark):
    three = spark.range(3)
    two = spark.range(2)
    ok = one(table_checks(two, upstream=three, layer="silver", table_name="t", run_timestamp=run_time(TS)))
    bad = one(table_checks(two, upstream=spark.range(1), layer="silver", table_name="t", run_timestamp=run_time(TS)))
    assert (ok.status, ok.row_count, ok.column_name) == ("PASS", 1, None)
    assert (bad.status, bad.row_count) == ("FAIL", 1)


def test_valid_values_ignore_nulls(spark):
    sizes = spark.createDataFrame([(s,) for s in ("S", "s", "M ", "", None, "M", "XXL", "XXL")], "size string")
    for rows, wrong in ((sizes, 5), (sizes.where("size in ('S', 'M')"), 0), (sizes.where("size is null"), 0), (sizes.where("false"), 0)):
        r = one(table_checks(rows, layer="gold", table_name="sizes", valid_values={"size": ["S", "M"]}, run_timestamp=run_time(TS)))
        assert (r.check_name, r.status, r.row_count) == ("valid_values", "FAIL" if wrong else "PASS", wrong)


def test_gate_names_failed_checks(spark):
    refunds = spark.createDataFrame([("Courier",), (None,)], "refund_source string")
    rows = table_checks(refunds, layer="silver", table_name="refunds", not_null=["refund_source"], upstream=refunds, run_timestamp=run_time(TS))
    with pytest.raises(DataQualityError, match="not_null on refunds.refund_source"):
        raise_on_failures(rows.where(F.col("status") == "FAIL"))
    raise_on_failures(rows.where(F.col("status") == "XX"))


def test_null_counts_and_empty_strings(spark):
    df = spark.createDataFrame([("", None), (None, 1), ("a", 2)], "s string, n int")
    got = {r.column_name: (r.row_count, r.null_count) for r in profile.null_counts(df).collect()}
    assert got == {"s": (3, 1), "n": (3, 1)}


def test_column_profile_matches_brute_force(spark, odd):
    got = {r.column_name: r for r in profiling.column_profile(spark, odd).collect()}
    pdf = pd.read_parquet(os.path.join(odd, "payment_feed.parquet"))
    for col in pdf.columns:
        s = pdf[col].dropna()
        r = got[col]
        assert r.null_count == int(pdf[col].isna().sum())
        assert r.distinct_count == s.nunique()
        if col in ("payment_id", "customer_id"):
            assert (r.min_value, r.max_value) == (str(int(s.min())), str(int(s.max())))
        elif col == "landed_at":
            lo = s.min().tz_convert("UTC").tz_localize(None)
            assert r.min_value.startswith(lo.strftime("%Y-%m-%d %H:%M:%S"))
        else:
            assert (r.min_value, r.max_value) == (min(s), max(s))
    assert got["landed_at"].data_type == "timestamp" and got["payment_id"].data_type == "bigint"


def test_approx_profile_within_five_percent(spark, odd):
    exact = {r.column_name: r.distinct_count for r in profiling.column_profile(spark, odd).collect()}
    approx = {r.column_name: r.distinct_count for r in profiling.approx_column_profile(spark, odd).collect()}
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n


def test_summary_stats_quartile_ranks(spark, sf001):
    from tierflow.plans.jobs import RetailRun

    orders = RetailRun(spark, sf001).silver("orders")
    stats = {r.column_name: r for r in profile.summary_stats(orders, ["price", "quantity", "total_amount"]).collect()}
    pdf = orders.select("price", "quantity", "total_amount").toPandas()
    for col in ("price", "quantity", "total_amount"):
        s = pdf[col].dropna().astype(float).sort_values().reset_index(drop=True)
        r = stats[col]
        assert r["count"] == len(s) and r["min"] == s.iloc[0] and r["max"] == s.iloc[-1]
        assert abs(r.mean - s.mean()) < 1e-9 * max(1.0, abs(s.mean()))
        assert abs(r.stddev - s.std(ddof=1)) < 1e-6 * max(1.0, s.std(ddof=1))
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            exact_rank = q * (len(s) - 1)
            ranks = s.index[s == value]
            assert len(ranks) > 0
            assert min(abs(ranks - exact_rank)) <= 0.01 * len(s) + 1


def test_table_checks_fuse_reconciliation(spark):
    from tierflow.operators.quality import table_checks

    silver = spark.createDataFrame([(1, "Success"), (None, "Bogus"), (3, None)], "id bigint, s string")
    bronze = spark.createDataFrame([(1,), (2,)], "id bigint")
    got = {r.check_name: (r.status, r.row_count, r.column_name) for r in table_checks(
        silver, layer="silver", table_name="t", not_null=["id"], valid_values={"s": ["Success"]},
        upstream=bronze, run_timestamp=run_time(TS)).collect()}
    assert got == {"not_null": ("FAIL", 1, "id"), "valid_values": ("FAIL", 1, "s"),
                   "row_count_reconciliation": ("FAIL", 1, None)}
