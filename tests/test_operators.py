"""Operators and functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tierflow.functions.json import repair_order_date
from tierflow.functions.text import decode_codes, key_from_path, parse_decimal_text, parse_integer_text, split_packed
from tierflow.functions.times import month_index, month_start, parse_iso_date, parse_utc_timestamp, utc_date, utc_month, utc_time_of_day
from tierflow.operators.merge import DuplicateUpdateKeyError, merge_rows
from tierflow.operators.pivot import pivot_by_type
from tierflow.operators.ranking import latest_per_key
from tierflow.operators.rows import exclude_values, explode_distinct
from tierflow.plans import retail
from tierflow.session import new_run_folder
from tierflow.sinks.tables import TableStore


def test_time_text_accepts_only_two_shapes(spark):
    df = spark.createDataFrame(
        [("2024-01-31 23:30:00",), ("2024-01-31T23:30:00Z",), ("2024-01-31T23:30:00",), ("2024-13-45 25:61:00",),
         ("n/a",), ("",), (None,), ("2024/01/31 23:30:00",), (" 2024-01-31 23:30:00",)], "s string")
    got = [r[0] for r in df.select(parse_utc_timestamp("s")).collect()]
    want = dt.datetime(2024, 1, 31, 23, 30)
    assert got == [want, want, want, None, None, None, None, None, None]


def test_utc_parts_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.createDataFrame([("2024-01-31 23:30:05",)], "s string").select(
            utc_date(parse_utc_timestamp("s")).alias("d"), utc_time_of_day(parse_utc_timestamp("s")).alias("t"),
            utc_month(parse_utc_timestamp("s")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.d, row.t, row.m) == (dt.date(2024, 1, 31), "23:30:05", "2024-01")


def test_dates_ids_and_amounts(spark):
    df = spark.createDataFrame(
        [("1815-12-10", " 12", "31.225"), ("10/05/1990", "C12", "-0.005"), ("2024-02-30", "12.0", "abc"), (None, "", None),
         ("2024-03-05", "99999999999999999999", "123456789.99")],
        "d string, i string, a string")
    rows = df.select(parse_iso_date("d"), parse_integer_text("i"), parse_decimal_text("a")).collect()
    assert [r[0] for r in rows] == [dt.date(1815, 12, 10), None, None, None, dt.date(2024, 3, 5)]
    assert [r[1] for r in rows] == [12, None, None, None, None]
    assert [r[2] for r in rows] == [Decimal("31.23"), Decimal("-0.01"), None, None, None]


def test_month_helpers(spark):
    row = spark.createDataFrame([("2024-02",)], "m string").select(month_start("m"), month_index("m")).first()
    assert row[0] == dt.date(2024, 2, 1) and row[1] == 2024 * 12 + 2


def test_codes_packed_reasons_and_card_ids(spark):
    df = spark.createDataFrame(
        [("1", "Damaged:Courier", "file:/landing/memberships/a/123.png"),
         ("9", "Damaged", "file:/landing/memberships/a/card-123.png"),
         (" 2", "Damaged:", "file:/landing/memberships/b/123_v2.png"),
         (None, "a:b:c", "/x/0042.png"), ("4", None, "")],
        "c string, r string, p string")
    reason, source = split_packed("r")
    rows = df.select(decode_codes("c"), reason, source, key_from_path("p")).collect()
    assert [r[0] for r in rows] == ["Success", None, None, None, "Failed"]
    assert [(r[1], r[2]) for r in rows] == [("Damaged", "Courier"), ("Damaged", None), ("Damaged", ""), ("a", "b"), (None, None)]
    assert [r[3] for r in rows] == ["123", "", "", "0042", ""]


def test_order_date_repair_allows_any_whitespace(spark):
    df = spark.createDataFrame(
        [('{"order_date": 2024-03-05}',), ('{"order_date":2024-03-05}',), ('{"order_date":   2024-03-05}',),
         ('{"order_date": "2024-03-05"}',)], "value string")
    got = [r[0] for r in df.select(repair_order_date("value")).collect()]
    assert got[:3] == ['{"order_date": "2024-03-05"}'] * 3
    assert got[3] == '{"order_date": "2024-03-05"}'


def test_latest_per_key_ties_and_null_times(spark):
    df = spark.createDataFrame(
        [(1, None, "z"), (1, dt.datetime(2024, 1, 1), "a"), (1, dt.datetime(2024, 1, 1), "b"),
         (2, None, "x"), (2, None, None), (3, dt.datetime(2023, 1, 1), None)],
        "k int, ts timestamp, name string")
    got = {r.k: (r.ts, r.name) for r in latest_per_key(df, ["k"], "ts", ["name"]).collect()}
    assert got == {1: (dt.datetime(2024, 1, 1), "b"), 2: (None, "x"), 3: (dt.datetime(2023, 1, 1), None)}


def test_pivot_blends_fields_and_keeps_other_types(spark):
    df = spark.createDataFrame(
        [("1", "shipping", "A St", None), ("1", "shipping", "B St", "Town"), ("1", "billing", "C St", "City"),
         ("2", "home", "D St", "X"), (None, "billing", "E St", None), ("3", "Shipping", "F St", "Y")],
        "id string, t string, line string, city string")
    got = {r.id: tuple(r)[1:] for r in pivot_by_type(df, "id", "t", ["shipping", "billing"], ["line", "city"]).collect()}
    assert got["1"] == ("B St", "Town", "C St", "City")
    assert got["2"] == (None, None, None, None)
    assert got[None] == (None, None, "E St", None)
    assert got["3"] == (None, None, None, None)


def test_explode_distinct_and_exclusions(spark):
    df = spark.createDataFrame([(1, [1, 1, 2]), (2, []), (3, None)], "k int, a array<int>")
    assert sorted((r.k, r.x) for r in explode_distinct(df, "a", "x").collect()) == [(1, 1), (1, 2)]
    s = spark.createDataFrame([("Cancelled",), ("cancelled",), ("Pending",), (None,), ("Shipped",)], "s string")
    assert sorted(r.s for r in exclude_values(s, "s", ["Cancelled", "Pending"]).collect()) == ["Shipped", "cancelled"]


def test_merge_replaces_whole_rows_and_inserts(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "n", "z")], "id bigint, name string, email string")
    updates = spark.createDataFrame([(1, "A", None), (3, "c", "w"), (None, "m", "v")], "id bigint, name string, email string")
    got = sorted(merge_rows(target, updates, ["id"]).collect(), key=lambda r: (r.id is None, r.id or 0, r.name))
    assert [tuple(r) for r in got] == [(1, "A", None), (2, "b", "y"), (3, "c", "w"), (None, "m", "v"), (None, "n", "z")]


def test_merge_rejects_empty_keys(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        merge_rows(df, df, [])


def test_store_upsert_create_rerun_and_duplicate_matches(spark):
    store = TableStore(spark, new_run_folder(spark, "test-upsert"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "customer_id bigint, customer_name string")
    second = spark.createDataFrame([(1, "A"), (3, "c")], "customer_id bigint, customer_name string")
    store.upsert(first, "silver", "customers", ["customer_id"])
    store.upsert(second, "silver", "customers", ["customer_id"])
    after = sorted(tuple(r) for r in store.read("silver", "customers").collect())
    assert after == [(1, "A"), (2, "b"), (3, "c")]
    store.upsert(second, "silver", "customers", ["customer_id"])
    assert sorted(tuple(r) for r in store.read("silver", "customers").collect()) == after
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "customer_id bigint, customer_name string")
    with pytest.raises(DuplicateUpdateKeyError):
        store.upsert(dup, "silver", "customers", ["customer_id"])
    assert sorted(tuple(r) for r in store.read("silver", "customers").collect()) == after
    with pytest.raises(ValueError):
        store.upsert(second, "silver", "customers", [])


def test_store_versions_and_appends(spark):
    store = TableStore(spark, new_run_folder(spark, "test-store"))
    store.overwrite(spark.createDataFrame([(1,)], "a int"), "gold", "t")
    store.overwrite(spark.createDataFrame([(2, "x")], "a int, b string"), "gold", "t")
    assert [tuple(r) for r in store.read("gold", "t").collect()] == [(2, "x")]
    store.append(spark.createDataFrame([(1,)], "a int"), "audit", "log")
    store.append(spark.createDataFrame([(2,)], "a int"), "audit", "log")
    assert sorted(r.a for r in store.read("audit", "log").collect()) == [1, 2]


def test_clean_orders_items(spark):
    lines = [
        # made-up order documents for the test: bare date, duplicate item, fractional price, cut-short line
        '{"customer_id": 7, "items": [{"category": "c", "details": {"brand": "b", "color": "red"}, "item_id": 1, '
        '"name": "Lamp", "price": 10, "quantity": 2}, {"category": "c", "details": {"brand": "b", "color": "red"}, '
        '"item_id": 1, "name": "Lamp", "price": 10, "quantity": 2}, {"item_id": 2, "name": "Cup", "price": 12.5, '
        '"quantity": 1}], "order_date": 2024-03-05, "order_id": 100, "order_status": "Completed", '
        '"payment_method": "card", "total_amount": 99, "transaction_timestamp": "2024-03-05T10:00:00Z"}',
        '{"customer_id": 8, "items": [], "order_date":2024-03-05, "order_id": 101, "order_status": "Pending"}',
        '{"customer_id": 9, "items": null, "order_date": "2024-03-05", "order_id": 102}',
        '{"customer_id": 9, "items": [{"item_id": 3',
    ]
    bronze = spark.createDataFrame([(v, "f") for v in lines], "value string, file_path string")
    rows = retail.clean_orders(bronze).collect()
    assert sorted((r.order_id, r.item_id, r.price, r.quantity) for r in rows) == [(100, 1, 10, 2), (100, 2, None, 1)]
    assert {r.transaction_timestamp for r in rows} == {dt.datetime(2024, 3, 5, 10, 0)}
    assert [r.value for r in retail.unparseable_orders(bronze).collect()] == [lines[3]]


def test_monthly_summary_counts_distinct_orders_and_revenue(spark):
    orders = spark.createDataFrame(
        [(1, "Completed", dt.datetime(2024, 1, 5), 7, 2, 10), (1, "Completed", dt.datetime(2024, 1, 5), 7, 1, 5),
         (2, "Shipped", dt.datetime(2024, 1, 9), 7, 1, None), (3, "Cancelled", dt.datetime(2024, 1, 9), 7, 1, 100),
         (4, None, dt.datetime(2024, 1, 9), 7, 1, 100), (5, "cancelled", None, 7, 3, 2), (None, "Returned", dt.datetime(2024, 2, 1), 8, None, None)],
        "order_id bigint, order_status string, transaction_timestamp timestamp, customer_id bigint, quantity bigint, price bigint")
    got = {(r.customer_id, r.transaction_month): tuple(r)[2:] for r in retail.build_monthly_order_summary(orders).collect()}
    assert got == {(7, "2024-01"): (2, 4, 25), (7, None): (1, 3, 6), (8, "2024-02"): (0, None, None)}


def test_export_csv_replaces_folder_and_single_file(spark):
    import glob
    import os
    import tempfile

    from tierflow.sinks.export import export_csv, read_csv_text

    folder = tempfile.mkdtemp(prefix="tierflow-export-") + "/out"
    df = spark.createDataFrame([(1, None), (2, "2024-01")], "customer_id bigint, transaction_month string")
    export_csv(df.where("customer_id = 1"), folder)
    export_csv(df, folder, single_file=True)
    parts = glob.glob(f"{folder}/part-*.csv")
    assert len(parts) == 1
    assert open(parts[0]).readline().strip() == "customer_id,transaction_month"
    assert sorted(tuple(r) for r in read_csv_text(spark, folder).collect()) == [("1", None), ("2", "2024-01")]
    foreign = tempfile.mkdtemp(prefix="tierflow-foreign-")
    with pytest.raises(FileExistsError):
        export_csv(df, foreign)
    assert os.path.isdir(foreign)


def test_store_views_are_readable_by_name(spark):
    from tierflow.sources.files import read_table_scan

    store = TableStore(spark, new_run_folder(spark, "test-views"), register_views=True)
    store.overwrite(spark.createDataFrame([(1, "a")], "id int, v string"), "silver", "things")
    assert [tuple(r) for r in read_table_scan(spark, "silver_things").collect()] == [(1, "a")]
    store.overwrite(spark.createDataFrame([(2, "b", True)], "id int, v string, flag boolean"), "silver", "things")
    assert [tuple(r) for r in read_table_scan(spark, "silver_things").collect()] == [(2, "b", True)]


def test_address_ids_match_as_trimmed_integers(spark):
    customers = spark.createDataFrame(
        [(12, "Ann", None, None, None)], "customer_id bigint, customer_name string, date_of_birth date, email string, telephone string")
    cols = ", ".join(f"{c} string" for c in retail.ADDRESS_OUTPUT_COLUMNS)
    addresses = spark.createDataFrame(
        [(i, *([None] * 8)) for i in ("12", " 12", "C12", "12.0", None)], f"customer_id string, {cols}")
    got = retail.build_customer_address(customers, addresses).collect()
    assert [r.customer_id for r in got] == [12, 12]


def test_month_over_month_uses_the_calendar_month(spark):
    from tierflow.plans import reports

    summary = spark.createDataFrame(
        [(1, "2024-01", 100), (1, "2024-03", 50), (2, "2024-04", 0), (2, "2024-05", 10), (3, None, 7), (1, "2023-12", 80)],
        "customer_id bigint, transaction_month string, total_amount bigint")
    got = {r.transaction_month: (r.total_revenue, r.previous_revenue, r.revenue_mom) for r in reports.revenue_mom(summary).collect()}
    assert got["2024-01"] == (100, 80, 0.25)
    assert got["2024-03"] == (50, None, None)
    assert got["2024-04"] == (0, 50, -1.0)
    assert got["2024-05"] == (10, 0, None)
    assert None not in got


def test_ensure_parallelism_only_spreads_small_inputs(spark):
    from tierflow.operators.rows import ensure_parallelism

    small = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(16)
    assert ensure_parallelism(small, 8).rdd.getNumPartitions() == 8
    assert ensure_parallelism(wide, 8) is wide
    assert sorted(r.id for r in ensure_parallelism(small, 8).collect()) == list(range(100))


def test_texts_that_only_look_like_times_and_numbers(spark):
    texts = ["2024-01-01 00:00:00", "2024-01-01T00:00:00", "2024-01-01T00:00:00Z", "2024-01-01 00:00:00Z", "2024-01-01 00:00:00\n", "2024-01-01\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in df.select(parse_utc_timestamp("t")).collect()] == [True] * 3 + [False] * 3
    assert df.where(parse_iso_date("t").isNotNull()).count() == 0
    numbers = spark.createDataFrame([("12\n",), (" 12 ",), ("/1.png\n",)], "t string")
    assert [r[0] for r in numbers.select(parse_integer_text("t")).collect()] == [None, 12, None]
    assert [r[0] for r in numbers.select(key_from_path("t")).collect()] == ["", "", ""]
