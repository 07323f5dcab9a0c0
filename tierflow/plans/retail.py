"""Bronze → silver cleaning and silver → gold reporting tables.

Each function is a pure DataFrame → DataFrame transform (no I/O), so it can be
composed, unit-tested on small inline rows, and planned by Catalyst as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.json import is_json_object, parse_json_typed, repair_order_date
from tierflow.functions.text import decode_codes, key_from_path, parse_integer_text, split_packed
from tierflow.functions.times import (
    parse_iso_date,
    parse_utc_timestamp,
    split_timestamp,
    utc_month,
)
from tierflow.operators.pivot import pivot_by_type
from tierflow.operators.ranking import latest_per_key
from tierflow.operators.rows import drop_null_keys, exclude_values, explode_distinct, flatten_struct

# Natural keys of the silver tables.
CUSTOMER_KEYS = ["customer_id"]
ADDRESS_KEYS = ["customer_id"]
ORDER_KEYS = ["order_id", "item_id"]
PAYMENT_KEYS = ["payment_id"]
REFUND_KEYS = ["refund_id"]
MEMBERSHIP_KEYS = ["customer_id"]

# Order statuses that are not realised revenue.
EXCLUDED_ORDER_STATUSES = ("Cancelled", "Pending")
# Address types pivoted into columns, and the fields taken for each.
ADDRESS_TYPES = ("shipping", "billing")
ADDRESS_COLUMNS = ("address_line_1", "city", "state", "postcode")

SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "date_of_birth", "email",
    "member_since", "telephone", "created_timestamp",
]
ADDRESS_OUTPUT_COLUMNS = [f"{t}_{c}" for t in ADDRESS_TYPES for c in ADDRESS_COLUMNS]


def clean_customers(bronze: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed customers, one row per id: the newest record by ``created_timestamp``.

    Casts come first (ids: integer text after trimming; dates ``yyyy-MM-dd``;
    times as UTC), NULL ids are dropped, then the latest record wins: NULL times
    rank last and ties go to the greatest name, birth date, email, member-since
    date and telephone, NULL lowest. ``extra`` names further columns to keep as sent; among
    records alike in all others, the one with the greatest of these wins.
    """
    return newest_customers(typed_customers(bronze, extra), extra)


def typed_customers(bronze: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every customer record with an id, typed as :func:`clean_customers` says, and the columns ``extra`` as sent."""
    typed = bronze.select(
        parse_integer_text("customer_id").alias("customer_id"),
        F.col("customer_name"),
        parse_iso_date("date_of_birth").alias("date_of_birth"),
        F.col("email"),
        parse_iso_date("member_since").alias("member_since"),
        F.col("telephone"),
        parse_utc_timestamp("created_timestamp").alias("created_timestamp"),
        *extra,
    )
    return drop_null_keys(typed, CUSTOMER_KEYS)


def newest_customers(typed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per customer, by the rule of :func:`clean_customers`, from rows that it has typed."""
    return latest_per_key(
        typed,
        keys=CUSTOMER_KEYS,
        order_by="created_timestamp",
        tie_breakers=["customer_name", "date_of_birth", "email", "member_since", "telephone", *extra],
        keep=[*SILVER_CUSTOMER_COLUMNS, *extra],
    )


def clean_addresses(bronze: DataFrame) -> DataFrame:
    """One row per customer id text: shipping and billing fields side by side."""
    return pivot_by_type(bronze, "customer_id", "address_type", ADDRESS_TYPES, ADDRESS_COLUMNS)


def merged_addresses(pivoted: DataFrame) -> DataFrame:
    """One row per customer id text from rows that :func:`clean_addresses` made of different parts of bronze."""
    return pivoted.groupBy(*ADDRESS_KEYS).agg(*(F.max(c).alias(c) for c in ADDRESS_OUTPUT_COLUMNS))


# Column of a silver order line → where the order document holds it.
ORDER_LINE = {
    **{name: f"document.{name}" for name in ("order_id", "order_status", "payment_method", "total_amount", "transaction_timestamp", "customer_id")},
    **{name: f"line.{name}" for name in ("item_id", "name", "price", "quantity", "category")},
    **{name: f"line.details.{name}" for name in ("brand", "color")},
}


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Order text → one row per distinct line item, with the fields of its order."""
    documents = bronze.select(parse_json_typed(repair_order_date("value")).alias("document"))
    lines = explode_distinct(documents.select("document", "document.items"), "items", "line")
    return flatten_struct(lines, ORDER_LINE).withColumn("transaction_timestamp", parse_utc_timestamp("transaction_timestamp"))


def unparseable_orders(bronze: DataFrame) -> DataFrame:
    """Order lines that are still not one JSON object after the date repair, with their file."""
    return bronze.where(~is_json_object(repair_order_date("value"))).select("value", F.col("file_path").alias("source_file"))


def clean_payments(bronze: DataFrame) -> DataFrame:
    """Payments with the time split into UTC date and time of day and the status code decoded."""
    return bronze.select(
        "payment_id",
        "customer_id",
        *split_timestamp("payment_date", "payment_date", "payment_time"),
        decode_codes("payment_status").alias("payment_status"),
        "payment_method",
    )


def clean_refunds(bronze: DataFrame) -> DataFrame:
    """Refunds with the time split and the packed ``reason:source`` split in two."""
    reason, source = split_packed("refund_reason")
    return bronze.select(
        "refund_id",
        "payment_id",
        *split_timestamp("refund_timestamp", "refund_date", "refund_time"),
        "refund_amount",
        reason.alias("refund_reason"),
        source.alias("refund_source"),
    )


def clean_memberships(bronze: DataFrame) -> DataFrame:
    """Card files → customer id text from the file name and the bytes unchanged."""
    return bronze.select(key_from_path("path").alias("customer_id"), F.col("content").alias("membership_card"))


def build_customer_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers joined to their pivoted addresses (inner), 13 columns.

    The address id is text; it matches when, trimmed, it reads as the same
    64-bit integer. Neither side is broadcast by force: both grow with the data,
    and adaptive execution switches to a broadcast at runtime when a side is small.
    """
    a = addresses.select(
        parse_integer_text("customer_id").alias("_address_customer_id"), *ADDRESS_OUTPUT_COLUMNS
    )
    c = customers.select("customer_id", "customer_name", "date_of_birth", "email", "telephone")
    joined = c.join(a, c["customer_id"] == a["_address_customer_id"], "inner")
    return joined.select(
        "customer_id", "customer_name", "date_of_birth", "email", "telephone", *ADDRESS_OUTPUT_COLUMNS
    )


def build_monthly_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer and UTC month of realised orders: distinct orders, Σ quantity, Σ quantity × price.

    Cancelled, Pending and NULL statuses are dropped (exact text). The distinct
    count is planned as two aggregations — first per order, then per customer
    and month — each combined map-side, so a customer with a large share of the
    orders does not become one hot task.
    """
    realised = exclude_values(orders, "order_status", EXCLUDED_ORDER_STATUSES)
    per_order = realised.groupBy(
        "customer_id", utc_month("transaction_timestamp").alias("transaction_month"), "order_id"
    ).agg(
        F.sum("quantity").alias("_items"),
        F.sum(F.col("quantity") * F.col("price")).alias("_amount"),
    )
    return per_order.groupBy("customer_id", "transaction_month").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("_items").alias("total_items"),
        F.sum("_amount").alias("total_amount"),
    )
