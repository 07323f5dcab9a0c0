"""Reusable SQL functions registered in the session for use from SQL.

Both are SQL-bodied functions (``CREATE TEMPORARY FUNCTION … RETURN``), so
Catalyst inlines them like built-in expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tierflow.functions.text import PAYMENT_STATUS_LABELS

FULL_NAME_FUNCTION = "get_full_name"
PAYMENT_STATUS_FUNCTION = "get_payment_status"


def register_full_name(spark: SparkSession, name: str = FULL_NAME_FUNCTION) -> str:
    """``get_full_name(firstname, surname)``: both capitalised, joined by one space; NULL if either is NULL."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(firstname STRING, surname STRING)
        RETURNS STRING
        RETURN concat(initcap(firstname), ' ', initcap(surname))
        """
    )
    return name


def register_payment_status(spark: SparkSession, name: str = PAYMENT_STATUS_FUNCTION) -> str:
    """``get_payment_status(code)``: the label of a payment status code, NULL for an unknown one."""
    labels = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_STATUS_LABELS.items())
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(payment_status BIGINT)
        RETURNS STRING
        RETURN CASE payment_status {labels} END
        """
    )
    return name
