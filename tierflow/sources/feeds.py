"""Raw feed snapshots and declared-type loading.

A feed snapshot is a Parquet export of a raw feed: the rows exactly as the
loaders receive them, each with the landing file it arrived in
(``source_file``) and that file's write time (``landed_at``). Reading a
snapshot gives the same bronze rows the file loaders produce, without landing
files first.

Delimited feeds have declared column types (``*_DDL``). ``conform_to_ddl``
applies them the way the CSV loader does: an empty field is NULL, text that
does not fit its type is NULL, times are read as UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tierflow.functions.text import parse_decimal_text, parse_integer_text
from tierflow.functions.times import parse_iso_date, parse_utc_timestamp

# Declared column types of the two CSV extracts (ids are 64-bit).
PAYMENTS_DDL = (
    "payment_id BIGINT, customer_id BIGINT, payment_date TIMESTAMP, "
    "payment_status STRING, payment_method STRING"
)
REFUNDS_DDL = (
    "refund_id BIGINT, payment_id BIGINT, refund_timestamp TIMESTAMP, "
    "refund_amount DECIMAL(10,2), refund_reason STRING"
)
# Bronze columns of the schemaless feeds, as the files send them.
CUSTOMER_FIELDS = [
    "customer_id", "customer_name", "date_of_birth", "email",
    "member_since", "telephone", "created_timestamp", "loyalty_tier",
]
# Columns a feed snapshot adds to the sent fields.
LINEAGE_COLUMNS = ("source_file", "landed_at")
ADDRESS_FIELDS = ["customer_id", "address_type", "address_line_1", "city", "state", "postcode"]


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The snapshot table ``<folder>/<feed>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{feed}.parquet")


def typed_from_text(text: Column, sql_type: str) -> Column:
    """Field text → a declared type, the way the CSV loader reads it."""
    t = sql_type.strip().lower()
    text = F.nullif(text, F.lit(""))
    if t in ("bigint", "long", "int", "integer", "smallint", "tinyint"):
        return parse_integer_text(text, t)
    if t == "timestamp":
        return parse_utc_timestamp(text)
    if t == "date":
        return parse_iso_date(text)
    if t.startswith("decimal"):
        precision, scale = (int(x) for x in t[t.index("(") + 1 : t.index(")")].split(","))
        return parse_decimal_text(text, precision, scale)
    if t == "string":
        return text
    return text.try_cast(t)


def conform_to_ddl(df: DataFrame, ddl: str, extra_text_columns: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto declared columns (missing ones read NULL).

    Text columns are parsed with :func:`typed_from_text`; columns that already
    have a non-text type are converted with ``try_cast``; doubles go through
    their shortest text form so a sent ``31.225`` rounds to ``31.23``.
    """
    schema = StructType.fromDDL(ddl)
    dtypes = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        sql_type = field.dataType.simpleString()
        if field.name not in dtypes:
            cols.append(F.lit(None).cast(sql_type).alias(field.name))
        elif dtypes[field.name] == "string":
            cols.append(typed_from_text(F.col(field.name), sql_type).alias(field.name))
        elif dtypes[field.name] in ("double", "float") and not isinstance(field.dataType, StringType):
            cols.append(typed_from_text(F.col(field.name).cast("string"), sql_type).alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(sql_type).alias(field.name))
    for name in extra_text_columns:
        cols.append(F.nullif(F.col(name).cast("string"), F.lit("")).alias(name))
    return df.select(*cols)


def bronze_customers_from_snapshot(feed: DataFrame) -> DataFrame:
    """Bronze customers: every field as the JSON files send it, plus the file it came from."""
    return feed.select(*CUSTOMER_FIELDS, F.col("source_file").alias("file_path"))


def bronze_addresses_from_snapshot(feed: DataFrame) -> DataFrame:
    """Bronze addresses: text fields as the tab-separated files send them; empty fields are NULL."""
    return feed.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ADDRESS_FIELDS],
        F.col("source_file").alias("file_path"),
    )


def bronze_orders_from_snapshot(feed: DataFrame) -> DataFrame:
    """Bronze orders: one raw document line per row."""
    return feed.select("value", F.col("source_file").alias("file_path"))


def _added_columns(feed: DataFrame, ddl: str) -> list[str]:
    declared = set(StructType.fromDDL(ddl).fieldNames())
    return [c for c in feed.columns if c not in declared and c not in LINEAGE_COLUMNS]


def bronze_payments_from_snapshot(feed: DataFrame) -> DataFrame:
    """Bronze payments with their declared types; columns the feed added later stay text."""
    return conform_to_ddl(feed, PAYMENTS_DDL, _added_columns(feed, PAYMENTS_DDL))


def bronze_refunds_from_snapshot(feed: DataFrame) -> DataFrame:
    """Bronze refunds with their declared types; columns the feed added later stay text."""
    return conform_to_ddl(feed, REFUNDS_DDL, _added_columns(feed, REFUNDS_DDL))


def bronze_memberships_from_snapshot(files: DataFrame) -> DataFrame:
    """Bronze memberships: one row per card file with its bytes."""
    return files.select("path", "length", "content")
