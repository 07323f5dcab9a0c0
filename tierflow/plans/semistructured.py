"""JSON path reads, nested order items and reusable SQL functions over the retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions import nested
from tierflow.functions.json import json_path, json_text_fields, parse_json_typed, repair_order_date
from tierflow.functions.sql_functions import register_full_name, register_payment_status
from tierflow.functions.text import full_name_parts, parse_integer_text
from tierflow.plans.jobs import RetailRun
from tierflow.plans.retail import clean_orders

# The LIKE pattern and price threshold the item reports use by default.
NAME_PATTERN = "%Lamp%"
PRICE_THRESHOLD = 500

NESTED_ID_SCHEMA = "STRUCT<order_id: BIGINT, items: ARRAY<STRUCT<item_id: INT>>>"


def order_json_fields(bronze_orders: DataFrame) -> DataFrame:
    """Top-level ``order_id``, ``customer_id`` and ``order_status`` of each repaired line, as text.

    One parse per line into a text map serves all three fields; a line that is
    not one JSON object gives NULL in every column.
    """
    fields = json_text_fields(repair_order_date("value"))
    return bronze_orders.select(
        fields.getItem("order_id").alias("order_id"),
        fields.getItem("customer_id").alias("customer_id"),
        fields.getItem("order_status").alias("order_status"),
    )


def order_json_items(bronze_orders: DataFrame) -> DataFrame:
    """``order_id``, the JSON of ``items[0]`` and of the whole ``items`` array of each repaired line."""
    fields = json_text_fields(repair_order_date("value"))
    items = fields.getItem("items")
    return bronze_orders.select(
        fields.getItem("order_id").alias("order_id"),
        json_path(items, "$[0]").alias("first_item"),
        items.alias("items_json"),
    )


def order_json_ids(bronze_orders: DataFrame) -> DataFrame:
    """``order_id`` as a 64-bit integer and ``items[0].item_id`` as a 32-bit integer; bad values are NULL."""
    parsed = parse_json_typed(repair_order_date("value"), NESTED_ID_SCHEMA)
    return bronze_orders.select(
        parsed.getField("order_id").alias("order_id"),
        F.try_element_at(parsed.getField("items"), F.lit(1)).getField("item_id").alias("first_item_id"),
    )


def nest_order_items(orders: DataFrame) -> DataFrame:
    """Per order: its distinct (item_id, name, price, quantity) structs sorted, and a price map.

    ``price_by_item`` maps ``name#item_id`` to the largest price of that name
    and id (ids are digits, so keys are unique). One aggregation keyed by order
    collects the distinct items (de-duplicated map-side); the map is then
    derived from that array with higher-order functions, so there is one
    shuffle and no join. An order's item count is bounded by its documents.
    """
    valid = orders.where(F.col("order_id").isNotNull())
    item = F.struct("item_id", "name", "price", "quantity")
    nested_items = valid.groupBy("order_id").agg(F.sort_array(F.collect_set(item)).alias("items"))

    def dearest(x, i):
        """Items are sorted, so the last one of an id and name has their largest price."""
        after = F.get("items", i + 1)
        same = after["item_id"].eqNullSafe(x["item_id"]) & after["name"].eqNullSafe(x["name"])
        return x["name"].isNotNull() & x["item_id"].isNotNull() & ~same

    priced = F.filter("items", dearest)
    keys = F.transform(priced, lambda x: F.concat_ws("#", x["name"], x["item_id"].cast("string")))
    return nested_items.select("order_id", "items", F.map_from_arrays(keys, priced["price"]).alias("price_by_item"))


def json_field(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Top-level order fields read by path without a schema."""
    return order_json_fields(RetailRun(spark, feed_folder).bronze("orders"))


def json_index(spark: SparkSession, feed_folder: str) -> DataFrame:
    """First item and whole items array of each order document."""
    return order_json_items(RetailRun(spark, feed_folder).bronze("orders"))


def json_nested_cast(spark: SparkSession, feed_folder: str) -> DataFrame:
    """A nested order field read by path and cast to an integer."""
    return order_json_ids(RetailRun(spark, feed_folder).bronze("orders"))


def _nested(spark: SparkSession, feed_folder: str) -> DataFrame:
    return nest_order_items(clean_orders(RetailRun(spark, feed_folder).bronze("orders")))


def build_nested(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Each order's lines nested back into a sorted item array and a price map."""
    return _nested(spark, feed_folder)


def array_transform(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Every item name upper-cased inside the array."""
    return _nested(spark, feed_folder).select("order_id", nested.upper_field("items", "name").alias("names_upper"))


def array_filter(spark: SparkSession, feed_folder: str, pattern: str = NAME_PATTERN) -> DataFrame:
    """The item names matching a LIKE pattern."""
    return _nested(spark, feed_folder).select(
        "order_id", nested.filter_field_like("items", "name", pattern).alias("matching")
    )


def array_exists(spark: SparkSession, feed_folder: str, pattern: str = NAME_PATTERN) -> DataFrame:
    """Whether any item name matches a LIKE pattern (three-valued)."""
    return _nested(spark, feed_folder).select(
        "order_id", nested.exists_field_like("items", "name", pattern).alias("has_match")
    )


def array_struct_transform(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Items rebuilt with upper-cased names and prices raised ten percent."""
    return _nested(spark, feed_folder).select("order_id", nested.reprice_items("items").alias("priced_items"))


def array_aggregate(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Σ item price inside each array, without exploding it."""
    return _nested(spark, feed_folder).select("order_id", nested.sum_field("items", "price").alias("price_sum"))


def map_transform_keys(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Price-map keys upper-cased."""
    return _nested(spark, feed_folder).select("order_id", nested.upper_keys("price_by_item").alias("upper_keys"))


def map_transform_values(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Price-map values raised ten percent."""
    return _nested(spark, feed_folder).select("order_id", nested.scale_values("price_by_item").alias("raised"))


def map_filter(spark: SparkSession, feed_folder: str, threshold: int = PRICE_THRESHOLD) -> DataFrame:
    """Price-map entries above a threshold."""
    return _nested(spark, feed_folder).select(
        "order_id", nested.values_above("price_by_item", threshold).alias("expensive")
    )


def full_names(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """``get_full_name`` applied to each customer's first and second word."""
    fn = register_full_name(spark)
    first, second = full_name_parts("customer_name")
    return customers.select(
        "customer_id", F.call_function(fn, first, second).alias("full_name")
    )


def payment_statuses(spark: SparkSession, payments: DataFrame) -> DataFrame:
    """``get_payment_status`` applied to the trimmed integer reading of each loaded code."""
    fn = register_payment_status(spark)
    return payments.select(
        "payment_id",
        F.col("payment_status").alias("payment_status_code"),
        F.call_function(fn, parse_integer_text("payment_status")).alias("payment_status"),
    )


def udf_full_name(spark: SparkSession, feed_folder: str) -> DataFrame:
    """A SQL function joining capitalised first name and surname, over silver customers."""
    return full_names(spark, RetailRun(spark, feed_folder).silver("customers"))


def udf_payment_status(spark: SparkSession, feed_folder: str) -> DataFrame:
    """A SQL function decoding payment codes, over the loaded payments."""
    return payment_statuses(spark, RetailRun(spark, feed_folder).bronze("payments"))
