"""JSON text: repair, typed parsing and path reads without a schema.

Order documents arrive as text lines with a bare, unquoted ``order_date``
(``"order_date": 2024-03-05``), which makes them invalid JSON. ``repair_order_date``
quotes it; then the text can be parsed once with a declared schema, or read by
path. All parsing runs in the JVM (``from_json`` / ``get_json_object``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare ISO date after `"order_date":` and any whitespace, and its quoted replacement.
UNQUOTED_ORDER_DATE = r'"order_date":\s*(\d{4}-\d{2}-\d{2})'
QUOTED_ORDER_DATE = r'"order_date": "$1"'

# The order document: integers are 64-bit, time stays text until it is parsed as UTC.
ORDER_SCHEMA = (
    "STRUCT<"
    "customer_id: BIGINT, "
    "items: ARRAY<STRUCT<"
    "category: STRING, "
    "details: STRUCT<brand: STRING, color: STRING>, "
    "item_id: BIGINT, "
    "name: STRING, "
    "price: BIGINT, "
    "quantity: BIGINT"
    ">>, "
    "order_id: BIGINT, "
    "order_status: STRING, "
    "payment_method: STRING, "
    "total_amount: BIGINT, "
    "transaction_timestamp: STRING"
    ">"
)

# Every top-level field of a JSON object as text (numbers as written, nested values as JSON).
TEXT_MAP = "MAP<STRING, STRING>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_order_date(text: Column | str) -> Column:
    """Quote a bare ``yyyy-MM-dd`` after ``"order_date":``; other text is unchanged."""
    return F.regexp_replace(_col(text), UNQUOTED_ORDER_DATE, QUOTED_ORDER_DATE)


def parse_json_typed(text: Column | str, schema: str = ORDER_SCHEMA) -> Column:
    """Text that is exactly one well-formed JSON object → one value of ``schema``; a mistyped field is NULL.

    Anything else gives NULL: a cut line, a second object or other text after the first, single
    quotes, ``NaN``. The parser itself stops after a complete object, so the text is parsed as the
    first of two array elements: what follows an object then makes the array malformed or longer.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), _col(text), F.lit(",null]")), f"ARRAY<{schema}>", options)
    return F.get(F.get(F.filter(F.array(pair), lambda x: F.size(x) == 2), 0), 0)


def json_text_fields(text: Column | str) -> Column:
    """JSON object text → ``map<string,string>`` of its top-level fields; NULL if not one object."""
    return parse_json_typed(text, TEXT_MAP)


def is_json_object(text: Column | str) -> Column:
    """Whether the text parses as one JSON object."""
    return json_text_fields(text).isNotNull()


def json_field(fields: Column, name: str) -> Column:
    """A top-level field's value as text from ``json_text_fields``: strings unquoted, numbers as written."""
    return fields.getItem(name)


def json_path(text: Column | str, path: str) -> Column:
    """The JSON text (or scalar text) at a ``$``-path, e.g. ``$.items[0]``; NULL if absent."""
    return F.get_json_object(_col(text), path)
