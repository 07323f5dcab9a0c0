"""Arrays and maps processed in place with Spark's higher-order functions.

None of these explode the collection: each is one JVM expression per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ten percent raise as an exact decimal rate.
TEN_PERCENT_RAISE = "1.10"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_field(items: Column | str, field: str) -> Column:
    """The upper-cased ``field`` of every struct element, in order; NULL stays NULL."""
    return F.transform(_col(items), lambda x: F.upper(x.getField(field)))


def filter_field_like(items: Column | str, field: str, pattern: str) -> Column:
    """The ``field`` values of elements that match a LIKE pattern, in order; NULLs left out."""
    values = F.transform(_col(items), lambda x: x.getField(field))
    return F.filter(values, lambda v: v.like(pattern))


def exists_field_like(items: Column | str, field: str, pattern: str) -> Column:
    """True if some element's ``field`` matches; NULL if none does and one is NULL; else false."""
    return F.exists(_col(items), lambda x: x.getField(field).like(pattern))


def scaled_decimal(value: Column, rate: str = TEN_PERCENT_RAISE, scale: int = 2) -> Column:
    """value × an exact decimal rate, rounded half away from zero to ``scale`` places."""
    return F.round(value.cast("decimal(20,0)") * F.lit(rate).cast("decimal(3,2)"), scale)


def reprice_items(items: Column | str, name_field: str = "name", price_field: str = "price") -> Column:
    """Rebuild each element as (upper-cased name, price × 1.10 rounded to cents)."""
    return F.transform(
        _col(items),
        lambda x: F.struct(
            F.upper(x.getField(name_field)).alias("name"),
            scaled_decimal(x.getField(price_field)).alias("price"),
        ),
    )


def sum_field(items: Column | str, field: str, data_type: str = "bigint") -> Column:
    """Σ of a struct field over the array, folding from a zero of the field's type.

    An empty array gives 0; any NULL term makes the sum NULL.
    """
    zero = F.lit(0).cast(data_type)
    return F.aggregate(_col(items), zero, lambda acc, x: acc + x.getField(field))


def upper_keys(m: Column | str) -> Column:
    """Upper-case every key; two keys that collide raise an error."""
    return F.transform_keys(_col(m), lambda k, _v: F.upper(k))


def scale_values(m: Column | str, rate: str = TEN_PERCENT_RAISE) -> Column:
    """Every value × an exact decimal rate, rounded to cents; NULL stays NULL."""
    return F.transform_values(_col(m), lambda _k, v: scaled_decimal(v, rate))


def values_above(m: Column | str, threshold: int) -> Column:
    """The entries whose value is greater than ``threshold``; NULL values are dropped."""
    return F.map_filter(_col(m), lambda _k, v: v > F.lit(threshold))
