"""Scalar text functions used by the cleaning steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment status codes and their labels.
PAYMENT_STATUS_LABELS = {"1": "Success", "2": "Pending", "3": "Cancelled", "4": "Failed"}

# An integer written in decimal digits with an optional sign (`$` would also allow a final line feed).
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

# Membership card file names: the customer id is the digits of `<digits>.png`.
CARD_ID_PATTERN = r"/(\d+)\.png\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer_text(text: Column | str, data_type: str = "bigint") -> Column:
    """Text that is an integer after trimming spaces → integer; NULL otherwise (also on overflow)."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(INTEGER_TEXT_PATTERN), trimmed.try_cast(data_type))


def parse_decimal_text(text: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """A number as text → DECIMAL(precision, scale), rounded half away from zero; NULL if not a number."""
    # As many decimals as leave room for the whole digits, so that only the last step rounds.
    wide = F.trim(_col(text)).try_cast(f"decimal(38,{38 - precision - 1 + scale})")
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def decode_codes(code: Column | str, labels: Mapping[str, str] = PAYMENT_STATUS_LABELS) -> Column:
    """Look up the exact code text in a literal map; unknown codes and NULL give NULL.

    The map is a literal, so Catalyst folds it into the projection: no lookup join.
    """
    lookup = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return F.try_element_at(lookup, _col(code).cast("string"))


def split_packed(packed: Column | str, sep: str = ":") -> tuple[Column, Column]:
    """``reason:source`` → (first part, second part).

    No separator gives a NULL second part, a trailing separator an empty one,
    and parts after the second are dropped. A NULL input gives two NULLs.
    """
    parts = F.split(_col(packed), sep, -1)
    return F.get(parts, 0), F.get(parts, 1)


def key_from_path(path: Column | str, pattern: str = CARD_ID_PATTERN) -> Column:
    """The captured digits of a file name as text; the empty string when the path does not match."""
    return F.regexp_extract(_col(path), pattern, 1)


def full_name_parts(name: Column | str) -> tuple[Column, Column]:
    """A full name → (first word, second word) after trimming, splitting at runs of spaces."""
    words = F.split(F.trim(_col(name)), " +")
    return F.get(words, 0), F.get(words, 1)
