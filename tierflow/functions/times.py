"""Time text parsing and UTC calendar parts.

Raw feeds carry times as text. The accepted shapes are ``yyyy-MM-dd HH:mm:ss``
and the ISO form with ``T`` and an optional trailing ``Z``; both are read as
UTC. Any other text (``n/a``, slash dates, impossible dates) is NULL.

The instant is parsed with an explicit ``+0000`` offset and the calendar parts
are taken after converting to UTC wall-clock time, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: date, space and time, or date, T, time and an optional Z.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)\z"
# Accepted date text.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text: Column | str) -> Column:
    """Time text → TIMESTAMP (UTC instant); NULL for any other text."""
    text = _col(text)
    normalised = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    parsed = F.try_to_timestamp(F.concat(normalised, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(text.rlike(TIME_TEXT_PATTERN), parsed)


def parse_iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text → DATE; NULL for any other text or an impossible date."""
    text = _col(text)
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_wall_clock(ts: Column | str) -> Column:
    """TIMESTAMP → TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))


def utc_time_of_day(ts: Column | str) -> Column:
    """The UTC time of day of a timestamp as ``HH:mm:ss`` text."""
    return F.date_format(utc_wall_clock(ts), "HH:mm:ss")


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def month_start(month_text: Column | str) -> Column:
    """``yyyy-MM`` text → the DATE of that month's first day; NULL otherwise."""
    text = _col(month_text)
    return F.when(text.rlike(r"^\d{4}-\d{2}\z"), F.try_to_date(text, "yyyy-MM"))


def month_index(month_text: Column | str) -> Column:
    """``yyyy-MM`` text → year × 12 + month, so calendar neighbours differ by one."""
    text = _col(month_text)
    return F.substring(text, 1, 4).try_cast("int") * 12 + F.substring(text, 6, 2).try_cast("int")


def split_timestamp(ts: Column | str, date_name: str, time_name: str) -> list[Column]:
    """A timestamp → its UTC date and ``HH:mm:ss`` time-of-day columns."""
    return [utc_date(ts).alias(date_name), utc_time_of_day(ts).alias(time_name)]
