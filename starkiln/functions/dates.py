"""Date expressions: parsing sales-date text and deriving calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, then month and day of one or two digits, hyphen separated.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_ymd(text: Column) -> Column:
    """Parse year-month-day text, with or without zero padding, to a date.

    Returns NULL for NULL text, other layouts and impossible dates such as
    2023-02-30, so callers decide whether NULL means "reject" or "stop".
    """
    return F.when(text.rlike(YMD_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def date_smart_key(day: Column) -> Column:
    """The date as the number yyyyMMdd (2023-02-27 -> 20230227)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def weekday_name(day: Column) -> Column:
    """Upper-case English day name, blank padded on the right to nine characters."""
    return F.rpad(F.upper(F.date_format(day, "EEEE")), 9, " ")


def date_parts(day: Column) -> list[Column]:
    """Year, month and day of month as integer columns."""
    return [
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        F.dayofmonth(day).cast("int").alias("day"),
    ]


def formatted_date_parts(day: Column) -> list[Column]:
    """Year, month and day formatted as text ('yyyy', 'MM', 'dd') and read back as numbers.

    Gives the same values as `date_parts`; kept for loads that derive the
    parts from formatted text, as a date-to-text conversion would.
    """
    return [
        F.date_format(day, "yyyy").cast("int").alias("year"),
        F.date_format(day, "MM").cast("int").alias("month"),
        F.date_format(day, "dd").cast("int").alias("day"),
    ]


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))
