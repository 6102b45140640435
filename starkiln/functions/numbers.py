"""Numeric text checks and conversions for CSV fields.

Spark's casts accept more than a CSV loader should (exponents, surrounding
blanks), so every conversion is guarded by an explicit pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_integer_text(text: Column) -> Column:
    """True when the text is an optionally signed run of digits."""
    return text.rlike(INTEGER_PATTERN)


def is_number_text(text: Column) -> Column:
    """True when the text is optionally signed digits with an optional fraction."""
    return text.rlike(NUMBER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Integer text to bigint; NULL when it is not an integer or overflows."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def parse_money(text: Column, precision: int, scale: int = 2) -> Column:
    """Number text to decimal(precision, scale), rounding halves away from zero.

    NULL when the text is not a plain number or the rounded value does not fit.
    """
    return F.when(is_number_text(text), text.try_cast(DecimalType(precision, scale)))
