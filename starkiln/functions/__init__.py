"""Column expressions used by the loaders, dimensions and reports."""

from starkiln.functions.dates import (
    date_parts,
    date_smart_key,
    formatted_date_parts,
    parse_ymd,
    weekday_name,
)
from starkiln.functions.numbers import (
    is_integer_text,
    is_number_text,
    parse_integer,
    parse_money,
)
from starkiln.functions.text import blank_to_null, exceeds_bytes, strip_line_end

__all__ = [
    "blank_to_null",
    "date_parts",
    "date_smart_key",
    "exceeds_bytes",
    "formatted_date_parts",
    "is_integer_text",
    "is_number_text",
    "parse_integer",
    "parse_money",
    "parse_ymd",
    "strip_line_end",
    "weekday_name",
]
