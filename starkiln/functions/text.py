"""Text expressions for raw lines and staged text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return left by CRLF line ends."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """Remove a leading UTF-8 byte order mark."""
    return F.regexp_replace(line, "^" + BOM, "")


def blank_to_null(text: Column) -> Column:
    """Empty text becomes NULL, as a CSV loader stores it."""
    return F.when(text != "", text)


def exceeds_bytes(text: Column, limit: int) -> Column:
    """True when the text is longer than `limit` UTF-8 bytes (NULL never exceeds)."""
    return F.coalesce(F.octet_length(text) > limit, F.lit(False))
