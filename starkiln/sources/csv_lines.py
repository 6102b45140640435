"""Scanners that split delivered CSV lines into fields on Spark.

Delivered files arrive as one row per physical line (file_name, line_no,
arrived_at, line). Splitting is done JVM-side (a plain comma split
for lines without quotes, regular expressions and higher-order functions for
the rest), so no line passes through Python and a large file is spread over
many tasks like any other rows.

Field rules: fields split at commas outside double quotes; a quoted field
loses its quotes and a doubled quote inside it stands for one quote; an
unclosed quote runs to the end of the line. Empty fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.text import BOM, blank_to_null, strip_bom, strip_line_end
from starkiln.operators.lookup import split_hot_keys_join
from starkiln.schema import CSV_HEADER_TO_COLUMN, STAGING_COLUMNS

# One raw field after a separating comma: a quoted field (its closing quote
# optional, any text after it kept) or a run of non-commas. Possessive
# quantifiers keep matching linear on long quoted fields.
_RAW_FIELD = r',("(?:[^"]++|"")*+"?[^,]*|[^,]*)'
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
_CLOSED_QUOTE = r'^"(?:[^"]++|"")*+"'
_AFTER_CLOSE = r'^"(?:[^"]++|"")*+"(.*)$'


def raw_fields(text: Column) -> Column:
    """Array of the raw (still quoted) fields of a line; an empty line has one."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_RAW_FIELD), 1)


def _field_value(raw: Column, drop_leading_blanks: bool) -> Column:
    quoted = raw.startswith('"')
    unquoted = F.concat(
        F.replace(F.regexp_extract(raw, _QUOTED_BODY, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(raw, _AFTER_CLOSE, 1),
    )
    value = F.when(quoted, unquoted).otherwise(raw)
    if drop_leading_blanks:
        value = F.ltrim(value)
    return blank_to_null(value)


def split_fields(raw: Column, drop_leading_blanks: bool) -> tuple[Column, Column]:
    """(field values, quote_ok) for an array of raw fields."""
    values = F.transform(raw, lambda r: _field_value(r, drop_leading_blanks))
    quote_ok = F.forall(raw, lambda r: ~r.startswith('"') | r.rlike(_CLOSED_QUOTE))
    return values, quote_ok


def _plain_value(field: Column, drop_leading_blanks: bool) -> Column:
    return blank_to_null(F.ltrim(field) if drop_leading_blanks else field)


def split_line(text: Column, drop_leading_blanks: bool) -> tuple[Column, Column]:
    """(field values, quote_ok) of a line.

    Most lines hold no double quote; they are split with a plain comma split,
    several times faster than the quote-aware expression, which only lines
    containing a quote go through. Both give the same fields.
    """
    quoted_values, quoted_ok = split_fields(raw_fields(text), drop_leading_blanks)
    plain = F.transform(F.split(text, ",", -1), lambda f: _plain_value(f, drop_leading_blanks))
    has_quote = text.contains('"')
    return F.when(has_quote, quoted_values).otherwise(plain), F.when(has_quote, quoted_ok).otherwise(F.lit(True))


def clean_line(lines: DataFrame) -> Column:
    """The line without its trailing CR, and without the BOM on a file's first line."""
    stripped = strip_line_end(F.col("line"))
    return F.when(F.col("line_no") == 1, strip_bom(stripped)).otherwise(stripped)


def scan_positional(lines: DataFrame) -> DataFrame:
    """Split every line, header included, into up to nine positional fields.

    Columns: file_name, line_no, raw_line, f1..f9, field_count, quote_ok.
    Leading blanks of each field are dropped; later fields are ignored.
    """
    raw = lines.select("file_name", "line_no", clean_line(lines).alias("raw_line"))
    values, quote_ok = split_line(F.col("raw_line"), drop_leading_blanks=True)
    raw = raw.withColumn("_fields", values).withColumn("quote_ok", quote_ok)
    return raw.select(
        "file_name",
        "line_no",
        "raw_line",
        *[F.try_element_at("_fields", F.lit(i)).alias(f"f{i}") for i in range(1, 10)],
        F.size("_fields").cast("int").alias("field_count"),
        "quote_ok",
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, whether it had a BOM, and field positions.

    For each of the nine expected header names, `pos_<column>` is its 1-based
    position in the header (0 when absent); `header_fields` counts the fields.
    """
    first = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").startswith(BOM).alias("has_bom"),
        clean_line(lines).alias("header"),
    )
    values, _ = split_line(F.col("header"), drop_leading_blanks=False)
    first = first.withColumn("_names", values)
    return first.select(
        "file_name",
        "header",
        "has_bom",
        F.size("_names").cast("int").alias("header_fields"),
        *[
            F.array_position("_names", F.lit(name)).cast("int").alias(f"pos_{column}")
            for name, column in CSV_HEADER_TO_COLUMN
        ],
    )


def scan_header(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Bind the fields of every data record to its file's header names.

    Line 1 of each file is the header; every later line that is not empty is
    a record. Columns: file_name, line_no, the nine staging columns as text
    (NULL when empty or past the record's last field), and `complete`, false
    when the record has fewer fields than its header or an unclosed quote.
    Leading blanks are kept. With `keep_line`, `raw_line` holds the record's text.
    """
    records = lines.select("file_name", "line_no", clean_line(lines).alias("_text")).filter(
        (F.col("line_no") > 1) & (F.col("_text") != "")
    )
    values, quote_ok = split_line(F.col("_text"), drop_leading_blanks=False)
    source = ["file_name", "line_no"] + (["raw_line"] if keep_line else [])
    raw = records.withColumn("raw_line", F.col("_text")).select(*source, values.alias("_fields"), quote_ok.alias("_quote_ok"))

    # One header row per file, materialised once: the size check and the join
    # both read it, and computing it means reading every line.
    headers = file_headers(lines).drop("header", "has_bom").checkpoint(eager=True)
    # A very large file is kept out of the shuffle when the header table is
    # too large to broadcast.
    bound = split_hot_keys_join(raw, headers, "file_name", how="left")

    def field(column: str) -> Column:
        pos = F.col(f"pos_{column}")
        return F.when(pos > 0, F.try_element_at("_fields", pos)).alias(column)

    complete = F.coalesce(
        F.col("_quote_ok") & (F.size("_fields") >= F.col("header_fields")), F.lit(False)
    )
    return bound.select(
        *source, *[field(c) for c in STAGING_COLUMNS], complete.alias("complete")
    )
