"""Record rules of the two load profiles.

Both take the output of a CSV scanner and derive a `reject_reason` with a
`when` chain that names the first failing rule, so every record is classified
in one projection inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import parse_ymd
from starkiln.functions.numbers import parse_integer, parse_money
from starkiln.functions.text import exceeds_bytes
from starkiln.operators.fences import computed_once
from starkiln.schema import (
    INTEGER_COLUMNS,
    LENIENT,
    MONEY_COLUMNS,
    MONEY_SCALE,
    STAGING_COLUMNS,
    STRICT,
)

LOADED, REJECTED, DISCARDED = "loaded", "rejected", "discarded"


def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The message of the first rule whose condition is true, else NULL."""
    chain = None
    for condition, message in rules:
        chain = F.when(condition, F.lit(message)) if chain is None else chain.when(condition, F.lit(message))
    return chain


def _width_rules(text_bytes: dict) -> list[tuple[Column, str]]:
    return [
        (exceeds_bytes(F.col(column), limit), f"{column}: longer than {limit} bytes")
        for column, limit in text_bytes.items()
    ]


def _parsed(df: DataFrame, profile, parse_date: bool) -> DataFrame:
    """Add `_v_<column>`, each numeric (and optionally date) field parsed once.

    The rules below test these columns and the output reuses them; Catalyst
    keeps a non-trivial expression that is referenced twice in its own
    projection, so every field's pattern check and cast runs once per record.
    """
    parsed = [parse_integer(F.col(c)).alias(f"_v_{c}") for c in INTEGER_COLUMNS]
    parsed += [
        parse_money(F.col(c), profile.money_precision(c), MONEY_SCALE).alias(f"_v_{c}") for c in MONEY_COLUMNS
    ]
    if parse_date:
        parsed.append(parse_ymd(F.col("transaction_date")).alias("_v_transaction_date"))
    return df.select("*", *parsed)


def _unparsable(column: str, what: str) -> tuple[Column, str]:
    return (F.col(column).isNotNull() & F.col(f"_v_{column}").isNull(), f"{column}: {what}")


def _typed(date_parsed: bool) -> list[Column]:
    out = []
    for column in STAGING_COLUMNS:
        if column in INTEGER_COLUMNS or column in MONEY_COLUMNS or (column == "transaction_date" and date_parsed):
            out.append(F.col(f"_v_{column}").alias(column))
        else:
            out.append(F.col(column))
    return out


def classify_lenient(positional: DataFrame) -> DataFrame:
    """Classify every scanned line as loaded, rejected or discarded.

    Input: the output of `scan_positional`. Output columns: file_name,
    line_no, raw_line, the nine lenient staging columns (date kept as text,
    all NULL unless loaded), reject_reason and status.
    """
    named = positional.select(
        "file_name",
        "line_no",
        "raw_line",
        "quote_ok",
        *[F.col(f"f{i}").alias(column) for i, column in enumerate(STAGING_COLUMNS, start=1)],
    )
    parsed = _parsed(named, LENIENT, parse_date=False)
    all_empty = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in STAGING_COLUMNS])
    rules = [(~F.col("quote_ok"), "unclosed quote")]
    rules += [_unparsable(c, "not an integer in range") for c in INTEGER_COLUMNS]
    rules += [
        _unparsable(c, f"not a number within decimal({LENIENT.money_precision(c)},{MONEY_SCALE})")
        for c in MONEY_COLUMNS
    ]
    rules += _width_rules(LENIENT.text_bytes)
    reason = F.when(all_empty, F.lit(None).cast("string")).otherwise(_first_failure(rules))
    status = F.when(all_empty, F.lit(DISCARDED)).when(reason.isNotNull(), F.lit(REJECTED)).otherwise(F.lit(LOADED))
    typed = parsed.select(
        "file_name",
        "line_no",
        "raw_line",
        *_typed(date_parsed=False),
        reason.alias("reject_reason"),
        status.alias("status"),
    )
    return computed_once(
        typed.select(
            "file_name",
            "line_no",
            "raw_line",
            *[F.when(F.col("status") == LOADED, F.col(c)).alias(c) for c in STAGING_COLUMNS],
            "reject_reason",
            "status",
        )
    )


def conform_lenient(positional: DataFrame) -> DataFrame:
    """Lenient staging rows with reject reasons; discarded records give no row."""
    classified = classify_lenient(positional)
    return classified.filter(F.col("status") != DISCARDED).select(
        "file_name", "line_no", *STAGING_COLUMNS, "reject_reason"
    )


def classify_strict(header_bound: DataFrame) -> DataFrame:
    """Strict staging rows with a reason for every bad record.

    Input: the output of `scan_header`. Output: file_name, line_no, the nine
    strict staging columns (all NULL when bad) and reject_reason; `raw_line`
    too when the input has it.
    """
    source = [c for c in ("file_name", "line_no", "raw_line") if c in header_bound.columns]
    parsed = _parsed(header_bound, STRICT, parse_date=True)
    rules: list[tuple[Column, str]] = [(~F.col("complete"), "incomplete record or unclosed quote")]
    rules.append((F.col("_v_transaction_date").isNull(), "transaction_date: not a valid year-month-day date"))
    rules += [(F.col(c).isNull(), f"{c}: missing") for c in INTEGER_COLUMNS + MONEY_COLUMNS]
    rules += [_unparsable(c, "not an integer in range") for c in INTEGER_COLUMNS]
    rules += [
        _unparsable(c, f"not a number within decimal({STRICT.money_precision(c)},{MONEY_SCALE})")
        for c in MONEY_COLUMNS
    ]
    rules += _width_rules(STRICT.text_bytes)
    reason = _first_failure(rules)
    typed = parsed.select(*source, *_typed(date_parsed=True), reason.alias("reject_reason"))
    return computed_once(
        typed.select(
            *source,
            *[F.when(F.col("reject_reason").isNull(), F.col(c)).alias(c) for c in STAGING_COLUMNS],
            "reject_reason",
        )
    )


def load_summary(classified: DataFrame) -> DataFrame:
    """Exactly three rows (loaded, rejected, discarded) with their line counts.

    One aggregation pass with conditional counts, so the three statuses always
    appear, with 0 when a status has no lines.
    """
    counts = classified.agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in (LOADED, REJECTED, DISCARDED)]
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("status"), F.col(s).cast("bigint").alias("row_count"))
                    for s in (LOADED, REJECTED, DISCARDED)
                ]
            )
        ).alias("s")
    ).select("s.status", "s.row_count")


def rejects(classified: DataFrame) -> DataFrame:
    """The rejected records verbatim, with their reason (the loader's bad file)."""
    return classified.filter(F.col("status") == REJECTED).select(
        "file_name", "line_no", "raw_line", "reject_reason"
    )


def loaded_rows(classified: DataFrame, keep_source: bool = False) -> DataFrame:
    """The loaded records as lenient staging rows."""
    cols = (["file_name", "line_no"] if keep_source else []) + list(STAGING_COLUMNS)
    return classified.filter(F.col("status") == LOADED).select(*cols)
