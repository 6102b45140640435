"""Dimension builds and merges.

Dimensions are distinct attribute tuples of staging plus a surrogate key.
Distinctness treats NULL as equal to NULL and compares text exactly, so a
NULL member, case variants and several attribute tuples per customer id are
kept as they are; the checks report them instead of silently repairing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starkiln.functions.dates import date_parts, date_smart_key, formatted_date_parts, parse_ymd, weekday_name
from starkiln.operators.keys import max_key, with_default_key, with_dense_key
from starkiln.schema import CUSTOMER_ATTRIBUTES


class InvalidDateError(ValueError):
    """A staged sales date is NULL or not a valid year-month-day date."""


def dim_customer(staging: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, gender, age), keyed 1..n in that order."""
    tuples = staging.select(*CUSTOMER_ATTRIBUTES).distinct()
    return with_dense_key(tuples, CUSTOMER_ATTRIBUTES, "customer_key")


def dim_product(staging: DataFrame) -> DataFrame:
    """One row per distinct product_category (NULL included), keyed 1..n."""
    categories = staging.select("product_category").distinct()
    return with_dense_key(categories, ["product_category"], "product_key")


def staged_date(staging: DataFrame, column: str = "transaction_date"):
    """The staged sales date as a date column, parsing it when stored as text."""
    if isinstance(staging.schema[column].dataType, DateType):
        return F.col(column)
    return parse_ymd(F.col(column))


def distinct_dates(staging: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Distinct sales dates, failing when any staged date is NULL or invalid.

    The distinct set is bounded by the calendar, so it is materialised once
    in the checkpoint folder and both the check and the build read it.
    """
    dates = staging.select(staged_date(staging, column).alias("full_date")).distinct().checkpoint(eager=True)
    if dates.filter(F.col("full_date").isNull()).limit(1).count():
        raise InvalidDateError("a staged transaction_date is NULL or not a valid year-month-day date")
    return dates


def dim_date_strict(staging: DataFrame) -> DataFrame:
    """One row per sales date with its calendar parts and a generated key."""
    dates = distinct_dates(staging)
    keyed = with_dense_key(dates, ["full_date"], "date_key")
    return keyed.select("date_key", "full_date", *date_parts(F.col("full_date")))


def date_rows(dates: DataFrame) -> DataFrame:
    """yyyyMMdd-keyed date rows with calendar parts (read from formatted text) and weekday name."""
    day = F.col("full_date")
    return dates.select(
        date_smart_key(day).alias("date_key"),
        day.alias("full_date"),
        *formatted_date_parts(day),
        weekday_name(day).alias("weekday"),
    )


def dim_date_lenient(staging: DataFrame) -> DataFrame:
    """One row per sales date keyed by yyyyMMdd; spellings of one day merge."""
    return date_rows(distinct_dates(staging))


def new_members(stored: DataFrame, candidates: DataFrame, match_cols, key_col: str) -> DataFrame:
    """Candidate tuples not yet stored, keyed after the largest stored key.

    Tuples compare with NULL equal to NULL and text exactly. New keys are
    dense from max(stored key) + 1, in the order of `match_cols`.
    """
    cols = list(match_cols)
    stored_tuples = stored.select(*cols).distinct()
    fresh = candidates.select(*cols).distinct()
    cond = [fresh[c].eqNullSafe(stored_tuples[c]) for c in cols]
    new = fresh.join(stored_tuples, cond, "left_anti")
    keyed = with_dense_key(new, cols, key_col, start=max_key(stored, key_col) + 1)
    return keyed.select(key_col, *cols)


def rebuilt_members(stored: DataFrame, staging: DataFrame, match_cols, key_col: str) -> DataFrame:
    """Distinct staged tuples under the keys that the stored dimension supplies.

    Columns: the key, the tuple and `supplied_key`, which is the smallest
    stored key of an equal tuple (NULL equals NULL). A key stored for several
    different tuples is supplied to none of them. Tuples without a supplied key
    get new ones, after every stored key and positive.
    """
    cols = list(match_cols)
    tuples = staging.select(*cols).distinct()
    own = (
        stored.select(key_col, *cols)
        .distinct()
        .groupBy(key_col)
        .agg(F.count(F.lit(1)).alias("_tuples"), F.first(F.struct(*cols)).alias("_tuple"))
        .filter((F.col("_tuples") == 1) & F.col(key_col).isNotNull())
    )
    supplied = own.groupBy("_tuple").agg(F.min(key_col).alias("supplied_key")).select(
        *[F.col(f"_tuple.{c}").alias(f"_{c}") for c in cols], "supplied_key"
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols]
    matched = tuples.join(supplied, same, "left").select(F.col("supplied_key").alias(key_col), *cols, "supplied_key")
    start = F.greatest(max_key(stored, key_col), F.lit(0)) + 1
    return with_default_key(matched, key_col, cols, start=start)


def new_customers(stored: DataFrame, staging: DataFrame) -> DataFrame:
    return new_members(stored, staging, CUSTOMER_ATTRIBUTES, "customer_key")


def new_products(stored: DataFrame, staging: DataFrame) -> DataFrame:
    return new_members(stored, staging, ["product_category"], "product_key")


def new_dates(stored: DataFrame, staging: DataFrame) -> DataFrame:
    """Rows for staged dates whose yyyyMMdd key is not stored yet."""
    dates = staging.select(staged_date(staging).alias("full_date")).filter(F.col("full_date").isNotNull()).distinct()
    new = date_rows(dates).join(stored.select("date_key"), "date_key", "left_anti")
    return new.select(*DATE_COLUMNS)


DATE_COLUMNS = ["date_key", "full_date", "year", "month", "day", "weekday"]
