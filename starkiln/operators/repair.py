"""Repair of a stored star schema: single rows per key, and keys that resolve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import parse_ymd
from starkiln.operators.checks import orphan_values
from starkiln.operators.dimensions import DATE_COLUMNS, date_rows
from starkiln.operators.lookup import lookup_join


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Rows sharing a key become one that holds each column's smallest non-NULL value."""
    merged = df.groupBy(key).agg(*[F.min(c).alias(c) for c in df.columns if c != key])
    return merged.select(*df.columns)


def date_of_key(key: Column) -> Column:
    """The day that a yyyyMMdd number names, or NULL when it names none."""
    text = key.cast("string")
    parts = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(key.between(10000101, 99991231), parse_ymd(parts))


def with_used_dates(dates: DataFrame, fact: DataFrame) -> DataFrame:
    """The date dimension with a row for every valid day that only the fact knows."""
    missing = orphan_values(fact, "date_key", dates, "date_key")
    days = missing.select(date_of_key(F.col("date_key")).alias("full_date")).filter(F.col("full_date").isNotNull())
    return dates.select(*DATE_COLUMNS).unionByName(date_rows(days).select(*DATE_COLUMNS))


def unknown_key(dim: DataFrame, key: str) -> int:
    """The key of the unknown member: the stored one, else the next free negative key."""
    naturals = [F.col(c).isNull() for c in dim.columns if c != key]
    unnamed = F.col(key) < 0
    for missing in naturals:
        unnamed = unnamed & missing
    stored, lowest = dim.agg(F.min(F.when(unnamed, F.col(key))), F.min(key)).first()
    return stored if stored is not None else min(lowest or 0, 0) - 1


def resolve_or_unknown(fact: DataFrame, dim: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(fact, dimension) in which every `key` of the fact has its dimension row.

    Keys that are NULL or point at nothing point at the unknown member, which
    joins the dimension only when it is needed. Keys that resolve stay.
    """
    unknown = unknown_key(dim, key)
    missing = orphan_values(fact, key, dim, key).withColumn("_missing", F.lit(True))
    needed = fact.filter(F.col(key).isNull()).limit(1).count() + missing.limit(1).count()
    if not needed:
        return fact, dim
    # NULL keys get their new value first, so the join meets none.
    filled = lookup_join(fact.withColumn(key, F.coalesce(F.col(key), F.lit(unknown))), missing, key, "left")
    repaired = filled.withColumn(key, F.when(F.col("_missing"), F.lit(unknown)).otherwise(F.col(key)))
    known = dim.filter(F.col(key) != unknown)
    member = dim.sparkSession.range(1).select(
        *[F.lit(unknown if f.name == key else None).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return repaired.select(*fact.columns), known.unionByName(member)
