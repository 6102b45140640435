"""Dimension, fact and warehouse build jobs.

Staged transactions come from the `retail_txn` table (strict staging rows
with load metadata) or from a CSV load; stored warehouse tables from
`wh_customer`, `wh_product`, `wh_date` and `wh_fact`.

Full builds write all tables into a new warehouse version, dimensions before
the fact (the fact is joined against the dimensions as written, so keys are
read back rather than recomputed), and publish the version last.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators import checks, dimensions, facts
from starkiln.operators.keys import with_dense_key
from starkiln.operators.lookup import lookup_join
from starkiln.plans.common import count_rows, reader, warehouse
from starkiln.plans.loads import delivered_lines, write_lenient_load, write_strict_load
from starkiln.schema import STAGING_COLUMNS, table_schema
from starkiln.sources.warehouse import Warehouse

STORED = {"dim_customer": "wh_customer", "dim_product": "wh_product", "dim_date": "wh_date", "fact_sales": "wh_fact"}
REPORT_NAMES = {
    "staging": "STAGING",
    "rejects": "REJECTS",
    "dim_customer": "DIM_CUSTOMER",
    "dim_product": "DIM_PRODUCT",
    "dim_date": "DIM_DATE",
    "fact_sales": "FACT_SALES",
}


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reader(spark, tables_dir)("retail_txn")


def _staged_columns(staging: DataFrame) -> DataFrame:
    return staging.select(*STAGING_COLUMNS)


# Single operators over staging -------------------------------------------------


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension: distinct (customer_id, gender, age) with surrogate keys."""
    return dimensions.dim_customer(_staging(spark, tables_dir))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension: distinct categories (NULL included) with surrogate keys."""
    return dimensions.dim_product(_staging(spark, tables_dir))


def dim_date_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict date dimension: sales dates with calendar parts and generated keys."""
    return dimensions.dim_date_strict(_staging(spark, tables_dir))


def dim_date_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient date dimension: sales dates keyed yyyyMMdd, with weekday names."""
    return dimensions.dim_date_lenient(_staging(spark, tables_dir))


def fact_sales_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict fact from staging and the dimensions built from it in the same run."""
    return strict_star(warehouse(spark, None), None, _staged_columns(_staging(spark, tables_dir)))["fact_sales"]


def fact_sales_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient fact from staging and the dimensions built from it in the same run."""
    return lenient_star(warehouse(spark, None), None, _staged_columns(_staging(spark, tables_dir)))["fact_sales"]


def staging_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row with a unique, repeatable key 1..n."""
    staging = _staging(spark, tables_dir)
    return with_dense_key(staging, staging.columns, "row_key", split_ties=True)


# Star builds --------------------------------------------------------------------


def _write_or_keep(wh: Warehouse, version: str | None, name: str, df: DataFrame, profile: str) -> DataFrame:
    """Write a table, typed as its profile declares, when a version is given; else keep it lazy."""
    return wh.write(version, name, df, schema=table_schema(profile, name)) if version else df


def strict_star(wh: Warehouse, version: str | None, staging: DataFrame) -> dict[str, DataFrame]:
    """Build (and, with a version, write) the strict dimensions and fact."""
    out = {
        "dim_customer": _write_or_keep(wh, version, "dim_customer", dimensions.dim_customer(staging), "strict"),
        "dim_product": _write_or_keep(wh, version, "dim_product", dimensions.dim_product(staging), "strict"),
        "dim_date": _write_or_keep(wh, version, "dim_date", dimensions.dim_date_strict(staging), "strict"),
    }
    fact = facts.fact_sales_strict(staging, out["dim_customer"], out["dim_product"], out["dim_date"])
    out["fact_sales"] = _write_or_keep(wh, version, "fact_sales", fact, "strict")
    return out


def lenient_dimensions(wh: Warehouse, version: str | None, staging: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_customer": _write_or_keep(wh, version, "dim_customer", dimensions.dim_customer(staging), "lenient"),
        "dim_product": _write_or_keep(wh, version, "dim_product", dimensions.dim_product(staging), "lenient"),
        "dim_date": _write_or_keep(wh, version, "dim_date", dimensions.dim_date_lenient(staging), "lenient"),
    }


def lenient_star(wh: Warehouse, version: str | None, staging: DataFrame) -> dict[str, DataFrame]:
    """Build (and, with a version, write) the lenient dimensions and fact."""
    out = lenient_dimensions(wh, version, staging)
    fact = facts.fact_sales_lenient(staging, out["dim_customer"], out["dim_product"], out["dim_date"])
    out["fact_sales"] = _write_or_keep(wh, version, "fact_sales", fact, "lenient")
    return out


def require_sound(built: dict[str, DataFrame]) -> None:
    """Refuse a built star whose keys are missing, repeated or point at nothing."""
    checks.require_sound_keys(built["dim_customer"], built["dim_product"], built["dim_date"], built["fact_sales"])


def _report(tables: dict[str, DataFrame]) -> DataFrame:
    return count_rows({REPORT_NAMES[name]: df for name, df in tables.items()})


def strict_warehouse_build(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build and write the strict dimensions and fact from staged transactions.

    Returns (table_name, row_count) of each written table.
    """
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    built = strict_star(wh, version, _staged_columns(_staging(spark, tables_dir)))
    require_sound(built)
    wh.publish(version)
    return _report(built)


def lenient_dimension_build(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build and write the lenient customer, product and date dimensions.

    Fails before writing the date dimension when a staged date is NULL or invalid.
    """
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    built = lenient_dimensions(wh, version, _staged_columns(_staging(spark, tables_dir)))
    wh.publish(version)
    return _report(built)


def lenient_fact_build(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build and write the lenient fact by looking staging up in the stored dimensions."""
    read = reader(spark, tables_dir)
    staging = _staged_columns(read("retail_txn"))
    rows = facts.lenient_fact_rows(staging, read("wh_customer"), read("wh_product"), read("wh_date"))
    fact = facts.with_sales_key(rows, facts.LENIENT_FACT_COLUMNS).select("sales_key", *facts.LENIENT_FACT_COLUMNS)
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    written = wh.write(version, "fact_sales", fact, schema=table_schema("lenient", "fact_sales"))
    wh.publish(version)
    return written


def lenient_star_build(
    spark: SparkSession, tables_dir: str, max_errors: int | None = 50, warehouse_dir: str | None = None
) -> DataFrame:
    """Lenient load, dimension build and fact build end to end from the CSV lines.

    Returns (table_name, row_count) for STAGING, REJECTS, DIM_CUSTOMER,
    DIM_PRODUCT, DIM_DATE and FACT_SALES. Nothing is published unless every
    step succeeds, so a failed run leaves earlier tables as they were.
    """
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    loaded = write_lenient_load(wh, version, delivered_lines(spark, tables_dir), max_errors)
    staging = loaded["staging"].select(*STAGING_COLUMNS)
    built = lenient_star(wh, version, staging)
    require_sound(built)
    wh.publish(version)
    return _report({"staging": staging, "rejects": loaded["rejects"], **built})


def lenient_star_build_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end lenient build with no reject limit on the load."""
    return lenient_star_build(spark, tables_dir, max_errors=None)


def strict_star_build(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Strict load by header name and strict star build, all or nothing.

    Any bad record fails the job before a table is published. Returns the fact.
    """
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    staging = write_strict_load(wh, version, delivered_lines(spark, tables_dir))
    built = strict_star(wh, version, staging)
    require_sound(built)
    wh.publish(version)
    return built["fact_sales"]


def lenient_build_and_validate(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the lenient warehouse from staged transactions, then run the five checks."""
    staging = _staged_columns(_staging(spark, tables_dir))
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    built = lenient_star(wh, version, staging)
    require_sound(built)
    wh.publish(version)
    return checks.validation_report(
        staging, built["dim_customer"], built["dim_product"], built["dim_date"], built["fact_sales"]
    )


# Incremental merges ----------------------------------------------------------------


def _seeded(spark: SparkSession, tables_dir: str, warehouse_dir: str | None, names: list[str]) -> Warehouse:
    """A writable warehouse; when new, it starts as a copy of the stored tables."""
    wh = warehouse(spark, warehouse_dir)
    missing = [n for n in names if not wh.has_table(n)]
    if missing:
        read = reader(spark, tables_dir)
        version = wh.current_version()
        if version is None:
            wh.seed({n: read(STORED[n]) for n in missing})
        else:
            # Add the missing tables beside the ones already published.
            for n in missing:
                wh.write(version, n, read(STORED[n]))
    return wh


def dim_customer_upsert(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Add new (customer_id, gender, age) tuples to the stored customer dimension."""
    wh = _seeded(spark, tables_dir, warehouse_dir, ["dim_customer"])
    staging = _staged_columns(_staging(spark, tables_dir))
    return _append_members(wh, "dim_customer", dimensions.new_customers(wh.table("dim_customer"), staging))


def dim_product_upsert(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Add new categories to the stored product dimension."""
    wh = _seeded(spark, tables_dir, warehouse_dir, ["dim_product"])
    staging = _staged_columns(_staging(spark, tables_dir))
    return _append_members(wh, "dim_product", dimensions.new_products(wh.table("dim_product"), staging))


def dim_date_upsert(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Add the staged sales dates missing from the stored date dimension."""
    wh = _seeded(spark, tables_dir, warehouse_dir, ["dim_date"])
    staging = _staged_columns(_staging(spark, tables_dir))
    return _append_members(wh, "dim_date", dimensions.new_dates(wh.table("dim_date"), staging))


def _append_members(wh: Warehouse, name: str, new_rows: DataFrame) -> DataFrame:
    """Append new dimension rows; they are materialised first because the
    stored table they were compared with is the one being appended to."""
    wh.append(name, new_rows.checkpoint(eager=True))
    return wh.table(name)


DEFAULT_SINCE = datetime.datetime(2024, 7, 1, tzinfo=datetime.timezone.utc)


def fact_incremental_append(
    spark: SparkSession,
    tables_dir: str,
    since: datetime.datetime | None = DEFAULT_SINCE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Append facts for transactions loaded at or after `since`.

    With `since=None` the run continues after the loaded_at reached by the
    previous run of this job on the same warehouse (all rows when none ran).
    New customers, categories and dates are merged into the dimensions first;
    stored fact rows are never rewritten and new sales keys continue after the
    largest stored one. The loaded_at reached is recorded for the next run.

    Rows that share loaded_at arrive together. The warehouse remembers each
    loaded_at it has taken in, so a sale is added once and keeps its key, also
    when the job runs again with the same or an earlier `since`.
    Returns the whole fact table after the append.
    """
    names = ["dim_customer", "dim_product", "dim_date", "fact_sales"]
    wh = _seeded(spark, tables_dir, warehouse_dir, names)
    new = _staging(spark, tables_dir)
    if since is None:
        runs = wh.runs("fact_incremental_append")
        reached = runs.agg(F.max("reached")).first()[0] if runs is not None else None
        new = new.filter(F.col("loaded_at") > F.lit(reached)) if reached is not None else new
    else:
        new = new.filter(F.col("loaded_at") >= F.lit(since))
    taken_in, batch = wh.batches("fact_loads"), 1
    if taken_in is not None:
        batch += taken_in.agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
        new = lookup_join(new, taken_in.select("loaded_at"), "loaded_at", "left_anti")
    new = new.select(*STAGING_COLUMNS, "loaded_at").checkpoint(eager=True)
    loads = new.select("loaded_at").distinct().checkpoint(eager=True)
    reached = loads.agg(F.max("loaded_at")).first()[0]
    staging = new.select(*STAGING_COLUMNS)

    _append_members(wh, "dim_customer", dimensions.new_customers(wh.table("dim_customer"), staging))
    _append_members(wh, "dim_product", dimensions.new_products(wh.table("dim_product"), staging))
    _append_members(wh, "dim_date", dimensions.new_dates(wh.table("dim_date"), staging))

    if reached is not None:
        rows = facts.lenient_fact_rows(staging, wh.table("dim_customer"), wh.table("dim_product"), wh.table("dim_date"))
        # A batch counts as taken in once its loads are written. After a crash
        # before that, the next run uses the same number and replaces its rows.
        appended = facts.append_facts(wh.table("fact_sales", without_batch=batch), rows)
        wh.write_batch("fact_sales", appended.checkpoint(eager=True), batch)
        wh.write_batch("fact_loads", loads, batch)
        wh.record_run("fact_incremental_append", {"reached": reached})
    return wh.table("fact_sales")


# Reference SQL for the build results that do not depend on key values,
# stated over the stored `retail_txn` table (runs unchanged on DuckDB).

DIM_DATE_LENIENT_SQL = """
SELECT DISTINCT CAST(strftime(transaction_date, '%Y%m%d') AS BIGINT) AS date_key,
       transaction_date AS full_date,
       CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(day(transaction_date) AS INTEGER) AS day,
       rpad(upper(dayname(transaction_date)), 9, ' ') AS weekday
FROM retail_txn
"""

_BUILD_COUNTS = """
WITH tuples AS (SELECT DISTINCT customer_id, gender, age FROM retail_txn),
     variants AS (SELECT customer_id, count(*) AS k FROM tuples WHERE customer_id IS NOT NULL GROUP BY customer_id),
     facts AS (
       SELECT count(*) AS n, sum(s.total_amount) AS revenue
       FROM retail_txn s JOIN tuples t ON s.customer_id = t.customer_id
       WHERE s.product_category IS NOT NULL)
"""

STRICT_WAREHOUSE_BUILD_SQL = _BUILD_COUNTS + """
SELECT 'DIM_CUSTOMER' AS table_name, (SELECT count(*) FROM tuples) AS row_count
UNION ALL SELECT 'DIM_PRODUCT', (SELECT count(*) FROM (SELECT DISTINCT product_category FROM retail_txn))
UNION ALL SELECT 'DIM_DATE', (SELECT count(DISTINCT transaction_date) FROM retail_txn)
UNION ALL SELECT 'FACT_SALES', (SELECT n FROM facts)
"""

LENIENT_DIMENSION_BUILD_SQL = _BUILD_COUNTS + """
SELECT 'DIM_CUSTOMER' AS table_name, (SELECT count(*) FROM tuples) AS row_count
UNION ALL SELECT 'DIM_PRODUCT', (SELECT count(*) FROM (SELECT DISTINCT product_category FROM retail_txn))
UNION ALL SELECT 'DIM_DATE', (SELECT count(DISTINCT transaction_date) FROM retail_txn)
"""

LENIENT_BUILD_AND_VALIDATE_SQL = _BUILD_COUNTS + """,
     s AS (SELECT count(*) AS n, count(DISTINCT customer_id) AS c, count(DISTINCT product_category) AS p,
                  sum(total_amount) AS r FROM retail_txn),
     results AS (
       SELECT 'fact_rows' AS name, CAST(s.n AS DECIMAL(38,2)) AS expected, CAST(f.n AS DECIMAL(38,2)) AS actual
       FROM s, facts f
       UNION ALL SELECT 'customer_distinct', s.c, (SELECT count(*) FROM tuples) FROM s
       UNION ALL SELECT 'product_distinct', s.p,
                        (SELECT count(*) FROM (SELECT DISTINCT product_category FROM retail_txn)) FROM s
       UNION ALL SELECT 'revenue', s.r, f.revenue FROM s, facts f
       UNION ALL SELECT 'null_fk', 0, 0)
SELECT name AS "check", CAST(expected AS DECIMAL(38,2)) AS expected, CAST(actual AS DECIMAL(38,2)) AS actual,
       expected IS NOT DISTINCT FROM actual AS passed
FROM results
"""

DIM_DATE_UPSERT_SQL = """
SELECT date_key, full_date, year, month, day, weekday FROM wh_date
UNION ALL
SELECT * FROM (""" + DIM_DATE_LENIENT_SQL + """) staged
WHERE date_key NOT IN (SELECT date_key FROM wh_date)
"""

REFERENCE_SQL = {
    "dim_date_lenient": DIM_DATE_LENIENT_SQL,
    "dim_date_upsert": DIM_DATE_UPSERT_SQL,
    "strict_warehouse_build": STRICT_WAREHOUSE_BUILD_SQL,
    "lenient_dimension_build": LENIENT_DIMENSION_BUILD_SQL,
    "lenient_build_and_validate": LENIENT_BUILD_AND_VALIDATE_SQL,
}
