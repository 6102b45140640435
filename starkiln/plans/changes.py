"""Jobs that bring later changes into staging and the stored warehouse."""

from __future__ import annotations

import datetime
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.dates import parse_ymd
from starkiln.operators import changes as ops
from starkiln.operators.dimensions import new_customers, new_dates, new_products
from starkiln.plans.common import reader, warehouse
from starkiln.plans.loads import lenient_classified
from starkiln.schema import STAGING_COLUMNS
from starkiln.session import checkpoint_dir
from starkiln.sources.csv_lines import clean_line


def fact_correction_merge(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The stored facts after the stores' corrections and withdrawals, written with the dimensions they need.

    Customers, categories and dates that corrections bring are added to the
    dimensions first. Invalid changes are written to `invalid_changes`.
    """
    checkpoint_dir(spark)
    read = reader(spark, tables_dir)
    fact, dims = read("wh_fact"), {name: read(name) for name in ("wh_customer", "wh_product", "wh_date")}
    wh = warehouse(spark, warehouse_dir, "corrected")
    version = wh.new_version()
    applied = ops.applied_changes(fact, read("txn_changes")).checkpoint(eager=True)
    corrections = applied.filter("action = 'correct'")
    added = {
        "wh_customer": new_customers(dims["wh_customer"], corrections.filter("customer_id IS NOT NULL")),
        "wh_product": new_products(dims["wh_product"], corrections.filter("product_category IS NOT NULL")),
        "wh_date": new_dates(dims["wh_date"], corrections),
    }
    merged = {name: wh.write(version, name, dim.unionByName(added[name])) for name, dim in dims.items()}
    keyed = ops.with_stored_keys(applied, merged["wh_customer"], merged["wh_product"])
    written = wh.write(version, "wh_fact", ops.merge_changes(fact, keyed))
    wh.write(version, "invalid_changes", ops.invalid_changes(read("txn_changes")))
    wh.publish(version)
    return written


def reexport_intake(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """What becomes of every line of the repeated exports; new records are added to staging.

    The warehouse keeps `staging` (with the raw lines) and `set_aside`, rejected
    and undated records verbatim with a reason. Taking in the same files again
    finds their records known and adds nothing.
    """
    checkpoint_dir(spark)
    read = reader(spark, tables_dir)
    lines, delivered = read("pos_reexports"), read("pos_lines")
    wh = warehouse(spark, warehouse_dir, "intake")
    known = delivered.select(clean_line(delivered).alias("raw_line"))
    if wh.has_table("staging"):
        known = known.unionByName(wh.table("staging").select("raw_line"))
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    found = ops.intake_status(lenient_classified(lines), files, known)
    dated = found.withColumn("transaction_date", parse_ymd(F.col("transaction_date"))).checkpoint(eager=True)
    new = dated.filter("intake = 'new'").select("raw_line", *STAGING_COLUMNS)
    aside = dated.filter("intake IN ('rejected', 'bad_date')")
    aside = aside.select("file_name", "line_no", "raw_line", F.coalesce("reject_reason", F.lit("no valid date")).alias("reason"))
    if wh.current_version() is None:
        wh.seed({"staging": new, "set_aside": aside})
    else:
        wh.append("staging", new)
        wh.append("set_aside", aside.join(wh.table("set_aside").select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"))
    staged = [F.when(F.col("intake") == "new", F.col(c)).alias(c) for c in STAGING_COLUMNS]
    return dated.select("file_name", "line_no", F.col("intake").alias("status"), *staged)


def inactive_customer_purge(
    spark: SparkSession, tables_dir: str, cutoff: datetime.date = datetime.date(2024, 7, 1), warehouse_dir: str | None = None
) -> DataFrame:
    """The customer dimension after ids without a sale since `cutoff` were replaced by pseudonyms.

    Staging is written with the same pseudonyms. The secret behind them is drawn
    for this run and kept nowhere, so no later run can repeat or undo them.
    """
    checkpoint_dir(spark)
    read = reader(spark, tables_dir)
    staging, customers = read("retail_txn"), read("wh_customer")
    active = ops.active_customers(staging, read("wh_fact"), customers, F.lit(cutoff)).checkpoint(eager=True)
    secret = secrets.token_hex(32)
    wh = warehouse(spark, warehouse_dir, "purged")
    version = wh.new_version()
    changed = ops.with_pseudonyms(customers, active, secret).checkpoint(eager=True)
    wh.write(version, "wh_customer", changed.drop("purged"))
    wh.write(version, "retail_txn", ops.with_pseudonyms(staging, active, secret).drop("purged"))
    wh.publish(version)
    return changed.select("customer_key", "customer_id", "gender", "age", "purged")


# Reference SQL: the same results stated as plain SQL over the stored tables, used by the tests.

FACT_CORRECTION_MERGE_SQL = """
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(transaction_date AS DATE) END AS day FROM txn_changes),
latest AS (
  SELECT * FROM dated WHERE action = 'withdraw' OR (action = 'correct' AND day IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY revision DESC) = 1)
SELECT f.sales_key, f.transaction_id, CASE WHEN l.action IS NULL THEN f.date_key ELSE CAST(strftime(l.day, '%Y%m%d') AS BIGINT) END AS date_key,
       CASE WHEN l.action IS NULL THEN f.quantity ELSE l.quantity END AS quantity,
       CASE WHEN l.action IS NULL THEN f.price_per_unit ELSE l.price_per_unit END AS price_per_unit,
       CASE WHEN l.action IS NULL THEN f.total_amount ELSE l.total_amount END AS total_amount,
       CASE WHEN l.action IS NULL THEN p.product_category ELSE l.product_category END AS product_category
FROM wh_fact f LEFT JOIN latest l USING (transaction_id) LEFT JOIN wh_product p USING (product_key)
WHERE l.action IS DISTINCT FROM 'withdraw'
"""

REEXPORT_STATUS_SQL = """
WITH lines AS (
  SELECT file_name, line_no, arrived_at, CASE WHEN line_no = 1 THEN ltrim(rtrim(line, chr(13)), chr(65279)) ELSE rtrim(line, chr(13)) END AS raw_line FROM pos_reexports)
SELECT file_name, line_no,
       raw_line IN (SELECT rtrim(line, chr(13)) FROM pos_lines)
       OR EXISTS (SELECT 1 FROM lines e WHERE e.raw_line = l.raw_line AND (e.arrived_at, e.file_name) < (l.arrived_at, l.file_name)) AS known
FROM lines l
"""
