"""Warehouse builds beyond the plain full refresh.

A build from a folder of CSV exports, a repair of the stored star schema, a
rebuild that keeps supplied keys, and a build whose customers have a history.
Each writes a new warehouse version, checks its keys and only then publishes
it, so a refused build leaves the earlier tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.dates import date_smart_key
from starkiln.operators import checks, dimensions, facts, history, repair
from starkiln.operators.keys import with_unique_key
from starkiln.operators.lookup import broadcast_if_small, lookup_join, split_hot_keys_join
from starkiln.plans.builds import STORED, lenient_star, require_sound
from starkiln.plans.common import reader, warehouse
from starkiln.plans.loads import write_lenient_load
from starkiln.schema import CUSTOMER_ATTRIBUTES, STAGING_COLUMNS, table_schema
from starkiln.session import checkpoint_dir
from starkiln.sources.csv_files import read_delivered_files

DIMENSIONS = ("dim_customer", "dim_product", "dim_date")


def load_csv_folder(spark: SparkSession, csv_path: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load CSV exports into the lenient star schema and read the sales back.

    Writes staging, the rejects with their reasons, the load summary, the
    dimensions and the fact. A NULL or invalid date or a broken key is an error
    and publishes nothing. Returns the star join of the published tables.
    """
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    # Parsing takes the most work: large and small files are dealt out evenly for it.
    lines = read_delivered_files(spark, csv_path).repartition("file_name", "line_no")
    loaded = write_lenient_load(wh, version, lines, max_errors=None)
    built = lenient_star(wh, version, loaded["staging"].select(*STAGING_COLUMNS))
    require_sound(built)
    wh.publish(version)
    return checks.star_join(wh.table("fact_sales"), wh.table("dim_date"), wh.table("dim_customer"), wh.table("dim_product"))


def warehouse_repair(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Repair the stored star schema so that each sale counts once and all keys resolve.

    Rows sharing a key become one, valid days known only to the fact get their
    date row, and keys that still point at nothing point at an unknown member.
    The tables come from the warehouse when it has them, else from `tables_dir`.
    Returns every sale with the natural values of its dimension rows.
    """
    checkpoint_dir(spark)
    wh, read = warehouse(spark, warehouse_dir), reader(spark, tables_dir)
    stored = {name: wh.table(name) if wh.has_table(name) else read(source) for name, source in STORED.items()}
    version = wh.new_version()
    fact = repair.one_row_per_key(stored["fact_sales"], "sales_key").checkpoint(eager=True)
    dims = {
        "customer_key": repair.one_row_per_key(stored["dim_customer"], "customer_key"),
        "product_key": repair.one_row_per_key(stored["dim_product"], "product_key"),
        "date_key": repair.with_used_dates(repair.one_row_per_key(stored["dim_date"], "date_key"), fact),
    }
    built = {}
    for name, key in zip(DIMENSIONS, dims):
        fact, dim = repair.resolve_or_unknown(fact, dims[key], key)
        built[name] = wh.write(version, name, dim, schema=table_schema("lenient", name))
    built["fact_sales"] = wh.write(version, "fact_sales", fact, schema=table_schema("lenient", "fact_sales"))
    require_sound(built)
    wh.publish(version)

    sales = lookup_join(built["fact_sales"], built["dim_date"].select("date_key", "full_date"), "date_key")
    sales = lookup_join(sales, built["dim_product"], "product_key")
    sales = split_hot_keys_join(sales, built["dim_customer"].select("customer_key", "customer_id"), "customer_key")
    return sales.select(
        "sales_key", "transaction_id", "full_date", "customer_id", "product_category", "quantity", "price_per_unit", "total_amount"
    )


def key_preserving_rebuild(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the star from staging while stored members keep their supplied keys.

    Customers and categories that the stored dimensions hold keep their keys,
    new ones get keys that no stored row has. Returns the customer dimension
    with `supplied_key`, NULL for new members.
    """
    read = reader(spark, tables_dir)
    staging = read("retail_txn").select(*STAGING_COLUMNS)
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    checkpoint_dir(spark)
    customers = dimensions.rebuilt_members(read("wh_customer"), staging, CUSTOMER_ATTRIBUTES, "customer_key").checkpoint(eager=True)
    products = dimensions.rebuilt_members(read("wh_product"), staging, ["product_category"], "product_key")
    built = {
        "dim_customer": wh.write(version, "dim_customer", customers, schema=table_schema("lenient", "dim_customer")),
        "dim_product": wh.write(version, "dim_product", products, schema=table_schema("lenient", "dim_product")),
        "dim_date": wh.write(version, "dim_date", dimensions.dim_date_lenient(staging), schema=table_schema("lenient", "dim_date")),
    }
    fact = facts.fact_sales_lenient(staging, *[built[name] for name in DIMENSIONS])
    built["fact_sales"] = wh.write(version, "fact_sales", fact, schema=table_schema("lenient", "fact_sales"))
    require_sound(built)
    wh.publish(version)
    return customers.select("customer_key", *CUSTOMER_ATTRIBUTES, "supplied_key")


def customer_history_star_build(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build customers with validity periods and a fact that points at the valid version.

    Sales without a customer id are left out; every other staged row gives one
    fact row. Returns each version with the sales and revenue that the written
    fact holds for it.
    """
    staging = reader(spark, tables_dir)("retail_txn").select(*STAGING_COLUMNS)
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    checkpoint_dir(spark)
    days = history.customer_days(staging).checkpoint(eager=True)
    customers = wh.write(version, "dim_customer", history.customer_versions(days))
    products = wh.write(version, "dim_product", dimensions.dim_product(staging), schema=table_schema("lenient", "dim_product"))
    dates = wh.write(version, "dim_date", dimensions.dim_date_lenient(staging), schema=table_schema("lenient", "dim_date"))

    sales = staging.join(history.day_keys(days, customers), ["customer_id", "transaction_date"])
    categories = broadcast_if_small(products.withColumnRenamed("product_category", "_category"))
    sales = sales.join(categories, F.col("product_category").eqNullSafe(F.col("_category")))
    sales = sales.withColumn("date_key", date_smart_key(F.col("transaction_date"))).select(*facts.LENIENT_FACT_COLUMNS)
    keyed = with_unique_key(sales, facts.LENIENT_FACT_COLUMNS, "sales_key")
    fact = wh.write(version, "fact_sales", keyed, schema=table_schema("lenient", "fact_sales"))
    checks.require_sound_keys(customers, products, dates, fact)
    wh.publish(version)

    totals = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue")
    )
    return customers.join(totals, "customer_key").select(
        "customer_id", "valid_from", "valid_to", "gender", "age", "sales", "revenue"
    )


# What the builds return, as plain SQL over the stored tables (runs on DuckDB).

WAREHOUSE_REPAIR_SQL = """
WITH sales AS (
  SELECT sales_key, min(transaction_id) AS transaction_id, min(customer_key) AS customer_key,
         min(product_key) AS product_key, min(date_key) AS date_key, min(quantity) AS quantity,
         min(price_per_unit) AS price_per_unit, min(total_amount) AS total_amount
  FROM wh_fact GROUP BY sales_key),
customers AS (SELECT customer_key, min(customer_id) AS customer_id FROM wh_customer GROUP BY customer_key)
SELECT sales_key, transaction_id,
       coalesce(d.full_date, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS full_date,
       customer_id, product_category, quantity, price_per_unit, total_amount
FROM sales LEFT JOIN customers USING (customer_key) LEFT JOIN wh_product USING (product_key)
LEFT JOIN wh_date d USING (date_key)
"""

CUSTOMER_HISTORY_SQL = """
WITH pairs AS (
  SELECT customer_id, transaction_date AS day, age, gender,
         row_number() OVER (PARTITION BY customer_id, transaction_date ORDER BY age DESC, gender DESC NULLS LAST) AS place
  FROM retail_txn WHERE customer_id IS NOT NULL),
days AS (
  SELECT *, lag(day) OVER w AS before, lag(age) OVER w AS age_before, lag(gender) OVER w AS gender_before
  FROM pairs WHERE place = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
versions AS (
  SELECT customer_id, day AS valid_from,
         CAST(lead(day) OVER (PARTITION BY customer_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to, gender, age
  FROM days
  WHERE before IS NULL OR age IS DISTINCT FROM age_before OR gender IS DISTINCT FROM gender_before)
SELECT v.customer_id, v.valid_from, v.valid_to, v.gender, v.age, count(*) AS sales,
       CAST(sum(t.total_amount) AS DECIMAL(38,2)) AS revenue
FROM versions v JOIN retail_txn t ON t.customer_id = v.customer_id AND t.transaction_date >= v.valid_from
     AND (v.valid_to IS NULL OR t.transaction_date <= v.valid_to)
GROUP BY ALL
"""

REFERENCE_SQL = {
    "warehouse_repair": WAREHOUSE_REPAIR_SQL,
    "customer_history_star_build": CUSTOMER_HISTORY_SQL,
}
