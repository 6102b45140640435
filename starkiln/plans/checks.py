"""Check jobs over stored staging (`retail_txn`) and warehouse tables (`wh_*`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkiln.operators import checks
from starkiln.plans.common import reader, warehouse
from starkiln.session import checkpoint_dir


def _star(spark: SparkSession, tables_dir: str):
    read = reader(spark, tables_dir)
    return read("wh_fact"), read("wh_date"), read("wh_customer"), read("wh_product")


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every resolved sale with date, customer id, category and amount."""
    return checks.star_join(*_star(spark, tables_dir))


def star_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five star-join rows."""
    checkpoint_dir(spark)
    return checks.star_sample(*_star(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of staging and the four stored warehouse tables."""
    read = reader(spark, tables_dir)
    return checks.row_counts(
        {
            "STAGING": read("retail_txn"),
            "DIM_CUSTOMER": read("wh_customer"),
            "DIM_PRODUCT": read("wh_product"),
            "DIM_DATE": read("wh_date"),
            "FACT_SALES": read("wh_fact"),
        }
    )


def customer_distinct_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged customer ids beside the customer dimension's rows."""
    read = reader(spark, tables_dir)
    return checks.distinct_check(
        read("retail_txn"), "customer_id", read("wh_customer"), "distinct_customers", "dim_customer_rows"
    )


def product_distinct_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staged categories beside the product dimension's rows."""
    read = reader(spark, tables_dir)
    return checks.distinct_check(
        read("retail_txn"), "product_category", read("wh_product"), "distinct_products", "dim_product_rows"
    )


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging revenue beside fact revenue, with difference and pass flag."""
    read = reader(spark, tables_dir)
    return checks.revenue_reconciliation(read("retail_txn"), read("wh_fact"))


def null_fk_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored fact rows lacking a dimension key."""
    return checks.null_fk_count(reader(spark, tables_dir)("wh_fact"))


def null_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact rows lacking a dimension key."""
    return checks.null_key_filter(reader(spark, tables_dir)("wh_fact"))


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated key values of the stored warehouse tables."""
    read = reader(spark, tables_dir)
    return checks.primary_key_violations(
        {
            "DIM_CUSTOMER": (read("wh_customer"), "customer_key"),
            "DIM_PRODUCT": (read("wh_product"), "product_key"),
            "DIM_DATE": (read("wh_date"), "date_key"),
            "FACT_SALES": (read("wh_fact"), "sales_key"),
        }
    )


def _dims(read):
    return {
        "date_key": (read("wh_date"), "date_key"),
        "customer_key": (read("wh_customer"), "customer_key"),
        "product_key": (read("wh_product"), "product_key"),
    }


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact keys that point at no dimension row."""
    read = reader(spark, tables_dir)
    return checks.foreign_key_orphans(read("wh_fact"), _dims(read))


def unresolved_fact_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and revenue lost from the star join through NULL or orphan keys."""
    read = reader(spark, tables_dir)
    return checks.unresolved_fact_revenue(read("wh_fact"), _dims(read))


def validation_report(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The five warehouse checks, one row each with expected, actual and pass flag.

    The report is written with `star_sample`, up to five star-join rows that
    show the keys resolve.
    """
    fact, dates, customers, products = _star(spark, tables_dir)
    report = checks.validation_report(reader(spark, tables_dir)("retail_txn"), customers, products, dates, fact)
    wh = warehouse(spark, warehouse_dir, "validation")
    version = wh.new_version()
    wh.write(version, "star_sample", checks.star_sample(fact, dates, customers, products))
    written = wh.write(version, "validation_report", report)
    wh.publish(version)
    return written


def hot_customer_join_split(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """The customer lookup with and without splitting hot ids, compared row by row."""
    checkpoint_dir(spark)
    read = reader(spark, tables_dir)
    return checks.compare_split_join(read("retail_txn"), read("wh_customer"), threshold)


def staging_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten staged rows for a quick look."""
    return reader(spark, tables_dir)("retail_txn").limit(10)


# Reference SQL: what each check returns, stated over the stored tables as
# plain SQL (runs unchanged on DuckDB), used by the tests.

HOT_CUSTOMER_JOIN_SPLIT_SQL = """
WITH hot AS (
  SELECT customer_id FROM retail_txn GROUP BY customer_id
  HAVING customer_id IS NOT NULL AND count(*) >= 0.01 * (SELECT count(*) FROM retail_txn))
SELECT t.customer_id, t.customer_id IN (SELECT customer_id FROM hot) AS hot, count(*) AS plain_rows, count(*) AS split_rows,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS plain_revenue, CAST(sum(total_amount) AS DECIMAL(38,2)) AS split_revenue,
       0 AS differing_rows, true AS passed
FROM retail_txn t JOIN wh_customer c ON t.customer_id = c.customer_id
GROUP BY t.customer_id
"""

STAR_JOIN_SQL = """
SELECT d.full_date, c.customer_id, p.product_category, f.total_amount
FROM wh_fact f
JOIN wh_date d ON f.date_key = d.date_key
JOIN wh_customer c ON f.customer_key = c.customer_key
JOIN wh_product p ON f.product_key = p.product_key
"""

ROW_COUNTS_SQL = """
SELECT 'STAGING' AS table_name, count(*) AS row_count FROM retail_txn
UNION ALL SELECT 'DIM_CUSTOMER', count(*) FROM wh_customer
UNION ALL SELECT 'DIM_PRODUCT', count(*) FROM wh_product
UNION ALL SELECT 'DIM_DATE', count(*) FROM wh_date
UNION ALL SELECT 'FACT_SALES', count(*) FROM wh_fact
"""

CUSTOMER_DISTINCT_CHECK_SQL = """
WITH s AS (SELECT count(DISTINCT customer_id) AS n FROM retail_txn),
     d AS (SELECT count(*) AS n FROM wh_customer)
SELECT s.n AS distinct_customers, d.n AS dim_customer_rows, s.n = d.n AS passed FROM s, d
"""

PRODUCT_DISTINCT_CHECK_SQL = """
WITH s AS (SELECT count(DISTINCT product_category) AS n FROM retail_txn),
     d AS (SELECT count(*) AS n FROM wh_product)
SELECT s.n AS distinct_products, d.n AS dim_product_rows, s.n = d.n AS passed FROM s, d
"""

REVENUE_RECONCILIATION_SQL = """
WITH s AS (SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS t FROM retail_txn),
     f AS (SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS t FROM wh_fact)
SELECT s.t AS staging_total, f.t AS fact_total, CAST(f.t - s.t AS DECIMAL(38,2)) AS difference,
       s.t IS NOT DISTINCT FROM f.t AS passed
FROM s, f
"""

NULL_FK_COUNT_SQL = """
SELECT count(*) AS null_fk_count FROM wh_fact
WHERE date_key IS NULL OR customer_key IS NULL OR product_key IS NULL
"""

NULL_KEY_FILTER_SQL = """
SELECT * FROM wh_fact WHERE date_key IS NULL OR customer_key IS NULL OR product_key IS NULL
"""

PRIMARY_KEY_CHECK_SQL = """
SELECT 'DIM_CUSTOMER' AS table_name, customer_key AS key_value, count(*) AS row_count
FROM wh_customer GROUP BY customer_key HAVING count(*) > 1 OR customer_key IS NULL
UNION ALL
SELECT 'DIM_PRODUCT', product_key, count(*) FROM wh_product
GROUP BY product_key HAVING count(*) > 1 OR product_key IS NULL
UNION ALL
SELECT 'DIM_DATE', date_key, count(*) FROM wh_date
GROUP BY date_key HAVING count(*) > 1 OR date_key IS NULL
UNION ALL
SELECT 'FACT_SALES', sales_key, count(*) FROM wh_fact
GROUP BY sales_key HAVING count(*) > 1 OR sales_key IS NULL
"""

FOREIGN_KEY_CHECK_SQL = """
SELECT f.sales_key, 'date_key' AS key_name, f.date_key AS key_value FROM wh_fact f
WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_date d WHERE d.date_key = f.date_key)
UNION ALL
SELECT f.sales_key, 'customer_key', f.customer_key FROM wh_fact f
WHERE f.customer_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_customer c WHERE c.customer_key = f.customer_key)
UNION ALL
SELECT f.sales_key, 'product_key', f.product_key FROM wh_fact f
WHERE f.product_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_product p WHERE p.product_key = f.product_key)
"""

UNRESOLVED_FACT_REVENUE_SQL = """
WITH flagged AS (
  SELECT f.total_amount,
         (f.date_key IS NULL OR f.customer_key IS NULL OR f.product_key IS NULL) AS has_null,
         (NOT EXISTS (SELECT 1 FROM wh_date d WHERE d.date_key = f.date_key)
          OR NOT EXISTS (SELECT 1 FROM wh_customer c WHERE c.customer_key = f.customer_key)
          OR NOT EXISTS (SELECT 1 FROM wh_product p WHERE p.product_key = f.product_key)) AS has_orphan
  FROM wh_fact f)
SELECT 'null_key' AS reason, count(*) FILTER (WHERE has_null) AS row_count,
       CAST(coalesce(sum(total_amount) FILTER (WHERE has_null), 0) AS DECIMAL(38,2)) AS revenue
FROM flagged
UNION ALL
SELECT 'orphan_key', count(*) FILTER (WHERE NOT has_null AND has_orphan),
       CAST(coalesce(sum(total_amount) FILTER (WHERE NOT has_null AND has_orphan), 0) AS DECIMAL(38,2))
FROM flagged
"""

VALIDATION_REPORT_SQL = """
WITH s AS (SELECT count(*) AS n, count(DISTINCT customer_id) AS c, count(DISTINCT product_category) AS p,
                  sum(total_amount) AS r FROM retail_txn),
     f AS (SELECT count(*) AS n, sum(total_amount) AS r,
                  count(*) FILTER (WHERE date_key IS NULL OR customer_key IS NULL OR product_key IS NULL) AS z
           FROM wh_fact),
     results AS (
       SELECT 'fact_rows' AS name, CAST(s.n AS DECIMAL(38,2)) AS expected, CAST(f.n AS DECIMAL(38,2)) AS actual FROM s, f
       UNION ALL SELECT 'customer_distinct', s.c, (SELECT count(*) FROM wh_customer) FROM s
       UNION ALL SELECT 'product_distinct', s.p, (SELECT count(*) FROM wh_product) FROM s
       UNION ALL SELECT 'revenue', s.r, f.r FROM s, f
       UNION ALL SELECT 'null_fk', 0, f.z FROM f)
SELECT name AS "check", CAST(expected AS DECIMAL(38,2)) AS expected, CAST(actual AS DECIMAL(38,2)) AS actual,
       expected IS NOT DISTINCT FROM actual AS passed
FROM results
"""

REFERENCE_SQL = {
    "hot_customer_join_split": HOT_CUSTOMER_JOIN_SPLIT_SQL,
    "star_join": STAR_JOIN_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "customer_distinct_check": CUSTOMER_DISTINCT_CHECK_SQL,
    "product_distinct_check": PRODUCT_DISTINCT_CHECK_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "null_fk_count": NULL_FK_COUNT_SQL,
    "null_key_filter": NULL_KEY_FILTER_SQL,
    "primary_key_check": PRIMARY_KEY_CHECK_SQL,
    "foreign_key_check": FOREIGN_KEY_CHECK_SQL,
    "unresolved_fact_revenue": UNRESOLVED_FACT_REVENUE_SQL,
    "validation_report": VALIDATION_REPORT_SQL,
}
