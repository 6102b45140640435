"""Report jobs over the stored star schema and the staged transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkiln.operators import approx, forecast, reports, segments
from starkiln.plans.common import reader


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count, units and revenue per calendar day of the stored fact."""
    read = reader(spark, tables_dir)
    return reports.daily_revenue(read("wh_fact"), read("wh_date"))


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per month and product category."""
    read = reader(spark, tables_dir)
    return reports.monthly_category_revenue(read("wh_fact"), read("wh_date"), read("wh_product"))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customer ids with the highest revenue, ranked."""
    read = reader(spark, tables_dir)
    return reports.top_customers_by_revenue(read("wh_fact"), read("wh_customer"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again, by months since."""
    read = reader(spark, tables_dir)
    return reports.cohort_retention(read("wh_fact"), read("wh_customer"), read("wh_date"))


def gender_age_band_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by customer gender and ten-year age band."""
    read = reader(spark, tables_dir)
    return reports.gender_age_band_revenue(read("wh_fact"), read("wh_customer"))


def weekday_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue per day of the week."""
    read = reader(spark, tables_dir)
    return reports.weekday_revenue(read("wh_fact"), read("wh_date"))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month with yearly subtotals and a grand total."""
    read = reader(spark, tables_dir)
    return reports.revenue_rollup(read("wh_fact"), read("wh_date"))


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per sales day (HyperLogLog++)."""
    return approx.approx_daily_distinct_customers(reader(spark, tables_dir)("retail_txn"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale totals per category."""
    return approx.approx_amount_quantiles(reader(spark, tables_dir)("retail_txn"))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids holding at least 1% of staged rows: the hot join keys."""
    return approx.heavy_customers(reader(spark, tables_dir)("retail_txn"))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores and a named segment for every customer id."""
    return segments.customer_segments(reader(spark, tables_dir)("retail_txn"))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue forecast per category for the four weeks after the last sales day."""
    return forecast.forecast_daily_revenue(reader(spark, tables_dir)("retail_txn"))


def customer_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose staged rows carry several gender and age combinations."""
    return reports.customer_fanout_report(reader(spark, tables_dir)("retail_txn"))


def dropped_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sales that cannot reach the fact because a natural key is NULL."""
    return reports.dropped_sales_report(reader(spark, tables_dir)("retail_txn"))


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids staged more than once, with agreeing copies and files."""
    return reports.duplicate_transactions(reader(spark, tables_dir)("retail_txn"))


def total_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how often the staged total differs from quantity times price."""
    return reports.total_mismatch_report(reader(spark, tables_dir)("retail_txn"))


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spellings that differ only in case, blanks or Unicode form."""
    return reports.category_spelling_variants(reader(spark, tables_dir)("retail_txn"))


def late_arrivals_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, rows loaded more than a week after their sale date."""
    return reports.late_arrivals_by_load_day(reader(spark, tables_dir)("retail_txn"))


# Reference SQL: what each report returns, stated over the stored tables as
# plain SQL (runs unchanged on DuckDB), used by the tests as an independent
# statement of the expected rows.

DAILY_REVENUE_SQL = """
SELECT d.full_date, count(*) AS sales, sum(f.quantity) AS units,
       CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue
FROM wh_fact f JOIN wh_date d ON f.date_key = d.date_key
GROUP BY d.full_date
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT d.year, d.month, p.product_category, count(*) AS sales, sum(f.quantity) AS units,
       CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue
FROM wh_fact f
JOIN wh_date d ON f.date_key = d.date_key
JOIN wh_product p ON f.product_key = p.product_key
GROUP BY d.year, d.month, p.product_category
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH per_id AS (
  SELECT c.customer_id, CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS sales
  FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
  WHERE c.customer_id IS NOT NULL
  GROUP BY c.customer_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, sales
FROM per_id ORDER BY rank LIMIT 10
"""

GENDER_AGE_BAND_REVENUE_SQL = """
SELECT c.gender, CAST(floor(c.age / 10) * 10 AS BIGINT) AS age_band, count(*) AS sales,
       CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY 1, 2
"""

WEEKDAY_REVENUE_SQL = """
SELECT d.weekday, count(*) AS sales, CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue
FROM wh_fact f JOIN wh_date d ON f.date_key = d.date_key
GROUP BY d.weekday
"""

REVENUE_ROLLUP_SQL = """
SELECT d.year, d.month, count(*) AS sales, CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue
FROM wh_fact f JOIN wh_date d ON f.date_key = d.date_key
GROUP BY ROLLUP (d.year, d.month)
"""

CUSTOMER_FANOUT_REPORT_SQL = """
WITH pairs AS (
  SELECT customer_id, gender, age, count(*) AS n,
         count(*) FILTER (WHERE product_category IS NOT NULL) AS resolvable,
         sum(total_amount) FILTER (WHERE product_category IS NOT NULL) AS revenue
  FROM retail_txn WHERE customer_id IS NOT NULL
  GROUP BY customer_id, gender, age)
SELECT customer_id, count(*) AS variants, sum(n) AS staged_rows,
       (count(*) - 1) * sum(resolvable) AS extra_fact_rows,
       CAST((count(*) - 1) * coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS extra_revenue
FROM pairs GROUP BY customer_id HAVING count(*) >= 2
"""

DROPPED_SALES_REPORT_SQL = """
WITH flagged AS (
  SELECT total_amount,
         CASE WHEN customer_id IS NULL AND product_category IS NULL THEN 'both'
              WHEN customer_id IS NULL THEN 'customer_id'
              WHEN product_category IS NULL THEN 'product_category' END AS reason
  FROM retail_txn),
reasons(reason) AS (VALUES ('customer_id'), ('product_category'), ('both'))
SELECT r.reason, count(f.reason) AS row_count,
       CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM reasons r LEFT JOIN flagged f ON f.reason = r.reason
GROUP BY r.reason
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (transaction_date, customer_id, gender, age, product_category,
                       quantity, price_per_unit, total_amount)) AS distinct_rows,
       count(DISTINCT source_file) AS files
FROM retail_txn WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2
"""

TOTAL_MISMATCH_REPORT_SQL = """
SELECT product_category, count(*) AS row_count,
       count(*) FILTER (WHERE total_amount <> quantity * price_per_unit) AS mismatched_rows,
       CAST(coalesce(sum(total_amount - quantity * price_per_unit)
                     FILTER (WHERE total_amount <> quantity * price_per_unit), 0) AS DECIMAL(38,2))
         AS mismatch_amount
FROM retail_txn GROUP BY product_category
"""

CATEGORY_SPELLING_VARIANTS_SQL = r"""
WITH spellings AS (
  SELECT product_category, count(*) AS row_count FROM retail_txn
  WHERE product_category IS NOT NULL GROUP BY product_category),
normal AS (
  SELECT lower(regexp_replace(regexp_replace(nfc_normalize(product_category),
                 '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized,
         product_category, row_count
  FROM spellings)
SELECT normalized, product_category, row_count FROM normal
WHERE normalized IN (SELECT normalized FROM normal GROUP BY normalized HAVING count(*) >= 2)
"""

LATE_ARRIVALS_BY_LOAD_DAY_SQL = """
WITH lags AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, total_amount,
         date_diff('day', transaction_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag
  FROM retail_txn)
SELECT load_day, count(*) AS row_count, count(*) FILTER (WHERE lag > 7) AS late_rows,
       CAST(coalesce(sum(total_amount) FILTER (WHERE lag > 7), 0) AS DECIMAL(38,2)) AS late_revenue,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY load_day
"""

COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT c.customer_id, CAST(date_trunc('month', d.full_date) AS DATE) AS month
  FROM wh_fact f JOIN wh_customer c USING (customer_key) JOIN wh_date d USING (date_key)
  WHERE c.customer_id IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_after, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM active JOIN first USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
"""

REFERENCE_SQL = {
    "cohort_retention": COHORT_RETENTION_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "gender_age_band_revenue": GENDER_AGE_BAND_REVENUE_SQL,
    "weekday_revenue": WEEKDAY_REVENUE_SQL,
    "revenue_rollup": REVENUE_ROLLUP_SQL,
    "customer_fanout_report": CUSTOMER_FANOUT_REPORT_SQL,
    "dropped_sales_report": DROPPED_SALES_REPORT_SQL,
    "duplicate_transactions": DUPLICATE_TRANSACTIONS_SQL,
    "total_mismatch_report": TOTAL_MISMATCH_REPORT_SQL,
    "category_spelling_variants": CATEGORY_SPELLING_VARIANTS_SQL,
    "late_arrivals_by_load_day": LATE_ARRIVALS_BY_LOAD_DAY_SQL,
}
