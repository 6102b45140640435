"""Surrogate keys, dimensions and facts: the laws they must keep."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starkiln.operators import dimensions
from starkiln.operators.keys import with_dense_key
from starkiln.plans import builds
from tests.support import duck, row_multiset, spark_rows

STAGING = [
    "transaction_id",
    "transaction_date",
    "customer_id",
    "gender",
    "age",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
]


def test_dense_keys_are_1_to_n_for_any_split(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"v{i % 3}") for i in range(500)]
    base = spark.createDataFrame(rows, "a int, b string")
    results = []
    for parts in (1, 3, 17):
        keyed = with_dense_key(base.repartition(parts), ["a", "b"], "k", split_ties=True)
        got = spark_rows(keyed)
        assert sorted(r[0] for r in got) == list(range(1, 501))
        results.append(Counter((r[0], r[1], r[2]) for r in got))
    assert results[0] == results[1] == results[2]


def test_dense_keys_follow_order_with_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("c",)], "x string")
    got = dict((r[1], r[0]) for r in spark_rows(with_dense_key(df, ["x"], "k")))
    assert got == {"a": 1, "b": 2, "c": 3, None: 4}


def test_staging_row_keys(spark, sf001):
    keyed = builds.staging_row_keys(spark, sf001)
    staged = spark.read.parquet(os.path.join(sf001, "retail_txn.parquet"))
    got = spark_rows(keyed)
    assert sorted(r[0] for r in got) == list(range(1, staged.count() + 1))
    assert row_multiset(r[1:] for r in got) == row_multiset(spark_rows(staged))
    again = spark_rows(builds.staging_row_keys(spark, sf001))
    assert row_multiset(got) == row_multiset(again)


def test_dimensions_match_distinct_tuples(spark, sf001):
    con = duck(sf001)
    customers = builds.dim_customer(spark, sf001)
    got = spark_rows(customers)
    assert len({r[0] for r in got}) == len(got) and min(r[0] for r in got) >= 1
    expected = con.execute("SELECT DISTINCT customer_id, gender, age FROM retail_txn").fetchall()
    assert row_multiset(r[1:] for r in got) == row_multiset(expected)

    products = spark_rows(builds.dim_product(spark, sf001))
    expected = con.execute("SELECT DISTINCT product_category FROM retail_txn").fetchall()
    assert row_multiset(r[1:] for r in products) == row_multiset(expected)
    assert len({r[0] for r in products}) == len(products)

    dates = spark_rows(builds.dim_date_strict(spark, sf001))
    expected = con.execute(
        "SELECT DISTINCT transaction_date, year(transaction_date), month(transaction_date), day(transaction_date) FROM retail_txn"
    ).fetchall()
    assert row_multiset(r[1:] for r in dates) == row_multiset(expected)


def test_dim_date_lenient(spark, sf001):
    sql = """SELECT DISTINCT CAST(strftime(transaction_date, '%Y%m%d') AS BIGINT), transaction_date,
                    CAST(year(transaction_date) AS INTEGER), CAST(month(transaction_date) AS INTEGER),
                    CAST(day(transaction_date) AS INTEGER), rpad(upper(dayname(transaction_date)), 9, ' ')
             FROM retail_txn"""
    got = spark_rows(builds.dim_date_lenient(spark, sf001))
    assert row_multiset(got) == row_multiset(duck(sf001).execute(sql).fetchall())


def test_keys_repeat_on_rerun(spark, sf001):
    first = row_multiset(spark_rows(builds.dim_customer(spark, sf001)))
    second = row_multiset(spark_rows(builds.dim_customer(spark, sf001)))
    assert first == second


FACT_BY_VALUES = """
WITH c AS (SELECT DISTINCT customer_id, gender, age FROM retail_txn),
     p AS (SELECT DISTINCT product_category FROM retail_txn)
SELECT s.transaction_id, c.customer_id, c.gender, c.age, p.product_category, s.transaction_date,
       s.quantity, s.price_per_unit, s.total_amount
FROM retail_txn s JOIN c ON s.customer_id = c.customer_id
JOIN p ON s.product_category = p.product_category
"""


def test_hot_keys_bound(spark):
    from starkiln.operators.lookup import hot_keys

    rows = [("WALK-IN",)] * 40 + [(f"C{i}",) for i in range(60)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "customer_id string")
    assert [r[0] for r in hot_keys(df, "customer_id", 0.1).collect()] == ["WALK-IN"]


def test_fact_keys_repeat_on_rerun(spark, sf001):
    first = row_multiset(spark_rows(builds.fact_sales_lenient(spark, sf001)))
    second = row_multiset(spark_rows(builds.fact_sales_lenient(spark, sf001)))
    assert first == second


def test_default_key_keeps_supplied_keys(spark):
    from starkiln.operators.keys import with_default_key

    df = spark.createDataFrame([(5, "a"), (None, "c"), (2, "b"), (None, "b"), (None, None)], "k bigint, v string")
    got = sorted(spark_rows(with_default_key(df, "k", ["v"])), key=lambda r: r[0])
    assert got == [(2, "b"), (5, "a"), (6, "b"), (7, "c"), (8, None)]


def test_formatted_parts_equal_extracted_parts(spark):
    from starkiln.functions.dates import date_parts, formatted_date_parts

    df = spark.sql("SELECT explode(sequence(DATE'1999-12-25', DATE'2000-03-05')) AS d")
    a = spark_rows(df.select(*date_parts(F.col("d"))))
    b = spark_rows(df.select(*formatted_date_parts(F.col("d"))))
    assert a == b


def test_split_left_join_and_star_join_match_broadcast(spark, sf001):
    from starkiln.plans import checks as check_jobs
    from starkiln.sources.csv_lines import scan_header

    lines = spark.read.parquet(os.path.join(sf001, "pos_lines.parquet"))
    expected_header = row_multiset(spark_rows(scan_header(lines)))
    expected_star = row_multiset(spark_rows(check_jobs.star_join(spark, sf001)))
    spark.conf.set("starkiln.broadcast.maxRows", "5")
    try:
        split_header = row_multiset(spark_rows(scan_header(lines)))
        split_star = row_multiset(spark_rows(check_jobs.star_join(spark, sf001)))
    finally:
        spark.conf.unset("starkiln.broadcast.maxRows")
    assert split_header == expected_header
    assert split_star == expected_star


def test_line_ends_are_part_of_numbers_and_dates(spark):
    from starkiln.functions.dates import parse_ymd
    from starkiln.functions.numbers import parse_integer, parse_money
    from starkiln.functions.text import strip_line_end

    row = spark.createDataFrame([("34\r", "1.5\n", "2024-01-02\n", "a\r\r")], "a string, b string, c string, d string").select(
        parse_integer(F.col("a")), parse_money(F.col("b"), 10), parse_ymd(F.col("c")), strip_line_end(F.col("d"))
    ).first()
    assert tuple(row) == (None, None, None, "a\r")
