"""Dimension merges and the incremental fact append keep stored rows and keys."""

from __future__ import annotations

import datetime

import pytest

from starkiln.plans import builds
from tests.support import duck, row_multiset, spark_rows


def test_customer_upsert(spark, sf001, workdir):
    merged = spark_rows(builds.dim_customer_upsert(spark, sf001, warehouse_dir=workdir))
    con = duck(sf001)
    stored = con.execute("SELECT * FROM wh_customer").fetchall()
    max_stored = max(r[0] for r in stored)
    new = row_multiset(merged) - row_multiset(stored)
    assert not (row_multiset(stored) - row_multiset(merged))
    expected_new = con.execute(
        """SELECT DISTINCT customer_id, gender, age FROM retail_txn s WHERE NOT EXISTS (
             SELECT 1 FROM wh_customer c WHERE c.customer_id IS NOT DISTINCT FROM s.customer_id
             AND c.gender IS NOT DISTINCT FROM s.gender AND c.age IS NOT DISTINCT FROM s.age)"""
    ).fetchall()
    new_rows = [r for r in merged if r[0] > max_stored]
    assert sum(new.values()) == len(new_rows) == len(expected_new)
    assert row_multiset(r[1:] for r in new_rows) == row_multiset(expected_new)
    assert len({r[0] for r in new_rows}) == len(new_rows)
    again = spark_rows(builds.dim_customer_upsert(spark, sf001, warehouse_dir=workdir))
    assert row_multiset(again) == row_multiset(merged)


def test_product_and_date_upserts(spark, sf001, workdir):
    con = duck(sf001)
    products = spark_rows(builds.dim_product_upsert(spark, sf001, warehouse_dir=workdir))
    stored = con.execute("SELECT * FROM wh_product").fetchall()
    assert not (row_multiset(stored) - row_multiset(products))
    cats = {r[1] for r in products}
    staged = {r[0] for r in con.execute("SELECT DISTINCT product_category FROM retail_txn").fetchall()}
    assert staged <= cats and len(products) == len(stored) + len(staged - {r[1] for r in stored})
    dates = spark_rows(builds.dim_date_upsert(spark, sf001, warehouse_dir=workdir))
    keys = [r[0] for r in dates]
    assert len(keys) == len(set(keys))
    staged_days = {r[0] for r in con.execute("SELECT DISTINCT transaction_date FROM retail_txn").fetchall()}
    assert staged_days <= {r[1] for r in dates}
    assert not (row_multiset(con.execute("SELECT * FROM wh_date").fetchall()) - row_multiset(dates))


def test_fact_incremental_append(spark, sf001, workdir):
    result = spark_rows(builds.fact_incremental_append(spark, sf001, warehouse_dir=workdir))
    con = duck(sf001)
    stored = con.execute("SELECT * FROM wh_fact").fetchall()
    assert not (row_multiset(stored) - row_multiset(result))
    max_key = max(r[0] for r in stored)
    new = [r for r in result if r[0] > max_key]
    assert len(new) == len(result) - len(stored)
    assert len({r[0] for r in new}) == len(new)
    expected = con.execute(
        """WITH n AS (SELECT * FROM retail_txn WHERE loaded_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00')
           SELECT n.transaction_id, CAST(strftime(n.transaction_date, '%Y%m%d') AS BIGINT), n.quantity,
                  n.price_per_unit, CAST(n.total_amount AS DECIMAL(12,2))
           FROM n
           JOIN (SELECT customer_id FROM wh_customer UNION ALL
                 SELECT customer_id FROM (SELECT DISTINCT customer_id, gender, age FROM n) t
                 WHERE NOT EXISTS (SELECT 1 FROM wh_customer c WHERE c.customer_id IS NOT DISTINCT FROM t.customer_id
                   AND c.gender IS NOT DISTINCT FROM t.gender AND c.age IS NOT DISTINCT FROM t.age)) c
             ON n.customer_id = c.customer_id
           JOIN (SELECT product_category FROM wh_product UNION ALL
                 SELECT DISTINCT product_category FROM n WHERE product_category NOT IN (SELECT product_category FROM wh_product)) p
             ON n.product_category = p.product_category"""
    ).fetchall()
    got = [(r[1], r[4], r[5], r[6], r[7]) for r in new]
    assert row_multiset(got) == row_multiset(expected)


def test_incremental_resume_adds_nothing_twice(spark, sf001, workdir):
    first = builds.fact_incremental_append(spark, sf001, warehouse_dir=workdir).count()
    again = builds.fact_incremental_append(spark, sf001, since=None, warehouse_dir=workdir).count()
    assert again == first


def test_append_repeated_after_a_crash_adds_nothing_twice(spark, sf001, workdir, monkeypatch):
    from starkiln.sources.warehouse import Warehouse

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "record_run", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            builds.fact_incremental_append(spark, sf001, warehouse_dir=workdir)
    once = row_multiset(spark_rows(Warehouse(spark, workdir).table("fact_sales")))
    again = row_multiset(spark_rows(builds.fact_incremental_append(spark, sf001, warehouse_dir=workdir)))
    assert again == once


def test_appends_with_overlapping_starts_keep_stored_keys(spark, sf001, workdir):
    txn = spark.read.parquet(f"{sf001}/retail_txn.parquet")
    stored = [f"wh_{n}" for n in ("customer", "product", "date", "fact")]
    tables = f"{workdir}/tables"
    for name in stored:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(500).write.parquet(f"{tables}/{name}.parquet")
    start = lambda month: datetime.datetime(2024, month, 1, tzinfo=datetime.timezone.utc)
    earlier, sizes = {}, []
    for until, since in ((9, 7), (11, 7), (11, 5), (11, 8)):
        txn.filter(txn.loaded_at < start(until)).write.mode("overwrite").parquet(f"{tables}/retail_txn.parquet")
        rows = spark_rows(builds.fact_incremental_append(spark, tables, since=start(since), warehouse_dir=f"{workdir}/wh"))
        keyed = {r[0]: r for r in rows}
        assert len(keyed) == len(rows) and earlier.items() <= keyed.items()
        earlier = keyed
        sizes.append(len(rows))
    assert sizes[0] < sizes[1] < sizes[2] == sizes[3]


def test_lenient_fact_build_uses_stored_keys(spark, sf001, workdir):
    built = builds.lenient_fact_build(spark, sf001, warehouse_dir=workdir)
    keys = [r[0] for r in spark_rows(built.select("sales_key"))]
    assert len(keys) == len(set(keys)) and min(keys) >= 1
    sql = """SELECT s.transaction_id, c.customer_key, p.product_key, d.date_key, s.quantity, s.price_per_unit,
                    CAST(s.total_amount AS DECIMAL(12,2))
             FROM retail_txn s JOIN wh_customer c ON s.customer_id = c.customer_id
             JOIN wh_product p ON s.product_category = p.product_category
             JOIN wh_date d ON s.transaction_date = d.full_date"""
    got = spark_rows(built.drop("sales_key"))
    assert row_multiset(got) == row_multiset(duck(sf001).execute(sql).fetchall())


def test_merges_keep_other_tables_of_the_warehouse(spark, sf001, workdir):
    from starkiln.sources.warehouse import Warehouse

    builds.dim_customer_upsert(spark, sf001, warehouse_dir=workdir)
    customers = Warehouse(spark, workdir).table("dim_customer").count()
    builds.dim_product_upsert(spark, sf001, warehouse_dir=workdir)
    wh = Warehouse(spark, workdir)
    assert wh.has_table("dim_customer") and wh.table("dim_customer").count() == customers
    assert wh.has_table("dim_product")
