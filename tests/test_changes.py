"""Corrections, repeated exports and purged customers, over the given tables and made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from starkiln.plans import changes
from starkiln.sources.warehouse import Warehouse
from tests.conftest import data_root
from tests.support import assert_same_rows, duck


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} not present")
    return folder


def test_corrected_facts(spark, tables, workdir):
    merged = changes.fact_correction_merge(spark, tables, workdir)
    wh = Warehouse(spark, workdir)
    stored = {name: wh.table(name) for name in ("wh_customer", "wh_product", "wh_date")}
    named = merged.join(stored["wh_product"], "product_key", "left")
    columns = ["sales_key", "transaction_id", "date_key", "quantity", "price_per_unit", "total_amount", "product_category"]
    assert_same_rows(named.select(*columns), duck(tables), changes.FACT_CORRECTION_MERGE_SQL)
    old = spark.read.parquet(f"{tables}/wh_customer.parquet")
    new = stored["wh_customer"].exceptAll(old)
    assert new.agg(F.min("customer_key")).first()[0] > old.agg(F.max("customer_key")).first()[0]
    assert new.select("customer_id", "gender", "age").distinct().count() == new.select("customer_key").distinct().count() == new.count()
    assert wh.table("invalid_changes").filter("reason IS NULL").count() == 0 < wh.table("invalid_changes").count()


def test_corrected_customers_keep_their_attributes(spark, tables, workdir):
    merged = changes.fact_correction_merge(spark, tables, workdir)
    customers = Warehouse(spark, workdir).table("wh_customer").withColumnRenamed("customer_id", "id")
    latest = changes.ops.latest_changes(spark.read.parquet(f"{tables}/txn_changes.parquet")).filter("action = 'correct'")
    corrected = merged.select("transaction_id", "customer_key").distinct().join(latest.select("transaction_id", "customer_id", "gender", "age"), "transaction_id")
    assert corrected.filter("(customer_id IS NULL) != (customer_key IS NULL)").count() == 0
    known = corrected.filter("customer_id IS NOT NULL")
    same = (known.customer_key == customers.customer_key) & (known.customer_id == customers.id) & known.gender.eqNullSafe(customers.gender) & known.age.eqNullSafe(customers.age)
    assert known.join(customers, same, "left_anti").count() == 0


def test_reexported_records_are_taken_in_once(spark, tables, workdir):
    found = changes.reexport_intake(spark, tables, workdir).cache()
    known = {(r[0], r[1]): r[2] for r in duck(tables).execute(changes.REEXPORT_STATUS_SQL).fetchall()}
    rows = found.collect()
    assert len(rows) == len(known)
    for r in rows:
        if r.status in ("known", "new", "bad_date"):
            assert (r.status == "known") == known[r.file_name, r.line_no]
        assert (r.transaction_date is not None) == (r.status == "new")
    counts = {r.status: r["count"] for r in found.groupBy("status").count().collect()}
    wh = Warehouse(spark, workdir)
    assert wh.table("staging").count() == counts["new"]
    assert wh.table("set_aside").count() == counts["rejected"] + counts["bad_date"]
    again = changes.reexport_intake(spark, tables, workdir)
    assert again.filter("status = 'new'").count() == 0
    assert wh.table("staging").count() == counts["new"]
    assert wh.table("set_aside").count() == counts["rejected"] + counts["bad_date"]
