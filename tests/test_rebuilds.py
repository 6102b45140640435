"""Builds that repair, keep keys or keep history, and the checks before publishing."""

from __future__ import annotations

import os

import pytest

from starkiln.operators import checks
from starkiln.plans import builds, loads, rebuilds
from starkiln.plans.checks import validation_report
from starkiln.sources.warehouse import Warehouse
from tests.conftest import data_root
from tests.support import assert_same_rows, duck, row_multiset, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def tables_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


@pytest.mark.parametrize("name", list(rebuilds.REFERENCE_SQL))
def test_matches_reference_sql(spark, tables_dir, name):
    assert_same_rows(getattr(rebuilds, name)(spark, tables_dir), duck(tables_dir), rebuilds.REFERENCE_SQL[name])


def test_repairing_again_changes_nothing(spark, sf0001, workdir):
    rebuilds.warehouse_repair(spark, sf0001, workdir)
    wh = Warehouse(spark, workdir)
    first = {n: row_multiset(spark_rows(wh.table(n))) for n in builds.STORED}
    rebuilds.warehouse_repair(spark, sf0001, workdir)
    assert {n: row_multiset(spark_rows(wh.table(n))) for n in builds.STORED} == first


def test_supplied_keys_are_kept(spark, tables_dir):
    rows = rebuilds.key_preserving_rebuild(spark, tables_dir).collect()
    con = duck(tables_dir)
    expected = con.execute(
        """WITH stored AS (SELECT DISTINCT * FROM wh_customer),
                own AS (SELECT * FROM stored WHERE customer_key IN (SELECT customer_key FROM stored GROUP BY 1 HAVING count(*) = 1))
           SELECT t.*, (SELECT min(customer_key) FROM own o WHERE o.customer_id IS NOT DISTINCT FROM t.customer_id
                        AND o.gender IS NOT DISTINCT FROM t.gender AND o.age IS NOT DISTINCT FROM t.age)
           FROM (SELECT DISTINCT customer_id, gender, age FROM retail_txn) t"""
    ).fetchall()
    assert row_multiset(r[1:] for r in rows) == row_multiset(expected)
    taken = {r[0] for r in con.execute("SELECT customer_key FROM wh_customer").fetchall()}
    assert len({r.customer_key for r in rows}) == len(rows)
    assert all(r.customer_key == r.supplied_key or (r.supplied_key is None and r.customer_key > 0 and r.customer_key not in taken) for r in rows)


def test_files_are_taken_in_whole_or_not_at_all(spark, tables_dir, workdir):
    intake = {r.file_name: r for r in loads.strict_file_intake(spark, tables_dir, workdir).collect()}
    copies = {r.file_name for r in loads.resent_files(spark, tables_dir).collect()}
    records: dict[str, list] = {name: [] for name in intake}
    for r in loads.staging_conform_strict(spark, tables_dir).collect():
        records[r.file_name].append(r)
    staged = 0
    for name, rows in records.items():
        bad = sum(r.reject_reason is not None for r in rows)
        status = "copy" if name in copies else "refused" if bad else "loaded"
        amount = sum(r.total_amount for r in rows) if status == "loaded" else 0
        staged += len(rows) if status == "loaded" else 0
        assert tuple(intake[name]) == (name, status, len(rows), bad, amount)
    assert Warehouse(spark, workdir).table("staging").count() == staged


def test_broken_keys_refuse_the_build(spark, sf0001, workdir, monkeypatch):
    builds.strict_warehouse_build(spark, sf0001, workdir)
    before = Warehouse(spark, workdir).current_version()
    plain = builds.dimensions.dim_product
    monkeypatch.setattr(builds.dimensions, "dim_product", lambda staging: plain(staging).union(plain(staging).limit(1)))
    with pytest.raises(checks.KeyViolationError):
        builds.strict_warehouse_build(spark, sf0001, workdir)
    assert Warehouse(spark, workdir).current_version() == before


def test_report_comes_with_a_sample(spark, sf0001, workdir):
    assert validation_report(spark, sf0001, workdir).count() == 5
    assert Warehouse(spark, workdir).table("star_sample").count() == 5
