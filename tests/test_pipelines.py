"""End-to-end strict and lenient builds on small delivered files."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from starkiln.operators import checks
from starkiln.plans import builds, loads
from starkiln.plans.common import BadRecordsError
from starkiln.sources.warehouse import Warehouse

HEADER = "Transaction ID,Date,Customer ID,Gender,Age,Product Category,Quantity,Price per Unit,Total Amount"
# Made up for the test: small retail sales exports and their variants.
CLEAN = [
    "1,2023-11-24,C001,Male,34,Books,3,50,150",
    "2,2023-02-27,C002,Female,26,Garden,2,500.00,1000.00",
    "3,2023-11-24,C001,Male,34,Garden,1,30.50,30.50",
    '4,2024-02-29,C003,Female,50,"Toys, Games",4,25,100',
    "5,2023-12-31,C002,Female,26,Books,1,19.99,19.99",
    "6,2023-11-22,C004,Male,41,Books,2,0.10,0.20",
]
FIXTURES = {
    "clean": CLEAN,
    "fanout": CLEAN + ["7,2024-03-01,C001,Male,35,Books,1,10,10"],
    "null_keys": CLEAN + ["7,2024-03-01,,Male,30,Books,1,10,10", "8,2024-03-01,C002,Female,26,,1,20,20"],
    "duplicate": CLEAN + [CLEAN[0]],
    "empty": [],
}
# staging, dim_customer, dim_product, dim_date, fact, staging total, fact total, report passes
EXPECTED = {
    "clean": (6, 4, 3, 5, 6, "1300.69", "1300.69", True),
    "fanout": (7, 5, 3, 6, 10, "1310.69", "1501.19", False),
    "null_keys": (8, 5, 4, 6, 6, "1330.69", "1300.69", False),
    "duplicate": (7, 4, 3, 5, 7, "1450.69", "1450.69", True),
    "empty": (0, 0, 0, 0, 0, None, None, True),
}


def write_lines(spark, folder, data_lines, bom=False, crlf=False):
    lines = [("\ufeff" if bom else "") + HEADER] + data_lines
    end = "\r" if crlf else ""
    arrived = datetime.datetime(2024, 4, 1)
    rows = [("sales.csv", i + 1, arrived, text + end) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, line string")
    df.write.mode("overwrite").parquet(os.path.join(folder, "pos_lines.parquet"))


def summary(spark, warehouse_dir):
    wh = Warehouse(spark, warehouse_dir)
    staging = wh.table("staging")
    t = {n: wh.table(n) for n in ("dim_customer", "dim_product", "dim_date", "fact_sales")}
    report = {r[0]: r[3] for r in checks.validation_report(staging, t["dim_customer"], t["dim_product"], t["dim_date"], t["fact_sales"]).collect()}
    passed = all(v for k, v in report.items() if k != "null_fk") and report["null_fk"]

    def total(df):
        return df.agg({"total_amount": "sum"}).collect()[0][0]

    return (
        staging.count(),
        t["dim_customer"].count(),
        t["dim_product"].count(),
        t["dim_date"].count(),
        t["fact_sales"].count(),
        total(staging),
        total(t["fact_sales"]),
        passed,
    )


def as_expected(values):
    *counts, staged, fact, passed = values
    return (*counts, _decimal(staged), _decimal(fact), passed)


def _decimal(value):
    return None if value is None else Decimal(value)


@pytest.mark.parametrize("name", list(FIXTURES))
@pytest.mark.parametrize("profile", ["strict", "lenient"])
def test_fixture_builds(spark, workdir, name, profile):
    tables, warehouse = os.path.join(workdir, "tables"), os.path.join(workdir, "warehouse")
    write_lines(spark, tables, FIXTURES[name], bom=(name == "clean"), crlf=(name == "clean"))
    if profile == "strict":
        builds.strict_star_build(spark, tables, warehouse_dir=warehouse)
    else:
        builds.lenient_star_build(spark, tables, max_errors=1, warehouse_dir=warehouse)
    assert as_expected(summary(spark, warehouse)) == as_expected(EXPECTED[name])


def test_clean_keys_and_dates(spark, workdir):
    tables, warehouse = os.path.join(workdir, "tables"), os.path.join(workdir, "warehouse")
    write_lines(spark, tables, CLEAN)
    builds.lenient_star_build(spark, tables, warehouse_dir=warehouse)
    wh = Warehouse(spark, warehouse)
    assert sorted(tuple(r) for r in wh.table("dim_customer").select("customer_id", "customer_key").collect()) == [
        ("C001", 1), ("C002", 2), ("C003", 3), ("C004", 4)]
    assert sorted(tuple(r) for r in wh.table("dim_product").select("product_category", "product_key").collect()) == [
        ("Books", 1), ("Garden", 2), ("Toys, Games", 3)]
    dates = {r.full_date.isoformat(): (r.date_key, r.weekday) for r in wh.table("dim_date").collect()}
    assert dates == {
        "2023-02-27": (20230227, "MONDAY   "),
        "2023-11-22": (20231122, "WEDNESDAY"),
        "2023-11-24": (20231124, "FRIDAY   "),
        "2023-12-31": (20231231, "SUNDAY   "),
        "2024-02-29": (20240229, "THURSDAY "),
    }


def test_strict_refuses_bad_record_and_keeps_old_tables(spark, workdir):
    tables, warehouse = os.path.join(workdir, "tables"), os.path.join(workdir, "warehouse")
    write_lines(spark, tables, CLEAN)
    builds.strict_star_build(spark, tables, warehouse_dir=warehouse)
    before = Warehouse(spark, warehouse).current_version()
    write_lines(spark, tables, CLEAN + ["9,2023-01-05,C009,Male,abc,Books,1,10,10"])
    with pytest.raises(BadRecordsError):
        builds.strict_star_build(spark, tables, warehouse_dir=warehouse)
    wh = Warehouse(spark, warehouse)
    assert wh.current_version() == before
    assert wh.table("fact_sales").count() == 6
    assert sorted(os.listdir(warehouse)) == sorted(["_published", before])


def test_lenient_reject_limit(spark, workdir):
    tables, warehouse = os.path.join(workdir, "tables"), os.path.join(workdir, "warehouse")
    write_lines(spark, tables, CLEAN + ["9,2023-01-05,C009,Male,abc,Books,1,10,10"])
    with pytest.raises(BadRecordsError):
        loads.lenient_staging_load(spark, tables, max_errors=1, warehouse_dir=warehouse)
    assert not os.path.exists(warehouse)
    staged = loads.lenient_staging_load(spark, tables, max_errors=2, warehouse_dir=warehouse)
    assert staged.count() == 6
    wh = Warehouse(spark, warehouse)
    assert wh.table("staging").count() == 6 and wh.table("rejects").count() == 2


def test_refused_strict_load_creates_no_folder(spark, workdir):
    tables, warehouse = os.path.join(workdir, "tables"), os.path.join(workdir, "warehouse")
    write_lines(spark, tables, CLEAN + ["9,2023-01-05,C009,Male,34\r,Books,1,10,10"])
    with pytest.raises(BadRecordsError):
        loads.strict_staging_load(spark, tables, warehouse_dir=warehouse)
    assert not os.path.exists(warehouse)


def test_publishing_never_loses_the_version_before(spark, workdir, monkeypatch):
    wh = Warehouse(spark, workdir)
    wh.publish("v1")
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.publish("v2")
    assert wh.current_version() == "v1"
    wh.publish("v2")
    assert wh.current_version() == "v2"


@pytest.mark.parametrize(
    "line,strict_ok,lenient",
    [
        ("9,2023-01-05,C009,Male,,Books,1,10,10", False, ("loaded", None)),
        ("9,2023-01-05,C009,Male,30,Books,1", False, ("loaded", None)),
        ("9,2023-01-05,C009,Male,30,Books,1,10,10,x", True, ("loaded", None)),
        ("9,2023-01-05,C009,Male,30,Books,1,2.675,2.675", True, ("loaded", Decimal("2.68"))),
        ("9,2023-01-05,C009,Male,30,Books,1,10,100000000", False, ("loaded", None)),
        ("9,2023-01-05,C009,Male,30.5,Books,1,10,10", False, ("rejected", None)),
        ("9,2023-2-27,C009,Male,30,Books,1,10,10", True, ("loaded", None)),
        ("9,2023-02-30,C009,Male,30,Books,1,10,10", False, ("loaded", None)),
        (",,,,,,,,", False, ("discarded", None)),
    ],
)
def test_loader_edge_cases(spark, workdir, line, strict_ok, lenient):
    from starkiln.operators import conform
    from starkiln.sources.csv_lines import scan_header, scan_positional

    tables = os.path.join(workdir, "tables")
    write_lines(spark, tables, CLEAN + [line])
    lines = spark.read.parquet(os.path.join(tables, "pos_lines.parquet"))
    strict = conform.classify_strict(scan_header(lines)).filter("line_no = 8").collect()
    assert (strict[0].reject_reason is None) == strict_ok
    classified = conform.classify_lenient(scan_positional(lines)).filter("line_no = 8").collect()[0]
    assert classified.status == lenient[0]
    if lenient[1] is not None:
        assert classified.price_per_unit == lenient[1] and classified.total_amount == lenient[1]
