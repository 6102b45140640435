"""Each report and check equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from starkiln.plans import  loads, reports
from tests.conftest import data_root
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(loads.REFERENCE_SQL))
def test_delivery_inventories_match_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    job = loads.lenient_staging_load_all if name == "lenient_staging_load" else getattr(loads, name)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), loads.REFERENCE_SQL[name])


def test_load_days_are_utc_in_any_session_time_zone(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        result = reports.late_arrivals_by_load_day(spark, tables_dir)
        assert_same_rows(result, duck(tables_dir), reports.REFERENCE_SQL["late_arrivals_by_load_day"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
