"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import datetime


from starkiln.operators.forecast import forecast_daily_revenue
from starkiln.plans import reports
from tests.support import duck


def test_daily_distinct_customers_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in reports.approx_daily_distinct_customers(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT transaction_date, count(DISTINCT customer_id) FROM retail_txn GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_amount_quantiles_rank_bounds(spark, sf001):
    rows = reports.approx_amount_quantiles(spark, sf001).collect()
    con = duck(sf001)
    for category, count, *quantiles in rows:
        where = "product_category IS NULL" if category is None else "product_category = ?"
        params = [] if category is None else [category]
        totals = sorted(r[0] for r in con.execute(f"SELECT total_amount FROM retail_txn WHERE {where}", params).fetchall())
        assert count == len(totals)
        n = len(totals)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in totals
            lo = sum(1 for t in totals if t < value) + 1
            hi = sum(1 for t in totals if t <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n, (category, q, value)


def test_heavy_customers(spark, sf001):
    got = {r[0]: r[1] for r in reports.approx_heavy_customers(spark, sf001).collect()}
    con = duck(sf001)
    total = con.execute("SELECT count(*) FROM retail_txn").fetchone()[0]
    shares = dict(con.execute(
        "SELECT customer_id, count(*) FROM retail_txn WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    for cid, n in shares.items():
        share = n / total
        if share >= 0.01:
            assert cid in got
    for cid, est in got.items():
        exact = shares[cid] / total
        assert exact >= 0.009
        assert abs(est - exact) <= 0.1 * exact


def test_segments_cover_every_customer(spark, sf001):
    seg = reports.customer_segments(spark, sf001)
    rows = seg.collect()
    ids = {r.customer_id for r in rows}
    exact = {r[0] for r in duck(sf001).execute("SELECT DISTINCT customer_id FROM retail_txn WHERE customer_id IS NOT NULL").fetchall()}
    assert ids == exact and len(rows) == len(ids)
    assert all(1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5 for r in rows)


def test_forecast_horizon(spark, sf001):
    rows = reports.daily_revenue_forecast(spark, sf001).collect()
    con = duck(sf001)
    last = con.execute("SELECT max(transaction_date) FROM retail_txn").fetchone()[0]
    categories = con.execute("SELECT count(DISTINCT coalesce(product_category, '<null>')) FROM retail_txn").fetchone()[0]
    assert len(rows) == categories * 28
    assert min(r.forecast_date for r in rows) > last
    assert all(r.forecast_revenue >= 0 for r in rows)


def test_forecast_continues_a_known_trend(spark):
    # Made-up sales: revenue grows by 10 a day, with 70 more on Mondays.
    start = datetime.date(2024, 1, 1)
    days = [start + datetime.timedelta(i) for i in range(140)]
    value = lambda d: 100 + 10 * (d - start).days + 70 * (d.weekday() == 0)
    rows = [("A", d, float(value(d))) for d in days] + [(None, d, 5.0) for d in days[120:]]
    staging = spark.createDataFrame(rows, "product_category string, transaction_date date, total_amount double")
    found = forecast_daily_revenue(staging, horizon_days=14).collect()
    for r in (r for r in found if r.product_category == "A"):
        assert abs(r.forecast_revenue - value(r.forecast_date)) < 5 and r.history_days == 140
    late = [r for r in found if r.product_category is None]
    assert len(late) == 14 and all(abs(r.forecast_revenue - 5) < 0.01 and r.history_days == 20 for r in late)
