"""Searches, estimates and samples over staged sales, against plain versions on made-up rows."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations
from math import log, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkiln.operators import baskets, levels, overlaps, reconcile
from tests.support import  row_multiset

LINES = "file_name string, arrived_at timestamp, line_no bigint, line string"
UTC = datetime.timezone.utc


def plain_broken(rows: list[tuple], columns: list[str], determinant: tuple[str, ...], dependent: str) -> int:
    groups = defaultdict(Counter)
    for row in rows:
        groups[tuple(row[columns.index(c)] for c in determinant)][row[columns.index(dependent)]] += 1
    return sum(sum(g.values()) - max(g.values()) for g in groups.values())


def delivered(name: str, day: int, records: list[str], end: str = "") -> list[tuple]:
    at = datetime.datetime(2024, 1, day)
    return [(name, at, i + 1, line + end) for i, line in enumerate(["header", *records])]


def test_partial_resends(spark):
    records = [f"r{i}" for i in range(40)]
    lines = (
        delivered("a", 1, records[:20])
        + delivered("b", 2, records[10:20] + records[20:30] + [",,,", ""], "\r")
        + delivered("a_copy", 3, records[:20])
        + delivered("c", 1, records[19:20] + [f"c{i}" for i in range(30)])
        + delivered("empty", 4, [])
    )
    found = {(r.file_name, r.earlier_file): (r.records, r.shared_records, r.share) for r in overlaps.partial_resends(spark.createDataFrame(lines, LINES)).collect()}
    assert found == {("b", "a"): (20, 10, 0.5), ("a_copy", "b"): (20, 10, 0.5)}


@pytest.mark.parametrize("common_files", [1, 2, 3, 5])
def test_common_records_lose_no_pair(spark, common_files):
    """Records that many files share are compared on another way; the result is the same."""
    rng = random.Random(3)
    lines = []
    for k in range(12):
        lines += delivered(f"f{k}", 1 + k // 2, [f"r{min(int(rng.expovariate(0.08)), 60)}" for _ in range(rng.randint(1, 25))] + [f"own{k}-{i}" for i in range(rng.randint(0, 30))])
    df = spark.createDataFrame(lines, LINES)
    expected = row_multiset(overlaps.partial_resends(df).collect())
    assert expected and row_multiset(overlaps.partial_resends(df, common_files=common_files).collect()) == expected


def test_gap_causes_of_made_up_sales(spark):
    """Facts of one category lack a month; the category alone is no cause, as most of its revenue is there."""
    day = lambda m: datetime.date(2024, m, 5)
    staged = [(c, day(m), 30, 100) for c in ("a", "b", None) for m in range(1, 7)]
    staging = spark.createDataFrame(staged, "product_category string, transaction_date date, age bigint, total_amount bigint")
    keys = {"a": 1, "b": 2, None: None}
    facts = [(keys[c], 9, int(d.strftime("%Y%m%d")), 100) for c, d, _, _ in staged if (c, d.month) != ("a", 3)]
    fact = spark.createDataFrame(facts, "product_key bigint, customer_key bigint, date_key bigint, total_amount bigint")
    customers = spark.createDataFrame([(9, 34), (9, 50)], "customer_key bigint, age bigint")
    products = spark.createDataFrame([(1, "a"), (2, "b")], "product_key bigint, product_category string")
    found = [tuple(r) for r in reconcile.revenue_gap_causes(staging, fact, customers, products).collect()]
    assert found == [("product_category+month", "a", 202403, None, 100, 0, -100)]


def plain_cost(series: np.ndarray, segments: list[tuple[int, int]]) -> float:
    v = np.mean(np.diff(series) ** 2) / 2
    return sum(((series[a : b + 1] - series[a : b + 1].mean()) ** 2).sum() for a, b in segments) + 3 * log(len(series)) * v * (len(segments) - 1)


def test_segments_cost_as_little_as_any_cut():
    rng = np.random.default_rng(4)
    for _ in range(40):
        series = rng.normal(0, 1, 16) + np.repeat(rng.choice([0, 0, 6], 4), 4)
        cuts = [[0, *c, 16] for k in range(4) for c in combinations(range(1, 16), k)]
        options = [list(zip(c, [x - 1 for x in c[1:]])) for c in cuts if min(np.diff(c)) >= 4]
        found = levels.best_segments(series, 4)
        assert plain_cost(series, found) == pytest.approx(min(plain_cost(series, o) for o in options))
    assert levels.best_segments(np.full(100, 5.0)) == [(0, 99)]
    assert levels.best_segments(np.arange(55.0)) == [(0, 54)]


def test_revenue_breaks_finds_a_known_break(spark):
    first = datetime.date(2024, 1, 1)
    rows = [("a", first + datetime.timedelta(i), 100 + i % 3 + 50 * (i >= 60)) for i in range(120)] + [("b", first + datetime.timedelta(7), 5), (None, first, 9)]
    staging = spark.createDataFrame(rows, "product_category string, transaction_date date, total_amount bigint")
    found = sorted((r.product_category, r.start_date, r.end_date) for r in levels.revenue_breaks(staging).collect())
    day = lambda i: first + datetime.timedelta(i)
    assert found == [("a", day(0), day(59)), ("a", day(60), day(119)), ("b", day(0), day(119))]


def test_recent_revenue_is_estimated_better_than_observed(spark, sf001):
    """Every month's start of a year: later rows show what the final revenue was."""
    staging = spark.read.parquet(f"{sf001}/retail_txn.parquet").cache()
    errors = np.zeros(2)
    for month in range(1, 13):
        as_of = datetime.datetime(2024, month, 1, tzinfo=UTC)
        found = levels.recent_revenue_estimate(staging, as_of).collect()
        assert len(found) == 30 and all(r.estimated_revenue is not None for r in found)
        inside = (F.col("transaction_date") < F.lit(as_of.date())) & (F.col("transaction_date") >= F.lit(as_of.date() - datetime.timedelta(30)))
        final = float(staging.filter(inside).agg(F.sum("total_amount")).first()[0])
        errors += [abs(sum(r.estimated_revenue for r in found) - final), abs(float(sum(r.observed_revenue for r in found)) - final)]
        if month == 6:
            earlier = staging.filter(F.col("loaded_at") < F.lit(as_of))
            again = levels.recent_revenue_estimate(earlier, as_of).collect()
            assert row_multiset(again) == row_multiset(found)
    assert errors[0] <= errors[1] / 2
    staging.unpersist()


def test_baskets_equal_a_plain_count(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, "W", *"abcdefgh"]), datetime.date(2024, rng.randint(1, 6), rng.randint(1, 28)), rng.choice([None, "p", "q", "r", "R", "s"])) for _ in range(400)]
    staging = spark.createDataFrame(rows + rows[:50], "customer_id string, transaction_date date, product_category string")
    bought = defaultdict(set)
    for customer, day, category in rows:
        if customer and category:
            bought[customer, day.month].add(category)
    counts = Counter(c for items in bought.values() for k in range(2, 6) for c in combinations(sorted(items), k))
    expected = {c: n for c, n in counts.items() if n >= 0.25 * len(bought)}
    assert {tuple(r.categories): r.baskets for r in baskets.category_baskets(staging, 0.25).collect()} == expected
    assert baskets.category_baskets(staging.limit(0)).count() == 0
