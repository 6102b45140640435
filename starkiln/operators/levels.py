"""Revenue levels over time: lasting changes, and recent days whose late rows are still to come.

Both work on sums per day, so their size depends on the calendar and the
categories, not on the number of sales.
"""

from __future__ import annotations

import datetime
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.dates import utc_day

MONEY = "decimal(38,2)"
MIN_DAYS = 28
LEVEL_DAYS = 120


def best_segments(series: np.ndarray, min_days: int = MIN_DAYS) -> list[tuple[int, int]]:
    """(first, last) day of the segments that cut a series at the least cost.

    The cost is the squared distance of each day from its segment's mean, plus
    3 ln(n) V a cut, V being half the mean squared step between neighbouring
    days. Segments have at least `min_days`; a series too short for two has one.
    Of equally cheap cuts the one with the fewest segments is taken.
    """
    n = len(series)
    if n < 2 * min_days:
        return [(0, n - 1)]
    penalty = 3 * log(n) * float(np.mean(np.diff(series) ** 2)) / 2
    centred = series - series.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    tolerance = 1e-9 * (squares[-1] + penalty)
    cost, cuts, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = 0.0, -1
    for end in range(min_days, n + 1):
        start = np.arange(end - min_days + 1)
        within = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(within, 0) + penalty * (start > 0)
        cheap = np.flatnonzero(total <= total.min() + tolerance)
        chosen = cheap[np.argmin(cuts[cheap])]
        cost[end], cuts[end], before[end] = total[chosen], cuts[chosen] + 1, chosen
    segments, end = [], n
    while end > 0:
        segments.append((int(before[end]), end - 1))
        end = int(before[end])
    return segments[::-1]


def revenue_breaks(staging: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """(product_category, start_date, end_date, daily_revenue): the lasting levels of each category's daily revenue."""
    rows = staging.filter("product_category IS NOT NULL")
    daily = rows.groupBy("product_category", "transaction_date").agg(F.sum("total_amount").cast("double").alias("revenue")).checkpoint(eager=True)
    first, last = daily.agg(F.min("transaction_date"), F.max("transaction_date")).first()

    def segments(days: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros((last - first).days + 1)
        series[[(day - first).days for day in days["transaction_date"]]] = days["revenue"]
        found = best_segments(series, min_days)
        return pd.DataFrame(
            {
                "product_category": days["product_category"].iloc[0],
                "start_date": [first + datetime.timedelta(a) for a, _ in found],
                "end_date": [first + datetime.timedelta(b) for _, b in found],
                "daily_revenue": [series[a : b + 1].mean() for a, b in found],
            }
        )

    return daily.groupBy("product_category").applyInPandas(segments, "product_category string, start_date date, end_date date, daily_revenue double")


def recent_revenue_estimate(staging: DataFrame, as_of: datetime.datetime, days: int = 30, level_days: int = LEVEL_DAYS) -> DataFrame:
    """(transaction_date, observed_revenue, estimated_revenue) of the days before `as_of` (UTC).

    How much of a day's revenue arrives how late is learnt from all days, each
    counted only for delays that it has had time to show. The part still to come
    is added at the usual level of the last `level_days` days, so that a day
    without any rows yet gets an estimate as well.
    """
    today = as_of.date()
    usable = staging.filter(F.col("loaded_at") < F.lit(as_of)).filter(F.col("transaction_date") < F.lit(today))
    delay = F.greatest(F.date_diff(utc_day(F.col("loaded_at")), "transaction_date"), F.lit(0))
    sums = usable.groupBy("transaction_date", delay.alias("delay")).agg(F.sum("total_amount").cast(MONEY).alias("revenue")).checkpoint(eager=True)
    age = F.date_diff(F.lit(today), "transaction_date")
    # For a delay d: revenue that came exactly d days late, and all that came by then, over days older than d.
    steps = sums.select(F.inline(F.array(
        F.struct(F.col("delay").alias("d"), F.col("revenue").alias("exact"), F.col("revenue").alias("by")),
        F.struct(age.alias("d"), F.lit(0).cast(MONEY).alias("exact"), (-F.col("revenue")).cast(MONEY).alias("by")),
    )))
    by_delay = steps.groupBy("d").agg(F.sum("exact").cast("double").alias("exact"), F.sum("by").cast("double").alias("by"))
    # One row per delay in days: a few hundred or thousand.
    by_then = F.sum("by").over(Window.orderBy("d"))
    share = by_delay.withColumn("late", F.when(by_then > 0, F.least(F.greatest(F.col("exact") / by_then, F.lit(0.0)), F.lit(0.99))).otherwise(0.0))
    after = Window.orderBy(F.col("d").desc())
    share = share.select("d", F.exp(F.sum(F.log(1 - F.col("late"))).over(after)).alias("arrived")).checkpoint(eager=True)

    spark = staging.sparkSession
    dates = spark.range(1, max(days, level_days) + 1).select(F.col("id").cast("int").alias("age"), F.date_sub(F.lit(today), F.col("id").cast("int")).alias("transaction_date"))
    # Of a day of age a, delays below a have been seen: the share arrived is that of the first delay from a on.
    arrived = dates.join(F.broadcast(share), F.col("d") >= F.col("age"), "left").groupBy("age", "transaction_date").agg(F.min_by("arrived", "d").alias("arrived"))
    observed = sums.groupBy("transaction_date").agg(F.sum("revenue").cast(MONEY).alias("observed_revenue"))
    table = arrived.join(F.broadcast(observed), "transaction_date", "left").select(
        "transaction_date", "age", F.coalesce("observed_revenue", F.lit(0).cast(MONEY)).alias("observed_revenue"), F.coalesce("arrived", F.lit(1.0)).alias("arrived")
    ).checkpoint(eager=True)
    level = table.filter(F.col("age") <= level_days).agg(F.sum("observed_revenue").cast("double") / F.greatest(F.sum("arrived"), F.lit(1e-9))).first()[0]
    estimate = F.col("observed_revenue").cast("double") + (1 - F.col("arrived")) * F.lit(float(level or 0))
    return table.filter(F.col("age") <= days).select("transaction_date", "observed_revenue", estimate.alias("estimated_revenue"))
