"""Daily revenue forecast per product category.

Model per category: a linear trend fitted to its daily revenue since its first
sale (Spark's regr_slope / regr_intercept aggregates) plus a weekday effect,
the mean residual of each day of the week. Forecast days are the
`horizon_days` days after the last sales day in the data. Days without sales
between a category's first sale and that day count as zero revenue.

The sales are read once, to sum them per category and day; everything after
that works on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.session import checkpoint_dir


def daily_category_revenue(staging: DataFrame) -> DataFrame:
    """Revenue per (product_category, transaction_date), NULL category included."""
    return staging.groupBy("product_category", "transaction_date").agg(
        F.sum("total_amount").cast("double").alias("revenue")
    )


def forecast_daily_revenue(staging: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast revenue per category for each of the days after the last sales day.

    Columns: product_category, forecast_date, day_ahead, forecast_revenue,
    trend_revenue, weekday_effect, history_days (days the fit is based on).
    """
    checkpoint_dir(staging.sparkSession)
    daily = daily_category_revenue(staging.filter(F.col("transaction_date").isNotNull())).checkpoint(eager=True)
    last_day = daily.agg(F.max("transaction_date")).scalar()
    by_day = F.map_from_entries(F.collect_list(F.struct("transaction_date", F.coalesce("revenue", F.lit(0.0)))))
    series = daily.groupBy("product_category").agg(F.min("transaction_date").alias("first_day"), by_day.alias("revenues"))
    dense = series.select(
        "product_category", "first_day", "revenues", F.explode(F.sequence("first_day", last_day)).alias("day")
    ).select(
        "product_category",
        "first_day",
        F.coalesce(F.try_element_at("revenues", F.col("day")), F.lit(0.0)).alias("revenue"),
        F.datediff("day", "first_day").cast("double").alias("t"),
        F.dayofweek("day").alias("dow"),
    )
    # The trend and the mean revenue and time of each weekday come from one
    # grouping; a weekday's mean residual follows from its means.
    per_weekday = dense.groupBy("product_category", "dow").agg(F.avg("revenue").alias("_revenue"), F.avg("t").alias("_t"))
    trend = dense.groupBy("product_category").agg(
        F.coalesce(F.regr_slope("revenue", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("revenue", "t"), F.avg("revenue")).alias("intercept"),
        F.count(F.lit(1)).cast("int").alias("history_days"),
        F.first("first_day").alias("first_day"),
    )
    future = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("day_ahead"))
    future = future.withColumn("forecast_date", F.date_add(last_day, F.col("day_ahead")))
    future = future.withColumn("dow", F.dayofweek("forecast_date")).withColumn("t", F.datediff("forecast_date", "first_day"))
    weekday = per_weekday.withColumnRenamed("product_category", "_category").withColumnRenamed("dow", "_dow")
    out = future.join(weekday, F.col("product_category").eqNullSafe(F.col("_category")) & (F.col("dow") == F.col("_dow")), "left")
    trend_value = F.col("intercept") + F.col("slope") * F.col("t")
    effect = F.coalesce(F.col("_revenue") - (F.col("intercept") + F.col("slope") * F.col("_t")), F.lit(0.0))
    return out.select(
        "product_category",
        "forecast_date",
        F.col("day_ahead").cast("int"),
        F.round(F.greatest(trend_value + effect, F.lit(0.0)), 2).alias("forecast_revenue"),
        F.round(trend_value, 2).alias("trend_revenue"),
        F.round(effect, 2).alias("weekday_effect"),
        "history_days",
    )
